"""Readers for the raw feeds, with their schemas declared up front."""

from rillflow.sources.feeds import FEED_SCHEMAS, feed_path, parts_for, read_feed, read_text_lines, stream_feed

__all__ = ["FEED_SCHEMAS", "feed_path", "parts_for", "read_feed", "read_text_lines", "stream_feed"]
