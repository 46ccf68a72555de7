"""Structured Streaming forms of the jobs, exactly once across restarts."""
