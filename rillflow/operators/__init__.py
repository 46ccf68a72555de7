"""Reusable DataFrame operators; each works on tables, most also on streams."""
