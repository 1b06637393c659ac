"""Structured Streaming jobs: status feed counts, dedup and latest status, order counts,
and a continuously maintained order fact."""
