"""Structured Streaming jobs: raw-sample landing and live rollups that are
upserted into their tables as late rows arrive."""
