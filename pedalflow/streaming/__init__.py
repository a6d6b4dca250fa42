"""Structured Streaming jobs: archive ingest as objects are listed, and the
daily table kept current as trips arrive."""
