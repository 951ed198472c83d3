"""Structured Streaming jobs: landed files are read as a stream and merged batch by batch."""
