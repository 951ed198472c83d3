"""Reading stored tables, decoding landed payloads, fetching and writing tables."""
