"""I/O layer: input datasets, event exports, the landing area and the result store."""
