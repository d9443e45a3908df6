"""Structured Streaming jobs that process event exports as they arrive in a directory."""
