"""Data sources and sinks: files, databases, streams and persisted state."""
