"""Data sources: stored tables, bus and sensor messages, training files and recordings."""
