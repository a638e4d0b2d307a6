"""Starting, monitoring and resuming Structured Streaming queries."""
