"""Task definitions (source, named steps and sink), and utilities to validate and launch task lists."""
