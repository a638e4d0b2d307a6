"""Adapters for user-defined functions and detectors, with examples of each kind."""
