"""A random forest that classifies machine logs as healthy or faulty."""
