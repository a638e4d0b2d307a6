"""Test suite for the library. `TEST_DATA_DIR` must point to the directory with the sample tables for each scale."""
