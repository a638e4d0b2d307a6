"""Text corpus preparation for language-model training: filtering, deduplication, scans, scoring and packing.

Operators take a DataFrame with the columns `doc_id` (long) and `text` (string). They select only the columns they need,
so extra columns never cause name collisions. Null text is treated as empty, and empty input produces empty output.
Each id should identify one text; each operator documents how it handles duplicate rows and null ids.
"""
