"""Extract readers (for tables, files and uploaded bytes) and output writers."""
