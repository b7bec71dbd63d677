"""Reading the raw extracts, and writing and maintaining tables."""
