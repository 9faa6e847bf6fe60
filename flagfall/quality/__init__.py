"""Data quality checks for source files before loading and for trips after loading."""
