"""Maintain stored trip tables and reports as duplicates, corrections and new months arrive."""
