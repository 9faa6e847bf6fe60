"""Readers for source files and for the tables in a data directory."""
