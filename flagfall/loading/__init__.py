"""Ingest source files into tables and export tables to monthly files."""
