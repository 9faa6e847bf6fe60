"""Sinks written by loads and read by reports: Parquet directories, catalog and JDBC tables."""
