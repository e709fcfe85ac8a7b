"""Readers and writers: raw tables, request files, Parquet/CSV/JSON sinks."""
