"""Readers: Parquet tables, line tables of landed files and raw text files."""
