"""Readers and writers for Parquet tables, file shares, workbooks, delimited text and databases."""
