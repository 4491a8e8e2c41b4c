"""Workbook directory processing: report conversion, the string-typed staging table, account lists and settings."""
