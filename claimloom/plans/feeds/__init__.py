"""Delimited feed ingestion, configured by control sheets.

Feeds arrive as lines of (`feed`, `source_file`, `line_no`, `line_text`), and control sheets as rows
of (`feed`, `sheet`, `row_idx`, `cells`).
"""
