"""Claim tracking reports: flattening, auditing and analytics.

Reports arrive as grids of (`source_file`, `row_idx`, `cells`), one row per sheet row. `row_idx`
is zero-based and unique within a file; a missing index represents an empty row.
"""
