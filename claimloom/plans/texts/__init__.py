"""Per-document profiling and transformation of free text."""
