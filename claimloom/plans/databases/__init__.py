"""Pipelines that read directly from a database: table copies and order lookups."""
