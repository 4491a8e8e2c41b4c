"""File naming, order linking, storage and cleanup for fetched documents."""
