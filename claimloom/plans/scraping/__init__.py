"""Extract records from stored web pages using rules defined in a JSON file."""
