"""Parse pages captured from the patient chart system and select the documents to fetch."""
