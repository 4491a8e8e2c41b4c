"""Download bot log processing. Print events request documents; poll events record files in the download folder."""
