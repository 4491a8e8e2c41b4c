"""Patient identity resolution: rosters, duplicate accounts and households."""
