"""Jobs that validate incoming records and merge them into the catalog tables."""
