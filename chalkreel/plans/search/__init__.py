"""Jobs that index text and vectors and run batches of search requests."""
