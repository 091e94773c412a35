"""Jobs that add summaries, sentiment and embeddings."""
