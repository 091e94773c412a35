"""Jobs that compare, project and cluster audiences by their comment embeddings."""
