"""Jobs that export, load and query the knowledge graph."""
