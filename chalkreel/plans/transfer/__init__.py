"""Jobs that transfer catalogue tables to and from CSV files and databases."""
