"""Jobs that turn saved API responses into staged records."""
