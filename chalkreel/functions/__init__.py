"""Column expressions that never raise on malformed data and are independent of the session time zone."""
