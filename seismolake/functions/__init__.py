"""Column expressions that use built-in functions and are independent of the session time zone."""
