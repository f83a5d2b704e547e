"""Independent pure-Python reference implementations of the queries that SQL can't express."""
