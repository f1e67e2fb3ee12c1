"""DataFrame operators of the loan book (pure functions, no I/O)."""
