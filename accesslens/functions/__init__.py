"""Column expressions: log grammars, addresses, times and labels."""
