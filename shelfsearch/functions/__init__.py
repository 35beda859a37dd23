"""Column expressions for terms, lines, names, times and weights."""
