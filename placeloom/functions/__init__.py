"""Column expressions and per-partition parsers shared by the operators."""
