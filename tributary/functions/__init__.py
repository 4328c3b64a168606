"""Column expressions: typed parsing of landed text and tag handling."""
