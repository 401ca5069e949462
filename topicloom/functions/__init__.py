"""Column expressions for text cleaning, parsing, dates and deterministic random numbers."""
