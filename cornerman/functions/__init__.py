"""Column expressions: parsing, normalising, ratios and string distances."""
