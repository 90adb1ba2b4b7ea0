"""Column expressions: hashing, lookups and date handling."""
