"""Column expressions: payload decoding, text rules and repeatable hashing."""
