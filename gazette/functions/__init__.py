"""Column expressions: HTML escaping, percent-encoding, UTC formatting and strict JSON."""
