"""Column expressions: label parsing, exact money arithmetic, phone helpers."""
