"""Table operators: validity, keys, landing, dimension derivation and checks."""
