"""Column expressions: validity, currency, null-safe value equality, CSV fields, fingerprints."""
