"""Column expressions for timestamp arithmetic, text normalization and expiry rules."""
