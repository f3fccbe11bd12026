"""Column-level functions: keyed randomness and privacy conversions."""
