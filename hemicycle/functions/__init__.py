"""Column expressions for tokenisation, deterministic sampling and feature vectors."""
