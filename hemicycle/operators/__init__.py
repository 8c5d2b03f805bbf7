"""DataFrame operators and the models they fit. Callers supply the data."""
