"""Synthetic tables, brute-force reference implementations and row comparison helpers."""
