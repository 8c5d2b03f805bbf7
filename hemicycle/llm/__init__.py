"""Training data preparation for language models: text filtering, deduplication and packing.

The rest of the library does not depend on this package.
"""
