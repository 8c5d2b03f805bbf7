"""Topics, keywords, party classifiers and clusters for speech archives, on PySpark."""
