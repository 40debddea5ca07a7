"""Column expressions for tokenization, shingles, signatures, band hashes and scores. None triggers a shuffle."""
