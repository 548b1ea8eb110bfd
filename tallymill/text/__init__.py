"""Word counts, tokenisation, term weighting and word embeddings. Documents are always processed in full."""
