"""Reading and writing tables, text files and fitted models."""
