"""Parsers that convert raw text lines to typed rows. Malformed lines are skipped and never fail a load."""
