"""Recommenders for goods, based on clicks and browsing histories, and for films, based on ratings."""
