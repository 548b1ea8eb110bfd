"""Counting and ranking the licence plates read by roadside devices."""
