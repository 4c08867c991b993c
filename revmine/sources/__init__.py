"""Readers for the review tables, raw pair lines and the raw review feed."""
