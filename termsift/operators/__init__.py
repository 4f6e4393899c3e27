"""Relational operators of the term-selection pipeline, each DataFrame to DataFrame."""
