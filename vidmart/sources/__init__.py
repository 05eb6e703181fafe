"""Readers: stored tables, landed API pages and the category list CSV."""
