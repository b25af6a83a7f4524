"""Whole jobs: each function reads landing tables from a folder and returns a DataFrame."""
