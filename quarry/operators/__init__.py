"""Lazy DataFrame transforms: each takes input tables and returns a DataFrame."""
