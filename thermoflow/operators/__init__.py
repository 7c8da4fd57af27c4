"""Operators over readings and lines; each takes and returns DataFrames."""
