"""Relational operators over event, request and metric DataFrames."""
