"""Relational operators over payment tables, each a function of DataFrames."""
