"""Readers for the raw tables, the CSV export parser, CSV export files read as numbered lines,
and table writers."""
