"""Reusable DataFrame operators: they take and return lazy DataFrames or Columns."""
