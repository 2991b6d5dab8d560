"""Typed readers for the order tables and the raw feeds."""
