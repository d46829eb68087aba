"""Typed fact and dimension tables, cleaned base tables and the four business reports."""
