"""Data quality audits and profiles for the raw tables and marts."""
