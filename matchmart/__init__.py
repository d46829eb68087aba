"""Spark pipelines that turn a football match feed into raw tables, marts, reports and season analyses."""

__version__ = "0.1.0"
