"""Pipelines over the marketplace tables: bronze, silver, gold and the whole run."""
