"""Iterative graph algorithms using joins and aggregations, truncating lineage via the shared scratch directory."""
