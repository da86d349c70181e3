"""Readers and writers for input tables, managed Parquet tables, JSON exports and databases."""
