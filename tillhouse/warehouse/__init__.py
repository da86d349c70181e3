"""Staging tables and the star schema that is built from them."""
