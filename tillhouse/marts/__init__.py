"""Reporting marts and the dashboard measures built on them."""
