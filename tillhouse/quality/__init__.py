"""Data quality reports for the source feeds and the warehouse."""
