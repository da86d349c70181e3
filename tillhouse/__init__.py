"""A PySpark data warehouse for e-commerce data: raw documents to star schema, marts and analytics."""

__version__ = "0.1.0"
