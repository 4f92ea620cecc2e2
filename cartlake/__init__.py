"""A medallion-architecture e-commerce lakehouse on PySpark.

Raw CSV files and holiday API responses are loaded into string-typed *bronze* tables, typed and
deduplicated *silver* tables and a *gold* star schema, with data quality checks between layers.
"""

__version__ = "0.1.0"
