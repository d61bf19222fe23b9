"""Reading raw extracts and publishing result tables."""

from marketlens.sources.tables import Tables, load_tables, read_table

__all__ = ["Tables", "load_tables", "read_table"]
