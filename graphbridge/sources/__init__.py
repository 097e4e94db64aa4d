"""Reading inputs and storing tables: format readers, the movie graph tables, the warehouse."""

from graphbridge.sources.readers import read_source, read_table, validate_schema
from graphbridge.sources.warehouse import Warehouse

__all__ = ["Warehouse", "read_source", "read_table", "validate_schema"]
