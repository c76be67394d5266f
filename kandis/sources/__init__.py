"""Schemas and typed scans of the plant's tables."""

from kandis.sources.schemas import DOMAIN_TABLES, NULLABLE, SCHEMAS
from kandis.sources.tables import SchemaMismatch, Tables, check_schema, load_table, table_path, write_table

__all__ = [
    "DOMAIN_TABLES",
    "NULLABLE",
    "SCHEMAS",
    "SchemaMismatch",
    "Tables",
    "check_schema",
    "load_table",
    "table_path",
    "write_table",
]
