"""Table readers, declared schemas and file-format round trips."""

from quarry.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path"]
