"""Table readers with declared schemas, and table writers."""

from wattleaf.sources.sinks import to_json_rows, write_json_lines, write_parquet
from wattleaf.sources.tables import SCHEMAS, Tables, read_table, table_path

__all__ = ["SCHEMAS", "Tables", "read_table", "table_path", "to_json_rows",
           "write_json_lines", "write_parquet"]
