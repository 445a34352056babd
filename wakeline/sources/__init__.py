"""Typed access to the racing feeds."""

from .schemas import RACE_KEY, SCHEMAS
from .tables import append_partitioned, read_stream, read_table, table_path, write_partitioned

__all__ = ["RACE_KEY", "SCHEMAS", "append_partitioned", "read_stream", "read_table", "table_path", "write_partitioned"]
