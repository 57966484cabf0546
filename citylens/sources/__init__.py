"""Readers for the warehouse tables, the request log and dashboard exports."""

from citylens.sources.warehouse import SCHEMAS, read_table, table_path, try_read_table

__all__ = ["SCHEMAS", "read_table", "table_path", "try_read_table"]
