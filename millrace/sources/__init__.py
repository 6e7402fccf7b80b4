from millrace.sources.tables import SCHEMAS, read_table, stored_table, stream_table, table_path

__all__ = ["SCHEMAS", "read_table", "stored_table", "stream_table", "table_path"]
