"""Reading raw exports and stored tables, and writing tables back."""
from tradewind.sources.storage import preview, read_table, row_counts, table_path, write_table, write_tables
from tradewind.sources.tables import load_sources, read_source, source_path

__all__ = [
     "load_sources", "preview",
     "read_source", "read_table", "row_counts", "source_path",
    "table_path", "write_table", "write_tables",
]
