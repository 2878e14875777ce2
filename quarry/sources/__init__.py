from quarry.sources.schemas import PAGE_FEATURES, RETAIL_COLUMNS, SCHEMAS
from quarry.sources.tables import read_table, stream_table, table_path

__all__ = ["PAGE_FEATURES", "RETAIL_COLUMNS", "SCHEMAS", "read_table", "stream_table", "table_path"]
