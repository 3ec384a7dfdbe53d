"""Sources and sinks: declared raw schemas, typed reads, table writes."""

from bazaar.sources.io import (
    RawTables,
    SchemaMismatch,
    conform,
    load_seed,
    mart_path,
    publish_source,
    publish_view,
    read_raw,
    read_raw_table,
    read_table,
    save_table,
    table_path,
    warehouse_root,
    write_table,
)
from bazaar.sources.schemas import RAW_SCHEMAS, RAW_TABLES, SOURCE_SCHEMAS

__all__ = [
    "RAW_SCHEMAS",
    "RAW_TABLES",
    "RawTables",
    "SOURCE_SCHEMAS",
    "SchemaMismatch",
    "conform",
    "load_seed",
    "mart_path",
    "publish_source",
    "publish_view",
    "read_raw",
    "read_raw_table",
    "read_table",
    "save_table",
    "table_path",
    "warehouse_root",
    "write_table",
]
