"""Sources and sinks: declared schemas, raw loads, Parquet/CSV/JSON writes."""

from bazaar.sources.load import (
    MissingSourceError,
    conform,
    load_sources,
    normalize_columns,
    parse_timestamps,
    read_csv,
    read_table,
    source_path,
    stamp,
)
from bazaar.sources.schemas import BATCH_SOURCES, LITE_SOURCES, SOURCE_SCHEMAS
from bazaar.sources.sinks import (
    append_table,
    read_back,
    read_json,
    table_exists,
    write_csv,
    write_json,
    write_table,
)

__all__ = [
    "BATCH_SOURCES",
    "LITE_SOURCES",
    "MissingSourceError",
    "SOURCE_SCHEMAS",
    "append_table",
    "conform",
    "load_sources",
    "normalize_columns",
    "parse_timestamps",
    "read_back",
    "read_csv",
    "read_json",
    "read_table",
    "source_path",
    "stamp",
    "table_exists",
    "write_csv",
    "write_json",
    "write_table",
]
