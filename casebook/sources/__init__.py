"""Table sources and sinks: Parquet scans, typed catalog loads, CSV staging."""
from casebook.sources.tables import (
    DELIVERY_SCHEMAS,
    FLIGHT_SCHEMAS,
    LOYALTY_SCHEMAS,
    conform,
    drop_replaced_copies,
    read_table,
    read_tables,
    register_views,
    replaced_copies,
    save_table,
    store_answers,
    store_tables,
    table_path,
)

__all__ = [
    "DELIVERY_SCHEMAS",
    "FLIGHT_SCHEMAS",
    "LOYALTY_SCHEMAS",
    "conform",
    "drop_replaced_copies",
    "read_table",
    "read_tables",
    "register_views",
    "replaced_copies",
    "save_table",
    "store_answers",
    "store_tables",
    "table_path",
]
