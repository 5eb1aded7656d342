"""Table sources and sinks: declared schemas, checked reads and period unions."""

from dualclock.sources.tables import (
    CARD_LOG_SCHEMA,
    CLASSES_SCHEMA,
    DETECTIONS_SCHEMA,
    FRAMES_SCHEMA,
    TXN_SCHEMA,
    align_columns,
    load_card_status,
    load_transactions,
    read_checked,
    table_path,
    union_periods,
    write_table,
)

__all__ = [
    "CARD_LOG_SCHEMA",
    "CLASSES_SCHEMA",
    "DETECTIONS_SCHEMA",
    "FRAMES_SCHEMA",
    "TXN_SCHEMA",
    "align_columns",
    "load_card_status",
    "load_transactions",
    "read_checked",
    "table_path",
    "union_periods",
    "write_table",
]
