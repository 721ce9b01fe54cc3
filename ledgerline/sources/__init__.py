"""Reading topic tables landed as Parquet, and record identity."""

from ledgerline.sources.topics import (
    RECORD_ID,
    distinct_records,
    read_table,
    read_topic_stream,
    replay,
    table_path,
)

__all__ = ["RECORD_ID", "distinct_records", "read_table", "read_topic_stream", "replay", "table_path"]
