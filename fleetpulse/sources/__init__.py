"""Where data comes from and goes to: Parquet tables, topics and the console."""

from fleetpulse.sources.console import console_stream_writer, preview
from fleetpulse.sources.tables import read_table, read_written, table_path, write_table
from fleetpulse.sources.topics import (
    Topic,
    dump_topic,
    read_topic,
    read_topic_stream,
    append_dump,
    dump_slices,
    topic_stream_writer,
    write_topic,
)

__all__ = [
    "Topic",
    "console_stream_writer",
    "dump_topic",
    "preview",
    "read_table",
    "read_topic",
    "read_topic_stream",
    "read_written",
    "append_dump",
    "dump_slices",
    "table_path",
    "topic_stream_writer",
    "write_table",
    "write_topic",
]
