"""Writers: report tables, snapshots, batch tables, counters and messages."""

from topuplens.sinks.batches import latest_batch, read_batches, replace_snapshot, write_batch
from topuplens.sinks.tables import append_report, merge_additive, publish_lines, to_counters

__all__ = [
    "append_report", "latest_batch", "merge_additive", "publish_lines", "read_batches", "replace_snapshot",
    "to_counters", "write_batch",
]
