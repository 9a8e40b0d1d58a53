"""Readers: bus records, JSON log files, offset ledgers, code tables and streams."""

from topuplens.sources.tables import (
    read_code_tables,
    read_doc_requests,
    read_doc_store,
    read_ledger,
    read_log_file_records,
    read_log_stream,
    read_logs,
    read_messages,
    read_provinces,
    read_search_requests,
    read_table,
    read_text_stream,
    read_console_lines,
    read_stream_table,
)

__all__ = [
    "read_code_tables", "read_doc_requests", "read_doc_store", "read_ledger",
    "read_log_file_records", "read_log_stream", "read_logs", "read_messages", "read_provinces",
    "read_search_requests", "read_table", "read_text_stream", "read_console_lines",
    "read_stream_table",
]
