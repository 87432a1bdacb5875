"""Sources: archived topics, landed requests, committed offsets, the catalog."""

from .catalog import SchemaCatalog, load_catalog, read_catalog_table
from .topics import (
    COMMITS, ENVELOPE, ENVELOPE_COLUMNS, REQUESTS, read_archive, read_archive_stream,
    read_commits, read_requests, read_requests_stream, table_path,
)

__all__ = [
    "COMMITS", "ENVELOPE", "ENVELOPE_COLUMNS", "REQUESTS", "SchemaCatalog", "load_catalog",
    "read_archive", "read_archive_stream", "read_catalog_table", "read_commits",
    "read_requests", "read_requests_stream", "table_path",
]
