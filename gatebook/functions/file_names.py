"""Helpers for trace file names: ``<session>_<server label>_<install date>__0_<number>.xel``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import instr, left, substring_index, translate

TRACE_FILE_SUFFIX = ".xel"


def trace_file_root(file_name: Column) -> Column:
    """Return the prefix a file shares with its rollover files; empty if the name has no ``__``."""
    return left(file_name, instr(file_name, "__"))


def is_rollover_file(file_name: Column, prefix: Column) -> Column:
    """Check whether a file belongs to the rollover series identified by ``prefix``."""
    return file_name.startswith(prefix) & file_name.endswith(TRACE_FILE_SUFFIX)


def server_label(server_name: Column) -> Column:
    """Format a server name for file names: drop the domain and use ``_`` before the instance."""
    return translate(substring_index(server_name, ".", 1), "\\", "_")
