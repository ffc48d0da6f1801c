"""Readers and writers: Parquet tables, CSV in its schema modes, scratch folders."""

from patrolstat.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA, read_table, read_parquet
from patrolstat.sources.parquet import write_parquet
from patrolstat.sources.workspace import drop_scratch, scratch_path

__all__ = [
    "INCIDENT_COLUMNS",
    "INCIDENT_SCHEMA",
    "drop_scratch",
    "read_parquet",
    "read_table",
    "scratch_path",
    "write_parquet",
]
