"""Shared inputs of the table-level jobs."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from folderflow.operators import discovery, inventory
from folderflow.session import materialize
from folderflow.sources.tables import read_table

# Default evaluation time of jobs that take ``now``: just after the period
# the tables cover (March and April 2024, UTC).
DEFAULT_NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)

# Default object-store prefix of published sessions.
DEFAULT_PREFIX = "lab-north"


class Tables:
    """Lazily read ingestion tables of one folder, plus derived session inputs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)

    @cached_property
    def rules(self) -> DataFrame:
        return discovery.session_rules(self.read("watch_roots"), self.read("ingest_profiles"))

    @cached_property
    def sessions(self) -> DataFrame:
        """Session folders with their rules, written once: most jobs read them twice or more."""
        return materialize(discovery.sessions_with_rules(self.read("fs_entries"), self.rules))

    @cached_property
    def files(self) -> DataFrame:
        return inventory.readable_files(self.read("fs_entries"), self.sessions)

    def candidates(self, now=DEFAULT_NOW) -> DataFrame:
        return discovery.discover_sessions(
            self.read("fs_entries"), self.read("file_blobs"), self.rules, now)
