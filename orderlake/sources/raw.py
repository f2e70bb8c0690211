"""The raw order lake: the workbook listing, decoded sheet rows and channel declarations.

Workbooks dropped into the `raw/` folder are listed one row per file version in
`workbooks` (path, size, modification time, container signature, sheet names and first
header row) and decoded cell by cell into `sheet_rows`, one row per data row with one
column per field role. `channels` declares the sales channels and `refresh_requests`
queues the runs. Everything downstream reads these four tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.settings import (
    MAX_CHANNELS,
    PROFILE_GENERIC,
    PROFILE_MARKETPLACE,
    PROFILE_WEBSITE,
)

#: Sheet rows that one task handles.
ROWS_PER_TASK = 100_000

TABLES = ("workbooks", "sheet_rows", "channels", "refresh_requests")


@dataclass(frozen=True)
class Channel:
    """One declared sales channel."""

    channel_id: int
    folder: str
    profile: str
    file_glob: str | None
    display_name: str | None
    active: bool


@dataclass(frozen=True)
class SourceRule:
    """What a source needs beyond the rules of its profile, as SQL expressions.

    `transform` gives new values to columns of its bronze rows, before any trimming. `keep` is a
    condition on its cleaned rows; those for which it is false or null are dropped."""

    transform: Mapping[str, str] = field(default_factory=dict)
    keep: str | None = None


@dataclass
class RawLake:
    """Handles on the raw tables of one lake; all DataFrames are lazy scans.

    `statuses` maps status spellings to categories in place of the built-in dictionary. `rules`
    holds the rules of single sources by folder name, in any case."""

    spark: SparkSession
    workbooks: DataFrame
    sheet_rows: DataFrame
    channels_frame: DataFrame
    refresh_requests: DataFrame | None = None
    statuses: Mapping[str, str] | None = None
    rules: Mapping[str, SourceRule] = field(default_factory=dict)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        root: str,
        statuses: Mapping[str, str] | None = None,
        rules: Mapping[str, SourceRule] | None = None,
    ) -> RawLake:
        """Read the raw tables stored as `<root>/<table>.parquet`."""
        def table(name: str) -> DataFrame:
            return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")

        return cls(
            spark=spark,
            workbooks=table("workbooks"),
            sheet_rows=table("sheet_rows"),
            channels_frame=table("channels"),
            refresh_requests=table("refresh_requests"),
            statuses=statuses,
            rules=rules or {},
        )

    @cached_property
    def channels(self) -> list[Channel]:
        """Channel declarations, in channel_id order. They are configuration, read once on
        the driver and turned into literal expressions; their number is checked."""
        rows = (
            self.channels_frame.select(
                "channel_id", "folder", "profile", "file_glob", "display_name", "active"
            )
            .orderBy("channel_id")
            .limit(MAX_CHANNELS + 1)
            .collect()
        )
        if len(rows) > MAX_CHANNELS:
            raise ValueError(f"more than {MAX_CHANNELS} channel declarations")
        return [Channel(*r) for r in rows]

    @cached_property
    def row_partitions(self) -> int:
        """Into how many partitions to deal the sheet rows, so that a task's memory doesn't grow with the
        table. Parquet files tell their number of rows without being read."""
        return 1 + self.sheet_rows.count() // ROWS_PER_TASK

    def profile_of(self, folder: Column) -> Column:
        """Rule profile of a source folder: that of the channel whose folder is equal
        ignoring case (the first declared wins), else 'generic'."""
        mapping: dict[str, str] = {}
        for ch in self.channels:
            mapping.setdefault(ch.folder.lower(), ch.profile or PROFILE_GENERIC)
        if not mapping:
            return F.lit(PROFILE_GENERIC)
        lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
        return F.coalesce(F.try_element_at(lookup, F.lower(folder)), F.lit(PROFILE_GENERIC))


def is_website(profile: Column) -> Column:
    return profile == F.lit(PROFILE_WEBSITE)


def is_marketplace(profile: Column) -> Column:
    return profile == F.lit(PROFILE_MARKETPLACE)
