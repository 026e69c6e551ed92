"""The feed tables: raw statement headers and lines, dimensions, deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Feed field -> table name.
TABLES = {
    "headers": "stmt_headers",
    "lines": "stmt_lines",
    "entities": "entities",
    "accounts": "bank_accounts",
    "currencies": "currency_list",
    "deliveries": "deliveries",
    "requests": "report_requests",
}


class Feed:
    """All inputs of one validation and load run, as DataFrames.

    ``headers`` and ``lines`` are raw text rows tagged with ``delivery_id``;
    ``entities``, ``accounts`` and ``currencies`` are the raw dimension feeds;
    ``deliveries`` says when each drop arrived; ``requests`` are report
    requests.  Tables not given are read on first use through ``loader``.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLES)
        if unknown:
            raise TypeError(f"unknown feed tables: {sorted(unknown)}")
        self._loader = loader
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._loader is None:
                raise AttributeError(f"feed has no {name} table")
            self._frames[name] = self._loader(TABLES[name])
        return self._frames[name]

    def with_raw(self, headers: DataFrame, lines: DataFrame) -> "Feed":
        """The same dimensions with other raw header and line rows."""
        return Feed(self._loader, **{**self._frames, "headers": headers, "lines": lines})

    def of(self, deliveries: DataFrame) -> "Feed":
        """The raw rows of some deliveries only."""
        own = lambda rows: rows.join(deliveries.select("delivery_id"), "delivery_id", "left_semi")
        return self.with_tables(headers=own(self.headers), lines=own(self.lines), deliveries=own(self.deliveries))

    def with_tables(self, **frames: DataFrame) -> "Feed":
        """The same feed with some tables replaced."""
        return Feed(self._loader, **{**self._frames, **frames})


RAW_FEEDS = {"stmt_headers", "stmt_lines"}


def read_feed(spark: SparkSession, folder: str, partitions: int | None = None) -> Feed:
    """The feed tables of a folder holding ``<table>.parquet`` files, read on use.

    ``partitions`` deals the raw headers and lines out anew, for feeds that
    come in fewer files and row groups than there are cores.
    """
    def load(table: str) -> DataFrame:
        df = spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")
        return df.repartition(partitions) if partitions and table in RAW_FEEDS else df

    return Feed(load)
