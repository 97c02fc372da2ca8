"""The warehouse store: versioned snapshots with an atomic publish step.

Layout under ``root``::

    snapshots/<snapshot id>/<table>/   Parquet files of one table
    _published/                        one row per publish: snapshot id, time

A refresh writes every table into a new snapshot folder and only then appends
one row to ``_published``; readers always open the newest published snapshot.
A refresh that stops half way therefore leaves the previous warehouse
readable and never exposes a mix of old and new tables, and running it again
needs no clean-up: it simply starts another snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from emporium.schemas import WAREHOUSE_SCHEMAS


class SnapshotStore:
    """Sets of Parquet tables under one root folder, each set published as a whole."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- snapshots -------------------------------------------------------
    def begin_snapshot(self) -> str:
        """A new, unpublished snapshot id (sortable by creation time)."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def table_path(self, snapshot: str, name: str) -> str:
        return f"{self.root}/snapshots/{snapshot}/{name}"

    def publish(self, snapshot: str) -> None:
        """Make ``snapshot`` the current warehouse (one small atomic append)."""
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        marker = self.spark.range(1).select(
            F.lit(snapshot).alias("snapshot"), F.lit(stamp).cast("timestamp_ntz").alias("published_at")
        )
        marker.write.mode("append").parquet(f"{self.root}/_published")

    def current_snapshot(self) -> str | None:
        """The newest published snapshot id, or None for an empty store."""
        try:
            published = self.spark.read.parquet(f"{self.root}/_published")
        except AnalysisException:
            return None
        row = published.orderBy(F.desc("published_at"), F.desc("snapshot")).select("snapshot").first()
        return None if row is None else row[0]

    def published_snapshot(self) -> str:
        """The newest published snapshot id; fails for an empty store."""
        snap = self.current_snapshot()
        if snap is None:
            raise LookupError(f"nothing has been published under {self.root}")
        return snap

    def count_rows(self, names: Iterable[str], snapshot: str | None = None) -> DataFrame:
        """One row per named table of the current (or given) snapshot with its row count."""
        snap = snapshot or self.published_snapshot()
        counts = [
            self.spark.read.parquet(self.table_path(snap, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in names
        ]
        return reduce(DataFrame.unionByName, counts)


class WarehouseStore(SnapshotStore):
    """The seven warehouse tables, conformed to their schemas."""

    def write_table(self, snapshot: str, name: str, df: DataFrame) -> None:
        """Write one table of an unpublished snapshot, conformed to its schema."""
        conformed = _conform_to_warehouse(df, name)
        conformed.write.parquet(self.table_path(snapshot, name))

    # -- reading and appending -------------------------------------------
    def read_table(self, name: str, columns: list[str] | None = None, snapshot: str | None = None) -> DataFrame:
        """Read chosen columns of a stored table from the current snapshot."""
        snap = snapshot or self.published_snapshot()
        df = self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(self.table_path(snap, name))
        return df.select(*columns) if columns else df

    def create_empty(self) -> str:
        """Publish a snapshot holding the seven tables with no rows."""
        snap = self.begin_snapshot()
        for name, schema in WAREHOUSE_SCHEMAS.items():
            self.write_table(snap, name, self.spark.createDataFrame([], schema))
        self.publish(snap)
        return snap

    def append_table(self, name: str, df: DataFrame) -> None:
        """Append rows to a table of the current snapshot, binding columns by name."""
        snap = self.published_snapshot()
        _conform_to_warehouse(df, name).write.mode("append").parquet(self.table_path(snap, name))

    def row_counts(self, snapshot: str | None = None) -> DataFrame:
        """One row per stored table with its row count."""
        return self.count_rows(WAREHOUSE_SCHEMAS, snapshot)


def _conform_to_warehouse(df: DataFrame, name: str) -> DataFrame:
    schema = WAREHOUSE_SCHEMAS[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name} frame lacks columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
