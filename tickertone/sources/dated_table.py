"""Upserts into a time-partitioned table of plain Parquet files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring

from tickertone.cluster import materialize
from tickertone.functions.times import format_time, to_utc_date, utc_midnight
from tickertone.sources import folders
from tickertone.sources.tables import create_literal_table

# Partition values are prefixes of an ISO timestamp.
_PERIOD_LENGTHS = {
    "year": len("yyyy"),
    "month": len("yyyy-MM"),
    "day": len("yyyy-MM-dd"),
    "hour": len("yyyy-MM-ddTHH"),
}


@dataclass(frozen=True)
class TimePartitionedTable:
    """A single-writer table partitioned by the year, month, day or hour of its ``time`` column.

    An upsert rewrites only the affected partitions, so choose ``period`` based on the data volume per partition.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: tuple[str, ...]
    time: str
    period: str = "month"

    def __post_init__(self) -> None:
        if self.period not in _PERIOD_LENGTHS:
            raise ValueError(
                f"Unknown period {self.period!r}; choose from {', '.join(_PERIOD_LENGTHS)}."
            )

    def period_column(self, df: DataFrame) -> Column:
        """Return the ``period`` partition column for ``df``, as a string that sorts chronologically."""
        timestamp = (
            utc_midnight(self.time)
            if dict(df.dtypes)[self.time] == "date"
            else self.time
        )
        iso_string = (
            format_time(timestamp)
            if self.period == "hour"
            else to_utc_date(timestamp).cast("string")
        )
        return substring(iso_string, 1, _PERIOD_LENGTHS[self.period]).alias("period")

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in ``df``. The result size is bounded by the time range."""
        return {
            period
            for (period,) in df.select(self.period_column(df)).distinct().collect()
        }

    def stored_periods(self) -> set[str]:
        """Return the table's existing partition values."""
        names = folders.list_child_names(self.spark, self.path)
        return {
            name.removeprefix("period=") for name in names if name.startswith("period=")
        }

    def read(self, periods: set[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default, without listing files in any others."""
        selected_periods = {
            period
            for period in self.stored_periods()
            if periods is None or period in periods
        }
        if not selected_periods:
            return create_literal_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self.path}/period={name}" for name in sorted(selected_periods)]
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions for the periods present in ``df``."""
        return self.read(self.periods_of(df) if self.stored_periods() else set())

    def upsert(self, changes: DataFrame) -> None:
        """Upsert ``changes``, replacing existing rows with matching keys and inserting the rest.

        Spark overwrites a partition by deleting it and then renaming its replacement, so a failure in between would
        lose rows. The merged partitions are therefore fully staged first, and ``recover`` publishes the staged data of
        an interrupted upsert. The operation is idempotent.
        """
        self._check_period()
        self.recover()
        affected_periods = set()
        if existing_periods := self.stored_periods():
            changes = materialize(changes)
            affected_periods = existing_periods & self.periods_of(changes)
        if not affected_periods:
            self._replace_periods(changes)
            return
        unchanged_rows = self.read(affected_periods).join(
            changes, list(self.keys), "left_anti"
        )
        with folders.staging_folder(self.spark, self._staging) as staging_path:
            unchanged_rows.unionByName(
                changes.select(*unchanged_rows.columns)
            ).write.parquet(f"{staging_path}/rows")
            folders.create_marker_file(self.spark, f"{staging_path}/ready")
            self._publish(staging_path)
            folders.create_marker_file(self.spark, f"{staging_path}/published")

    def recover(self) -> None:
        """Complete an interrupted upsert. Call this before deriving changes from the existing rows."""
        for name in folders.list_child_names(self.spark, self._staging):
            staging_path = f"{self._staging}/{name}"
            markers = folders.list_child_names(self.spark, staging_path)
            if "ready" in markers and "published" not in markers:
                self._publish(staging_path)
                folders.create_marker_file(self.spark, f"{staging_path}/published")

    @property
    def _staging(self) -> str:
        return f"{self.path}/_staging"

    def _check_period(self) -> None:
        """Validate the partition granularity. On a mismatch, an upsert would miss existing rows and duplicate keys."""
        if any(
            len(name) != _PERIOD_LENGTHS[self.period] for name in self.stored_periods()
        ):
            raise ValueError(f"{self.path} is not partitioned by {self.period}.")

    def _publish(self, staging_path: str) -> None:
        self._replace_periods(
            self.spark.read.schema(self.schema).parquet(f"{staging_path}/rows")
        )

    def _replace_periods(self, df: DataFrame) -> None:
        # Rebalance by period to avoid small files and to split partitions that are too large for one task.
        columns = create_literal_table(self.spark, self.schema).columns
        writer = (
            df.select(*columns, self.period_column(df))
            .hint("rebalance", "period")
            .write.partitionBy("period")
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )
