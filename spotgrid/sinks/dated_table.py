"""A plain Parquet table partitioned by date and zone bucket, where updates rewrite only the affected partitions."""

import math
import uuid
from collections.abc import Callable, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StructType

from spotgrid.files import StoragePath
from spotgrid.functions.times import date_of
from spotgrid.plans.lookup import Lookup
from spotgrid.schemas import OVERHANG_DAYS, PAIR_KEY, UTC_DATE, ZONE
from spotgrid.settings import ROWS_PER_BUCKET
from spotgrid.workspace import scratch_table

BUCKET = "zone_bucket"

_STAGING = "_staging"
_REPLACED = "_replaced"
_OVERHANGS = "_overhang_days"
_READY, _DONE = "_READY", "_DONE"

# Number of buckets per date.
BucketCounts = dict[date, int]


class Partition(NamedTuple):
    """One ``bucket`` of a date, named like ``3_of_8``."""

    day: date
    bucket: str

    @property
    def folder(self) -> str:
        return f"{UTC_DATE}={self.day}/{BUCKET}={self.bucket}"

    @property
    def n_buckets(self) -> int:
        return int(self.bucket.rpartition("_")[2])


class DatePartitionedTable:
    """A table with ``schema`` at ``path``, partitioned by the date of ``time`` and a hash of the zone or pair.

    A date's bucket count is fixed on its first write. It scales with the square root of the date's row
    count, which balances the number of files against the cost of rewriting one.

    New data is written once, in its final layout, under ``_staging``. It is marked ready and then
    committed by renaming it into place, and superseded partitions are kept in ``_replaced``. If a commit
    is interrupted, ``read`` serves the remaining partitions from the staging folder, and the next write
    completes the commit. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time: str = "period_start"
    ):
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._root = StoragePath(spark, path)
        self._time = time
        self._owner = [name for name in (ZONE, *PAIR_KEY) if name in self._schema.names]

    def read(self, dates: list[date] | None = None) -> DataFrame:
        """Read the rows for ``dates``, or all rows. A table that was never written is empty.

        The result includes ``utc_date``; filtering on it enables partition pruning.
        """
        staging = self._unpublished()
        staged_partitions = _list_partitions(staging, dates) if staging else set()
        df = self._read(
            self._root, _list_partitions(self._root, dates) - staged_partitions
        )
        if staged_partitions:
            df = df.unionByName(self._read(staging, staged_partitions))
        overhang_days = [int(name) for name in (self._root / _OVERHANGS).child_names()]
        return (
            df.withMetadata(UTC_DATE, {OVERHANG_DAYS: max(overhang_days)})
            if overhang_days
            else df
        )

    def days_of(self, df: DataFrame) -> Lookup:
        """Return the distinct (zone or pair, ``utc_date``) keys in ``df``."""
        return Lookup.computed(
            self._dated(df).select(*self._owner, UTC_DATE).distinct()
        )

    def read_days(self, day_keys: Lookup) -> DataFrame:
        """Read the rows matching ``day_keys``, scanning only their buckets. For use by the writer only."""
        self._finish_publishing()
        df = self._read(
            self._root,
            self._stored_partitions(day_keys.table, self._layout(day_keys.table)),
        )
        return day_keys.join(df, [*self._owner, UTC_DATE], "left_semi")

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``. The table must not exist yet."""
        if self._root.exists():
            raise FileExistsError(self._root.location)
        self._writer(df, self._layout(self._dated(df))).mode("append").parquet(
            self._root.location
        )

    def merge(
        self, batch_df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> list[date]:
        """Overwrite the affected buckets with ``merge_fn(existing rows, batch_df)`` and return their dates.

        ``batch_df`` is read several times, so it should be staged. If none of its buckets exist yet it
        is written as is, and if it is empty nothing is written.
        """
        self._finish_publishing()
        bucket_counts = self._layout(self._dated(batch_df))
        partitions = self._stored_partitions(self._dated(batch_df), bucket_counts)
        merged_df = (
            merge_fn(self._read(self._root, partitions).drop(UTC_DATE), batch_df)
            if partitions
            else batch_df
        )
        self._stage_and_publish(merged_df, bucket_counts)
        return sorted(bucket_counts)

    def replace(
        self, day_keys: Lookup, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows matching ``day_keys`` with ``update_fn(rows)``, which must not empty an existing day."""
        self._finish_publishing()
        bucket_counts = self._layout(day_keys.table)
        df = self._read(
            self._root, self._stored_partitions(day_keys.table, bucket_counts)
        )
        matched, unmatched = (
            day_keys.join(df, [*self._owner, UTC_DATE], how)
            for how in ("left_semi", "left_anti")
        )
        columns = self._schema.names
        self._stage_and_publish(
            unmatched.select(*columns).union(update_fn(matched).select(*columns)),
            bucket_counts,
        )

    def append_new(self, df: DataFrame, key: str) -> None:
        """Deduplicate on ``key`` and append the rows whose key is new. Rows that share a key must be identical."""
        with scratch_table(df.dropDuplicates([key])) as staged_df:
            if bucket_counts := self._layout(self._dated(staged_df)):
                existing_df = self._read(
                    self._root,
                    self._stored_partitions(self._dated(staged_df), bucket_counts),
                )
                new_df = staged_df.join(existing_df.select(key), key, "left_anti")
                self._writer(new_df, bucket_counts).mode("append").parquet(
                    self._root.location
                )

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.withColumn(UTC_DATE, date_of(self._time))

    def _layout(self, df: DataFrame) -> BucketCounts:
        """Return the bucket count for each date in ``df``. A new date gets at least as many as the latest stored date.

        Also records, before any row is written, the maximum number of days a row ends past its partition date.
        """
        max_overhang = (
            F.max(datediff(date_of("period_end"), UTC_DATE))
            if "period_end" in df.columns
            else lit(None)
        )
        date_stats = df.groupBy(UTC_DATE).agg(count("*"), max_overhang).collect()
        if not date_stats:
            return {}
        if overhang_days := [days for *_, days in date_stats if days is not None]:
            marker = self._root / _OVERHANGS / str(max(overhang_days))
            if not marker.exists():
                marker.touch()

        dates = [day for day, *_ in date_stats] + sorted(_list_dates(self._root))[-1:]
        existing = {
            partition.day: partition.n_buckets
            for partition in _list_partitions(self._root, dates)
        }
        min_buckets = existing[max(existing)] if existing else 1
        base_rows = ROWS_PER_BUCKET.get(self._spark)
        return {
            day: existing.get(day) or max(min_buckets, math.isqrt(n // base_rows))
            for day, n, _ in date_stats
        }

    def _bucket(self, counts: BucketCounts) -> Column:
        *smaller_counts, max_count = sorted(set(counts.values())) or [1]
        cases = (
            when(col(UTC_DATE).isin([day for day in counts if counts[day] == n]), n)
            for n in smaller_counts
        )
        n_buckets = coalesce(*cases, lit(max_count))
        return concat_ws("_of_", pmod(F.hash(*self._owner), n_buckets), n_buckets)

    def _stored_partitions(self, df: DataFrame, counts: BucketCounts) -> set[Partition]:
        """Return the existing partitions that the rows of ``df`` map to."""
        existing = _list_partitions(self._root, counts)
        if all(partition.n_buckets == 1 for partition in existing):
            return existing
        return existing & {
            Partition(*row)
            for row in df.select(UTC_DATE, self._bucket(counts)).distinct().collect()
        }

    def _stage_and_publish(self, df: DataFrame, bucket_counts: BucketCounts) -> None:
        if bucket_counts:
            staging = self._root / _STAGING / uuid.uuid4().hex
            self._writer(df, bucket_counts).parquet(staging.location)
            (staging / _READY).touch()
            self._publish(staging)
            staging.delete()

    def _finish_publishing(self) -> None:
        """Complete an interrupted commit. Its staging folder belongs to another run, so it is not deleted."""
        if staging := self._unpublished():
            self._publish(staging)

    def _publish(self, staging: StoragePath) -> None:
        for day in _list_dates(staging) - _list_dates(self._root):
            (staging / f"{UTC_DATE}={day}").rename(self._root / f"{UTC_DATE}={day}")
        backup_folder = self._root / _REPLACED / staging.name
        for partition in _list_partitions(staging):
            target = self._root / partition.folder
            if target.exists():
                backup_folder.make_folder()
                target.rename(backup_folder / f"{partition.day}_{partition.bucket}")
            (staging / partition.folder).rename(target)
        (staging / _READY).rename(staging / _DONE)

    def _unpublished(self) -> StoragePath | None:
        parent = self._root / _STAGING
        folders = (parent / name for name in parent.child_names())
        return next((folder for folder in folders if (folder / _READY).exists()), None)

    def _writer(self, df: DataFrame, bucket_counts: BucketCounts) -> DataFrameWriter:
        """Build a writer that colocates each zone and day in one file, so readers can aggregate before shuffling.

        Schema columns missing from ``df`` are filled with nulls.
        """
        missing_columns = set(self._schema.names) - set(df.columns)
        null_columns = {
            name: lit(None).cast(self._schema[name].dataType)
            for name in missing_columns
        }
        return (
            self._dated(df.withColumns(null_columns).select(*self._schema.names))
            .withColumn(BUCKET, self._bucket(bucket_counts))
            .hint("rebalance", UTC_DATE, BUCKET)
            .sortWithinPartitions(UTC_DATE, BUCKET, *self._owner, self._time)
            .write.partitionBy(UTC_DATE, BUCKET)
        )

    def _read(self, folder: StoragePath, partitions: set[Partition]) -> DataFrame:
        schema = StructType(list(self._schema)).add(UTC_DATE, "date")
        if not partitions:
            return self._spark.createDataFrame([], schema).limit(0)
        reader = self._spark.read.schema(schema.add(BUCKET, "string")).option(
            "basePath", folder.location
        )
        paths = [
            f"{folder.location}/{partition.folder}" for partition in sorted(partitions)
        ]
        return reader.parquet(*paths).drop(BUCKET)


def _list_dates(folder: StoragePath) -> set[date]:
    return {
        date.fromisoformat(value)
        for (value,) in _parse_partition_values(folder, folder.child_names(), UTC_DATE)
    }


def _list_partitions(
    folder: StoragePath, dates: Iterable[date] | None = None
) -> set[Partition]:
    """List the partitions for ``dates``, or all partitions. Only the folders of those dates are listed."""
    existing_dates = _list_dates(folder)
    selected_dates = existing_dates if dates is None else existing_dates & set(dates)
    if not selected_dates:
        return set()
    pattern = (
        "*"
        if selected_dates == existing_dates
        else f"{{{','.join(map(str, selected_dates))}}}"
    )
    partition_values = _parse_partition_values(
        folder, folder.matches(f"{UTC_DATE}={pattern}/*"), UTC_DATE, BUCKET
    )
    return {
        Partition(date.fromisoformat(day), bucket) for day, bucket in partition_values
    }


def _parse_partition_values(
    folder: StoragePath, paths: list[str], *columns: str
) -> list[list[str]]:
    """Parse the partition values from ``paths``, skipping hidden entries."""
    visible_paths = [
        path.split("/")
        for path in paths
        if not path.rpartition("/")[2].startswith(("_", "."))
    ]
    if invalid_names := [
        parts[-1]
        for parts in visible_paths
        if not parts[-1].startswith(f"{columns[-1]}=")
    ]:
        raise ValueError(
            f"{folder.location} is not partitioned by {columns[-1]}: it holds {invalid_names[0]}"
        )
    return [[part.partition("=")[2] for part in parts] for parts in visible_paths]
