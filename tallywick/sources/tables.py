"""Parquet tables that persist across job runs and support idempotent writes.

Each table assumes a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywick.execution import materialize, repartition_across_cores
from tallywick.periods import collect_distinct_days
from tallywick.sources.folders import Folder
from tallywick.sources.schemas import validate_schema

_SCHEMA_FILE = "_schema.json"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TypedTable:
    """A table directory with a persisted schema, created on initialization if it does not exist."""

    def __init__(self, folder: Folder, schema: StructType) -> None:
        self.folder = folder
        self.schema = schema
        schema_json = folder.read_text(_SCHEMA_FILE)
        if schema_json is not None:
            validate_schema(
                StructType.fromJson(json.loads(schema_json)), schema, folder.path
            )
        elif any(folder.names()):
            raise FileExistsError(
                f"{folder.path} holds other data, so no table is created there."
            )
        else:
            folder.write_text(_SCHEMA_FILE, schema.json())

    def _fitted(self, df: DataFrame) -> DataFrame:
        validate_schema(df.schema, self.schema, f"Data for {self.folder.path}")
        return df.select(*self.schema.names)

    def _no_rows(self) -> DataFrame:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.folder.spark.range(1).select(*null_columns).limit(0)


class UnpartitionedTable(TypedTable):
    """An unpartitioned, append-only table for rows with no associated date."""

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.folder.spark.read.schema(self.schema).parquet(self.folder.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not already in the table, using null-safe equality."""
        _anti_join_null_safe(self._fitted(df), self.read(), keys).write.parquet(
            self.folder.path, "append"
        )


class DailyPartitionedTable(TypedTable):
    """A table partitioned by day. Multiple tasks write each partition, so it scales to any size."""

    def __init__(
        self, folder: Folder, schema: StructType, day_column: str = "day"
    ) -> None:
        super().__init__(folder, schema)
        self.day_column = day_column

    def days(self) -> set[date | None]:
        """Return the existing partition dates, parsed from the directory names."""
        name_parts = (name.partition("=") for name in self.folder.names())
        values = (value for column, _, value in name_parts if column == self.day_column)
        return {
            None if value == _NULL_PARTITION else date.fromisoformat(value)
            for value in values
        }

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read the full table, or only ``days`` without listing files in other partitions."""
        if days is None:
            paths = [self.folder.path]
        else:
            paths = [self._path_of(day) for day in self.days().intersection(days)]
        return self._read(paths)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").parquet(self.folder.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose ``keys`` are not already in their partition, using null-safe equality.

        ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
        """
        existing_df = self.read(collect_distinct_days(df, self.day_column))
        missing_df = _anti_join_null_safe(df, existing_df, [self.day_column, *keys])
        self.append(missing_df.hint("rebalance", self.day_column))

    def overwrite_days(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, once all of them are computed."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.folder.path)

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Replace exactly ``days`` with ``df``, writing empty partitions for days with no rows."""
        df = materialize(self._fitted(df))
        populated_days = collect_distinct_days(df, self.day_column)
        if unexpected_days := populated_days.difference(days):
            raise ValueError(
                f"Rows lie outside the days to replace: {sorted(map(str, unexpected_days))}."
            )
        self.overwrite_days(df)
        for day in set(days) - populated_days:
            empty_df = self._no_rows().drop(self.day_column)
            empty_df.write.mode("overwrite").parquet(self._path_of(day))

    def register(self, name: str) -> None:
        """Register the table and its current partitions in the catalog as ``name``."""
        spark = self.folder.spark
        location = self.folder.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({self.day_column}) LOCATION '{location}'",
            args={"name": name},
        )
        spark.catalog.recoverPartitions(name)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self._no_rows()
        reader = self.folder.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).select(*self.schema.names)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return self._fitted(df).write.partitionBy(self.day_column)

    def _path_of(self, day: date | None) -> str:
        return self.folder.path_of(self._name_of(day))

    def _name_of(self, day: date | None) -> str:
        return f"{self.day_column}={day or _NULL_PARTITION}"


class SummaryTable(DailyPartitionedTable):
    """A table of daily aggregates that do not grow with user count, stored as one file per day."""

    def update_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Replace ``days`` with ``df``, rewriting only the partitions that changed."""
        if self.days().isdisjoint(days):
            self.overwrite_days(df)
            return
        df = materialize(self._fitted(df))
        signed_df = df.selectExpr("*", "1 AS sign").union(
            self.read(days).selectExpr("*", "-1")
        )
        diff_df = signed_df.groupBy(*self.schema.names).agg(
            F.sum("sign").alias("balance")
        )
        if changed_days := collect_distinct_days(
            diff_df.filter("balance != 0"), self.day_column
        ):
            self.replace_days(
                df.filter(F.col(self.day_column).isin(*changed_days)), changed_days
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        repartitioned_df = repartition_across_cores(self._fitted(df), self.day_column)
        return repartitioned_df.write.partitionBy(self.day_column)


class AppendOnlyLogTable(DailyPartitionedTable):
    """An append-only table partitioned by day, then by delivery (a named batch of rows)."""

    def deliver(self, name: str, df: DataFrame) -> None:
        """Write ``df`` as delivery ``name``, overwriting only earlier attempts at that delivery."""
        writer = self._writer(df, name).option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.folder.path, "overwrite")

    def has_delivery(self, name: str, day: date | None) -> bool:
        """Return whether delivery ``name`` wrote any rows for ``day``."""
        return self.folder.has(self._delivery_entry(name, day))

    def read_delivery(self, name: str, days: Collection[date | None]) -> DataFrame:
        """Read one delivery's rows for ``days`` without listing files in other partitions."""
        subdirs = (self._delivery_entry(name, day) for day in days)
        return self._read(
            [
                self.folder.path_of(subdir)
                for subdir in subdirs
                if self.folder.has(subdir)
            ]
        )

    def _delivery_entry(self, name: str, day: date | None) -> str:
        return f"{self._name_of(day)}/delivery={name}"

    def _writer(self, df: DataFrame, delivery: str = "appended") -> DataFrameWriter:
        delivery_df = self._fitted(df).withColumn("delivery", F.lit(delivery))
        return delivery_df.write.partitionBy(self.day_column, "delivery")


def _anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return df.join(
        existing_df, [df[key].eqNullSafe(existing_df[key]) for key in keys], "left_anti"
    )
