"""Input tables, each stored at ``<data_dir>/<name>.parquet`` as a Parquet file or directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywick.periods import Period, filter_period
from tallywick.sources import schemas
from tallywick.sources.folders import Folder


@dataclass(frozen=True)
class InputTable:
    """An input table and its declared schema."""

    name: str
    schema: StructType

    @property
    def file_name(self) -> str:
        """The table's file or directory name within the data directory."""
        return f"{self.name}.parquet"

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether the table exists in ``data_dir``."""
        return Folder(spark, data_dir).has(self.file_name)

    def read(
        self, spark: SparkSession, data_dir: str, period: Period | None = None
    ) -> DataFrame:
        """Read the table, raising ``SchemaError`` if it does not match the declared schema.

        A log can be filtered to a ``period``. If it is partitioned by ``day``, other partitions are
        not even listed. The partition column is kept so later time filters can prune partitions.
        """
        folder = Folder(spark, f"{data_dir}/{self.file_name}")
        partitions = [f"day={day}" for day in period.days()] if period else []
        if paths := [
            folder.path_of(partition)
            for partition in partitions
            if folder.has(partition)
        ]:
            df = spark.read.option("basePath", folder.path).parquet(*paths)
        else:
            df = spark.read.parquet(folder.path)
        df = df.drop("delivery")
        fields = [field for field in df.schema if field.simpleString() != "day:date"]
        schemas.validate_schema(StructType(fields), self.schema, self.name)
        return df if period is None else filter_period(df, period)

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files in no guaranteed order, validating existing files' schema."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        folder = Folder(spark, data_dir)
        if any((folder / self.file_name).names()):
            self.read(spark, data_dir)
        # The file stream source needs a directory or a glob, so match a single file with a glob.
        entry = (
            f"{{{self.file_name}}}"
            if folder.has_file(self.file_name)
            else self.file_name
        )
        return reader.parquet(folder.path_of(entry)).select(*self.schema.names)


FEED = InputTable("feed_actions", schemas.FEED_LOG)
MESSAGES = InputTable("message_actions", schemas.MESSAGE_LOG)
FEED_LINES = InputTable("feed_lines", schemas.EXPORT_LINES)
MESSAGE_LINES = InputTable("message_lines", schemas.EXPORT_LINES)
DAILY_REPORT = InputTable("daily_report", schemas.DAILY_REPORT)
EXPERIMENTS = InputTable("experiments", schemas.EXPERIMENTS)


def read_logs(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs."""
    return FEED.read(spark, data_dir, period), MESSAGES.read(spark, data_dir, period)


def stream_logs(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the feed and message logs as streaming DataFrames."""
    feed = FEED.stream(spark, data_dir, files_per_batch)
    return feed, MESSAGES.stream(spark, data_dir, files_per_batch)
