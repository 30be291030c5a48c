"""Directory access through the Hadoop FileSystem API: local, HDFS or an object store."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from tallywick.execution import configure_checkpoint_dir

logger = logging.getLogger(__name__)


class Folder:
    """A directory that may not exist yet. ``folder / name`` returns a subdirectory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
        self._to_location = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._location = self._to_location(self.path)
        self._files = self._location.getFileSystem(self._settings)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, self.path_of(name))

    def path_of(self, name: str) -> str:
        """Return the full path of an entry in this directory."""
        return f"{self.path}/{name}"

    def is_same(self, other: Folder) -> bool:
        """Return whether both directories have the same fully qualified path."""
        self_path, other_path = (
            folder._files.makeQualified(folder._location) for folder in (self, other)
        )
        return self_path.equals(other_path)

    def names(self) -> Iterator[str]:
        """Yield the entry names visible to Spark readers, or nothing if the directory is missing."""
        if not self._files.exists(self._location):
            return
        entries = self._files.listStatusIterator(self._location)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._entry(name))

    def has_file(self, name: str) -> bool:
        """Return whether a regular file with this name exists."""
        return self.has(name) and self._files.getFileStatus(self._entry(name)).isFile()

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small text file, or ``None`` if it does not exist."""
        if not self.has(name):
            return None
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, so that readers never see a partial write."""
        with self.staging() as staging_dir:
            stream = self._files.create(staging_dir._entry(name))
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.take(staging_dir, name, name)

    def take(self, staging_dir: Folder, staged_name: str, name: str) -> None:
        """Move a staged file into this directory, overwriting any existing version."""
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(staging_dir._entry(staged_name), self._entry(name), options)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a temporary subdirectory that is hidden from Spark readers and deleted on exit."""
        staging_dir = self / f"_staging-{uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._location, True)

    def _entry(self, name: str):
        return self._to_location(self.path_of(name))


def output_folder(spark: SparkSession, path: str | None, job_name: str) -> Folder:
    """Return the directory at ``path``, defaulting to a unique one under the checkpoint dir."""
    folder = Folder(
        spark,
        path or f"{configure_checkpoint_dir(spark)}/tallywick/{job_name}-{uuid4().hex}",
    )
    logger.info("%s writes to %s", job_name, folder.path)
    return folder
