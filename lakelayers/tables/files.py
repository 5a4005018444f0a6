"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

import json
import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_SMALL_FILE_COST = "16k"


class Location:
    """A file or directory, identified by any path or URI that Spark accepts."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified URI, which the catalog and readers resolve identically."""
        return self._system.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        return (
            [
                status.getPath().getName()
                for status in self._system.listStatus(self._path)
            ]
            if self.exists()
            else []
        )

    def move_to(self, target: "Location") -> None:
        """Move the file to ``target``, which must not exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(
                f"could not move {self._path.toString()} to {target._path.toString()}"
            )

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_schema(self) -> str:
        """Return the schema from a Parquet file's footer as a string."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        return (
            reader.readFooter(self._system.getConf(), self._path)
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite a small file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted when Spark exits. It must not already exist."""
        self._make_new_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def working_folder(self, *, keep_on_error: bool = False) -> Iterator[None]:
        """Create a directory that is deleted when the context exits. It must not already exist."""
        self._make_new_folder()
        succeeded = False
        try:
            yield
            succeeded = True
        finally:
            if succeeded or not keep_on_error:
                self._system.delete(self._path, True)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)


class SavedState:
    """Persistent JSON store for small metadata, such as a schema or batch ID.

    Writes alternate between two files, so an interrupted write leaves the previous state readable.
    This avoids relying on atomic renames, which object stores do not support.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self._files = [Location(spark, f"{prefix}.{slot}.json") for slot in (0, 1)]

    def load(self) -> dict[str, Any]:
        """Return the latest saved state, or an empty dict if there is none."""
        return self._newest()["state"]

    def save(self, **updates: Any) -> None:
        """Merge ``updates`` into the saved state, preserving other entries."""
        latest = self._newest()
        version = latest["number"] + 1
        state = latest["state"] | updates
        if state != latest["state"]:
            self._files[version % 2].write_text(
                json.dumps({"number": version, "state": state})
            )

    def _newest(self) -> dict[str, Any]:
        documents = [{"number": -1, "state": {}}]
        for file in filter(Location.exists, self._files):
            try:
                documents.append(json.loads(file.read_text()))
            except json.JSONDecodeError:
                continue
        return max(documents, key=lambda document: document["number"])


def bulk_listing_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily set file listing parallelism to the shuffle partition count, unless already configured.

    By default Spark launches one task per path, up to 10,000, and task startup far outweighs the listing.
    """
    return _temp_conf_default(
        spark, _LISTING_PARALLELISM_CONF, spark.conf.get("spark.sql.shuffle.partitions")
    )


def bulk_read_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the file open cost to pack more small files per task, unless already configured.

    The default open cost adds 4 MB per file, so each task reads at most 32 files and writes
    another small file for the next step to open.
    """
    return _temp_conf_default(spark, _OPEN_COST_CONF, _SMALL_FILE_COST)


@contextmanager
def _temp_conf_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    was_unset = spark.conf.get(key, None) is None
    if was_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(key)


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def get_checkpoint_path(spark: SparkSession, table_path: str, *, has_rows: bool) -> str:
    """Return the checkpoint path for a stream that appends to the table.

    Raise ValueError if the table has rows but no checkpoint, since the stream would restart from
    the beginning and duplicate every row.
    """
    path = f"{table_path}/_checkpoint"
    if has_rows and not Location(spark, path).exists():
        raise ValueError(
            f"{table_path} has rows but has lost its checkpoint; it must be rebuilt"
        )
    return path
