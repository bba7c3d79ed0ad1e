"""Folder operations on any file system accessible to Spark, and intermediate tables in shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("intermediate_scope", default=None)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)


class Folder:
    """A wrapper around the Hadoop FileSystem API for managing a folder's entries and small metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def full_path(self) -> str:
        """Return the fully qualified path, for readers that would resolve a relative path differently."""
        return self._files.makeQualified(self._location).toString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        with self.new_entry(".draft") as temp_name:
            stream = self._files.create(self._entry(temp_name), False)
            try:
                stream.write(text.encode("utf-8"))
            finally:
                stream.close()
            self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written temporary entry to its final name, which must not already exist."""
        if self.holds(name) or not self._files.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"another run has already written {self.child(name)}")

    @contextmanager
    def new_entry(self, prefix: str) -> Iterator[str]:
        """Yield a unique entry name, and delete anything written under it if the block raises."""
        name = f"{prefix}-{uuid4().hex}"
        try:
            yield name
        except BaseException:
            self._files.delete(self._entry(name), True)
            raise

    def make_folder(self, name: str) -> None:
        self._files.mkdirs(self._entry(name))

    def write_intermediate(
        self, rows: DataFrame, partition_by: str | None
    ) -> DataFrame:
        """Write rows to a new subfolder, deleted when the `intermediate_scope` (or, if none, the application) exits."""
        with self.new_entry("intermediate") as name:
            rows.write.parquet(self.child(name), partitionBy=partition_by)
        table = self.spark.read.schema(rows.schema).parquet(self.child(name))
        _cleanup_callbacks[table] = self._remove_later(name)
        return table

    def new_scratch(self) -> str:
        """Create an empty subfolder with the same lifetime as an intermediate table, and return its path."""
        with self.new_entry("scratch") as name:
            self.make_folder(name)
        self._remove_later(name)
        return self.child(name)

    def _remove_later(self, name: str) -> Callable[[], object]:
        """Schedule the entry for deletion and return a callback that deletes it early."""
        cleanup = partial(self._files.delete, self._entry(name), True)
        if scope := _scope.get():
            scope.callback(cleanup)
        else:
            self._files.deleteOnExit(self._entry(name))
        return cleanup

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark_context.master != "local" and not spark_context.master.startswith(
        "local["
    ):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="wardledger-"))
    return spark_context.getCheckpointDir()


def resolve_output_path(
    spark: SparkSession, prefix: str, output_path: str | None = None
) -> str:
    """Return `output_path` if provided, otherwise a unique path in the shared folder."""
    return output_path or f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute rows once and truncate their lineage, storing the result so that it survives executor loss.

    A Parquet table is used instead of `checkpoint()` because it has accurate size statistics, which
    downstream joins need to choose a join strategy, and supports column and partition pruning.
    """
    spark = rows.sparkSession
    return Folder(spark, get_shared_folder(spark)).write_intermediate(
        rows, partition_by
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch folder in shared storage that is cleaned up with the intermediate tables."""
    return Folder(spark, get_shared_folder(spark)).new_scratch()


def release(*tables: DataFrame) -> None:
    """Delete `materialize` results that will not be read again. Other DataFrames are ignored."""
    for table in tables:
        if cleanup := _cleanup_callbacks.pop(table, None):
            cleanup()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, so that they do not accumulate in a long-running job.

    Use it around work that writes its result to storage; a DataFrame built inside cannot be read afterwards.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield
