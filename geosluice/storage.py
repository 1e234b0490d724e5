"""File access and staging of intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable
from functools import partial
from urllib.parse import quote, unquote, unquote_plus

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from geosluice.s3 import S3Settings

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Small row groups let a single task's output, such as one large file's rows, be read in parallel.
_STAGING_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": 50_000,
    "parquet.block.size": 16 << 20,
}


class Folder:
    """Small-file access to one folder through the session's Hadoop file systems."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._created: list[str] = []

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def qualified_root(self) -> str:
        """Return the absolute root path with its scheme, as Spark's file sources report it."""
        return self._files.makeQualified(self._locate("")).toString().rstrip("/")

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._locate(name))

    def entries(self, name: str) -> list[str]:
        """List the names of a subfolder's direct children."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        temp_path = self._locate(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.path(name))

    def reserve(self, prefix: str) -> str:
        """Return a unique subfolder name and register it for cleanup by :meth:`discard`."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._created.append(name)
        return name

    def discard(self) -> None:
        """Delete only the subfolders reserved through this instance."""
        while self._created:
            self._files.delete(self._locate(self._created.pop()), True)

    def _locate(self, name: str):
        return self._path_class(self.path(name))


def read_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a configuration file."""
    folder, name = posixpath.split(str(path))
    return Folder(spark, folder or ".").read_text(name)


def publish_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically; see :meth:`Folder.publish_text`."""
    folder, name = posixpath.split(str(path))
    Folder(spark, folder or ".").publish_text(name, text)


def resolve_arrow_location(
    qualified: str, s3: S3Settings = S3Settings()
) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from :meth:`Folder.qualified_root` to a PyArrow file system and path."""
    scheme, _, location = qualified.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    if scheme in ("s3", "s3a"):
        return s3.file_system(location.split("/")[2]), location.removeprefix("//")
    return fs.FileSystem.from_uri(quote(qualified, safe="/:@"))


def make_location_resolver(
    spark: SparkSession, path: str
) -> Callable[[], tuple[fs.FileSystem, str]]:
    """Return a function that resolves a folder in a Python task, using Spark's storage settings."""
    qualified = Folder(spark, path).qualified_root()
    return partial(
        resolve_arrow_location, qualified, S3Settings.of_session(spark, qualified)
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="geosluice-"))
    return spark.sparkContext.getCheckpointDir()


def new_output_folder(spark: SparkSession) -> str:
    """Return a unique folder path on shared storage for a job with no configured output path."""
    return f"{get_shared_root(spark).rstrip('/')}/output-{uuid.uuid4().hex}"


class StagingArea:
    """Intermediate tables on shared storage.

    A staged table is computed once, survives executor loss, truncates the lineage of iterative
    jobs and has a known size for join planning. When used as a context manager, the instance
    deletes its own tables on exit; otherwise they remain for the DataFrames that read them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = Folder(spark, get_shared_root(spark))

    def __enter__(self) -> StagingArea:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.discard()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame as Parquet and read it back."""
        return self._spark.read.schema(df.schema).parquet(self.write(df))

    def keep(self, df: DataFrame) -> DataFrame:
        """:meth:`stage` a job's result so that it survives the cleanup of this staging area."""
        return StagingArea(self._spark).stage(df)

    def write(self, df: DataFrame) -> str:
        """Write the DataFrame and return the path of its Parquet folder."""
        path = self._folder.path(self._folder.reserve("stage"))
        df.write.options(**_STAGING_WRITE_OPTIONS).parquet(path)
        return path

    def stage_by(self, df: DataFrame, partition_expr: str) -> dict[str, DataFrame]:
        """Stage the DataFrame in a single pass as one table per value of ``partition_expr``.

        The expression must be low-cardinality and non-null. Only values that occur get an entry,
        so the caller can tell which are present without running another job.
        """
        reader = self._spark.read.schema(df.schema)
        return {
            value: reader.parquet(path)
            for value, path in self.write_by(df, partition_expr).items()
        }

    def write_by(self, df: DataFrame, partition_expr: str) -> dict[str, str]:
        """Like :meth:`stage_by`, but return each table's path."""
        name = self._folder.reserve("stage")
        # The leading letter keeps an empty value from becoming Spark's default partition.
        labelled_df = df.selectExpr(
            "*", f"'g' || url_encode(string({partition_expr})) AS _group"
        )
        labelled_df.write.options(**_STAGING_WRITE_OPTIONS).parquet(
            self._folder.path(name), partitionBy="_group"
        )
        partition_dirs = (
            entry
            for entry in sorted(self._folder.entries(name))
            if entry.startswith("_group=")
        )
        return {
            _parse_partition_value(entry): self._folder.path(f"{name}/{entry}")
            for entry in partition_dirs
        }


def _parse_partition_value(partition_dir: str) -> str:
    return unquote_plus(unquote(partition_dir.removeprefix("_group=g")))
