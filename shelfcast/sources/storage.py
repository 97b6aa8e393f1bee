"""Shared storage for intermediate results, and basic file operations on any Hadoop file system."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import StorageError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHARED_FILES_SETTING = "spark.shelfcast.sharedLocalFiles"

# Name prefixes of the entries left by a complete or partial Spark write. The optional dot matches checksum files.
_SPARK_FILE_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|__magic|spark-staging)"
)

_verified_mounts: set[str] = set()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which outlives any executor.

    Only a session on one machine may name no folder; it then gets a temporary one of its own. On a cluster, a
    `file:` path must be one that all machines mount. That is tried out once, unless
    `spark.shelfcast.sharedLocalFiles` vouches for it.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    current = sc.getCheckpointDir()
    on_cluster = not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master)
    if on_cluster and not (configured or current):
        raise StorageError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    if current is None or (
        configured
        and not HadoopDirectory(spark, current).url.startswith(
            HadoopDirectory(spark, configured).url
        )
    ):
        sc.setCheckpointDir(configured or _local_temp_dir())
    checkpoint_dir = sc.getCheckpointDir()
    if (
        on_cluster
        and checkpoint_dir.startswith("file:")
        and spark.conf.get(SHARED_FILES_SETTING, "false") != "true"
    ):
        _require_shared_mount(spark, checkpoint_dir)
    return checkpoint_dir


def _require_shared_mount(spark: SparkSession, directory: str) -> None:
    """Write a probe file to `directory` from the driver, and raise unless one task per core can read it."""
    if directory in _verified_mounts:
        return
    name = f"probe-{uuid.uuid4().hex}"
    num_tasks = spark.sparkContext.defaultParallelism
    HadoopDirectory(spark, directory).create_text(name, name)
    probe_df = spark.read.option("ignoreMissingFiles", True).text(
        [escape_glob(f"{directory}/{name}")] * num_tasks
    )
    if len(probe_df.collect()) < num_tasks:
        raise StorageError(
            f"executors do not see what the driver writes to {directory}; set {CHECKPOINT_SETTING} to a folder that "
            f"all machines mount, or {SHARED_FILES_SETTING}=true to go on regardless"
        )
    _verified_mounts.add(directory)


def _local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and truncate its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for a job with no configured output location."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Like `checkpoint`, but as Parquet, so reads of a wide table get column pruning and predicate pushdown."""
    path = new_scratch_dir(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the `path`, `length` and `modificationTime` of the files at or under `paths` without opening them."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers treat as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


class HadoopDirectory:
    """A directory on any Hadoop file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._root = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def url(self) -> str:
        """The fully qualified, percent-encoded URL, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._root)
            .toUri()
            .toASCIIString()
            .replace(":///", ":/", 1)
        )

    @property
    def depth(self) -> int:
        """The number of components in the absolute path."""
        return self._files.makeQualified(self._root).depth()

    def create(self) -> HadoopDirectory:
        self._files.mkdirs(self._root)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def require_replaceable(self) -> None:
        """Raise if the directory contains anything but Spark output, so a mistyped path cannot wipe other files."""
        if not all(map(_SPARK_FILE_PATTERN.match, self.names())):
            raise StorageError(
                f"{self.url} holds files that no job wrote; move them or choose another location"
            )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises if the file already exists."""
        temp_path = self._child(f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise StorageError(
                f"{self.url}/{name} already exists; is another job writing here?"
            )

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")
