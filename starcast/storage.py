"""Shared file system utilities: scratch directories, staged tables and atomic publishing.

Paths may be on any Hadoop file system. Like streaming checkpoints, publishing relies on atomic
directory renames. Only directories created by the current run are ever deleted.
"""

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "scoped_scratch", default=None
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_lock = Lock()
_active_cleanup_counts: Counter[SparkSession] = Counter()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [match.getPath().toString() for match in fs.globStatus(hadoop_path) or []]


def list_child_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as model settings. Fails if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="starcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique shared scratch path, deleted when its scope or the application exits."""
    scratch_dir = f"{checkpoint_root(spark)}/starcast-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    scoped_dirs = _scoped_scratch_paths.get()
    if scoped_dirs is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_dirs.append(scratch_dir)
    return f"{scratch_dir}/{name}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch directories on exit. Required for long-running streams."""
    scoped_dirs: list[str] = []
    token = _scoped_scratch_paths.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for scratch_dir in scoped_dirs:
            fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Exempt this context's scratch directories from cleanup by an enclosing ``scratch_scope``."""
    token = _scoped_scratch_paths.set(None)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch space and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, it also lets downstream
    steps prune columns and plan joins using the table's actual size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_result(
    spark: SparkSession, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of ``build`` and clean up its intermediate tables and shuffle files."""
    path = scratch_path(spark, name)
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        df = build()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a step is materialized, instead of waiting for GC.

    Contexts may overlap across threads; the last one to exit restores the session setting.
    """
    with _cleanup_lock:
        manages_conf = (
            spark in _active_cleanup_counts
            or spark.conf.get(_SHUFFLE_CLEANUP).lower() != "true"
        )
        if manages_conf:
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
            _active_cleanup_counts[spark] += 1
    try:
        yield
    finally:
        if manages_conf:
            with _cleanup_lock:
                _active_cleanup_counts[spark] -= 1
                if not _active_cleanup_counts[spark]:
                    del _active_cleanup_counts[spark]
                    spark.conf.set(_SHUFFLE_CLEANUP, "false")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared checkpoint directory, preserving its partitioning."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stage_bucketed(
    df: DataFrame, name: str, keys: list[str], num_buckets: int
) -> DataFrame:
    """Like ``stage``, but bucketed by ``keys`` so joins on them do not reshuffle this table."""
    spark = df.sparkSession
    table_name = f"starcast_{name}_{uuid.uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, format="parquet", path=scratch_path(spark, name))
    try:
        return spark.table(table_name)
    finally:
        # Drops only the catalog entry: the files remain and the DataFrame keeps its bucketing.
        spark.sql(f"DROP TABLE {table_name}")


def publish(
    spark: SparkSession, path: str, write: Callable[[str], None], replace: bool = False
) -> None:
    """Publish output atomically by calling ``write`` on a hidden path and renaming it to ``path``.

    With ``replace``, existing output is replaced only after the write completes. It is backed up
    alongside as ``_replaced-<name>-<time>-<id>``, so a mistyped path never causes data loss.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    target_path = fs.makeQualified(target_path)
    target_exists = fs.exists(target_path)
    if target_exists and not replace:
        raise FileExistsError(f"{path} already exists")
    if target_exists:
        check_replaceable(spark, path)

    suffix = f"{target_path.getName()}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    parent_dir = target_path.getParent().toString()
    _, pending_path = _resolve_hadoop_path(spark, f"{parent_dir}/_pending-{suffix}")
    _, backup_path = _resolve_hadoop_path(spark, f"{parent_dir}/_replaced-{suffix}")
    try:
        write(pending_path.toString())
        if target_exists and not fs.rename(target_path, backup_path):
            raise OSError(f"could not set the earlier {path} aside")
        if not fs.rename(pending_path, target_path):
            raise OSError(f"could not publish {path}")
    except BaseException:
        if fs.exists(backup_path) and not fs.exists(target_path):
            fs.rename(backup_path, target_path)
        raise
    finally:
        fs.delete(pending_path, True)


def check_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is non-empty and has no ``_SUCCESS`` marker, as it may hold input data."""
    if not exists(spark, f"{path}/_SUCCESS") and list_child_names(spark, path):
        raise FileExistsError(
            f"{path} already exists and is not an output that may be replaced"
        )


def publish_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Publish a DataFrame as a Parquet table, replacing any existing one, and read it back."""
    spark = df.sparkSession
    # These tables are mostly IDs, which compress poorly with Spark's default Snappy codec.
    write = partial(df.write.parquet, partitionBy=partition_by, compression="zstd")
    publish(spark, path, write, replace=True)
    return spark.read.schema(df.schema).parquet(path)


def resumable_table(
    spark: SparkSession, path: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building and publishing it first if it does not exist."""
    if exists(spark, path):
        return spark.read.parquet(path)
    return publish_table(build(), path)


def claim_folder(
    spark: SparkSession, work_dir: str, input_paths: list[str], settings: object
) -> None:
    """Record or verify the fingerprint of the inputs and settings for a resumable work directory.

    Raises on a mismatch, since reusing a different run's stages would silently give stale results.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_paths)
    )
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    fingerprint = f"inputs: {digest}\nsettings: {settings!r}\n"
    if not exists(spark, f"{work_dir}/claim"):
        publish(
            spark,
            f"{work_dir}/claim",
            lambda path: write_text(spark, path, fingerprint),
        )
    elif read_text(spark, f"{work_dir}/claim") != fingerprint:
        raise FileExistsError(
            f"{work_dir} holds a run with other inputs or settings; use a new one"
        )
