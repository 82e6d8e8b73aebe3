"""Intermediate tables in the cluster's shared checkpoint directory.

Jobs truncate lineage by writing a Parquet table and reading it back. The table survives executor
loss and has accurate size statistics, so Spark broadcasts it only if it is actually small.
"""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duelrank.errors import DuelrankError
from duelrank.sources.files import get_fs_and_path

log = logging.getLogger(__name__)

_lock = threading.RLock()
_application_folders: dict[str, ScratchFolder] = {}
_current: ContextVar[ScratchFolder | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise DuelrankError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="duelrank-"))
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the checkpoint directory."""
    output_path = (
        output_dir
        or f"{get_checkpoint_dir(spark)}/duelrank-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, output_path)
    return output_path


class ScratchFolder:
    """A uniquely named temporary directory. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str | None = None) -> None:
        self._spark = spark
        self._path = (
            f"{parent or _get_scratch_folder(spark).path}/scratch-{uuid.uuid4().hex}"
        )

    @property
    def path(self) -> str:
        return self._path

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> None:
        """Write ``df`` to the directory, passing ``options`` to Spark's Parquet writer."""
        df.write.options(**options).parquet(
            self._path, partitionBy=list(partition_by) or None
        )

    def read(self, schema: StructType | str, partition: str = "") -> DataFrame:
        """Read the table or one of its partitions; a missing partition is read as empty."""
        path = f"{self._path}/{partition}"
        if partition:
            fs, hadoop_path = get_fs_and_path(self._spark, path)
            fs.mkdirs(hadoop_path)
        return self._spark.read.schema(schema).parquet(path)

    def discard(self) -> None:
        """Delete the directory; its tables must not be read afterwards."""
        fs, hadoop_path = get_fs_and_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = get_fs_and_path(self._spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch directory and read it back, using ``spark`` if provided."""
    scratch_dir = ScratchFolder(spark or df.sparkSession)
    scratch_dir.write(df)
    return scratch_dir.read(df.schema)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialized inside the block when it exits."""
    scratch_dir = ScratchFolder(spark)
    token = _current.set(scratch_dir)
    try:
        yield
    finally:
        _current.reset(token)
        scratch_dir.discard()


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    if scoped_dir := _current.get():
        return scoped_dir
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = ScratchFolder(
                spark, get_checkpoint_dir(spark)
            )
            _application_folders[app_id].discard_at_exit()
        return _application_folders[app_id]
