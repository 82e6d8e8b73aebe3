"""Parquet tables in a data directory, where table NAME is the file or directory NAME.parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from duelrank.errors import MissingTableError
from duelrank.sources.files import exists, qualify_path
from duelrank.sources.schemas import TABLES


@dataclass(frozen=True)
class Overlay:
    """A data directory with per-table path overrides, for example to read a newer model."""

    folder: str
    paths: Mapping[str, str]


DataFolder = str | Overlay


def table_path(data_dir: DataFolder, name: str) -> str:
    """Resolve the path of a table in a data directory."""
    if isinstance(data_dir, Overlay):
        return data_dir.paths.get(name) or table_path(data_dir.folder, name)
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: DataFolder, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: DataFolder, *names: str
) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession,
    data_dir: DataFolder,
    name: str,
    files_per_delivery: int | None = None,
) -> DataFrame:
    """Read a table as a streaming file source with its declared schema.

    Each micro-batch contains all unprocessed files, or only the oldest ``files_per_delivery``
    of them if that is set.

    Raises:
        MissingTableError: If the table does not exist; the stream would otherwise appear empty.
    """
    path = table_path(data_dir, name).rstrip("/")
    if not exists(spark, path):
        raise MissingTableError(f"there is no table at {path}")
    reader = spark.readStream.schema(TABLES[name])
    if files_per_delivery:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    parent_dir, separator, basename = path.rpartition("/")
    return reader.parquet(f"{parent_dir}{separator}{{{basename}}}")


def validate_output_dir(
    spark: SparkSession, output_dir: str, data_dir: DataFolder, *names: str
) -> None:
    """Raise ``ValueError`` if writing these tables to ``output_dir`` would overwrite an input."""
    for name in names:
        output_path, input_path = (
            qualify_path(spark, table_path(root, name))
            for root in (output_dir, data_dir)
        )
        if output_path == input_path:
            raise ValueError(
                f"{input_path} is an input of this job; choose another output folder"
            )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Overwrite the table at ``path``, including all partitions, and read it back."""
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **options
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
