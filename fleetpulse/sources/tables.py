"""Parquet tables: the fleet and its dimensions at rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a table folder (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one Parquet table of a table folder; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def folder_exists(spark: SparkSession, path: str, create: bool = False) -> bool:
    """Whether there is a folder at ``path``; with ``create`` it is made if missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) or (create and files.mkdirs(folder))


def append_new_rows(rows: DataFrame, path: str, split_by: str, order: list[str]) -> None:
    """Add to the table at ``path`` those rows that it lacks, each once; NULLs equal each other.

    The table is split into folders by column ``split_by``, and only those that ``rows``
    touch are compared. Rows there are never changed, so a run that is repeated, or was
    stopped while writing, leaves the same table as one run. ``rows`` is read twice, so pass
    a table. Neighbours by ``order`` are written together, however many share a folder.
    """
    spark = rows.sparkSession
    new = rows.dropDuplicates()
    if folder_exists(spark, path):
        parts = [row[0] for row in rows.select(split_by).distinct().collect()]
        touched = F.col(split_by).isin([p for p in parts if p is not None]) | (F.col(split_by).isNull() & F.lit(None in parts))
        known = spark.read.schema(rows.schema).parquet(path).where(touched).select(*[F.col(c).alias(f"_known_{c}") for c in rows.columns])
        same = [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in rows.columns]
        new = new.join(known, same, "left_anti")
    new.repartitionByRange(split_by, *order).write.mode("append").partitionBy(split_by).parquet(path)


def replace_parts(rows: DataFrame, path: str, split_by: str, order: list[str]) -> None:
    """Write ``rows`` to the table at ``path``, split by column ``split_by``, in place of the parts that they fall into.

    Other parts stay as they are. Neighbours by ``order`` are written together, however many share a part.
    """
    out = rows.repartitionByRange(split_by, *order).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    out.partitionBy(split_by).parquet(path)


def write_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing earlier content whole.

    ``single_file`` folds the output into one data file. Use it only for the
    fixed-size dimensions; a growing table keeps its parallel write.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`write_table` or a streaming file sink."""
    return spark.read.parquet(path)
