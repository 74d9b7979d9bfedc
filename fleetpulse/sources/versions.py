"""A table that is replaced whole, again and again, while other jobs read it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Put ``text`` at ``path`` in one step: a reader sees the old or the new text, never part of one."""
    files = spark._jvm.org.apache.hadoop.fs
    target, draft = files.Path(path), files.Path(f"{path}.new")
    settings = spark._jsc.hadoopConfiguration()
    out = target.getFileSystem(settings).create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    rename = getattr(files, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files.FileContext.getFileContext(target.getFileSystem(settings).getUri(), settings).rename(draft, target, options)


@dataclass(frozen=True)
class VersionedTable:
    """Versions of a table in a folder, of which ``keep`` stay.

    Each version is written into the place of the oldest one. Only then does the file
    ``current`` name it, so a reader always finds a finished version, and has
    until ``keep`` - 1 further versions to read it.
    """

    location: str
    keep: int = 4

    def _place(self, version: int) -> str:
        return f"{self.location}/place={version % self.keep}"

    def write(self, rows: DataFrame, version: int) -> None:
        rows.write.mode("overwrite").parquet(self._place(version))
        publish_text(rows.sparkSession, f"{self.location}/current", str(version))

    def current(self, spark: SparkSession) -> int:
        """Number of the newest finished version."""
        return int(spark.read.text(f"{self.location}/current").first()[0])

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """The newest version, or one of those kept."""
        return spark.read.parquet(self._place(self.current(spark) if version is None else version))
