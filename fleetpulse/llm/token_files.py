"""Count the tokens of every document in flat token files without an index.

Such files hold nothing but token ids of a fixed width, one document after the
other, each ended by a separator id. The files of a folder, in order of their
names, are one stream: a document may go on in the next file. Blocks of the
files are searched for separators in array operations; a running maximum over
the blocks then tells where the document began that ends first in each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.plans.publish import materialize

BLOCK_BYTES = 4 << 20


def count_tokens(spark: SparkSession, path: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``start`` in the stream, ``tokens`` without the separator, and whether it has ``ended``.

    ``width`` is the bytes of an id, little-endian. Ids after the last separator
    are a document that has not ended. Empty documents count; empty files do not matter,
    nor do bytes at the end of a file that make no whole id.
    A file must fit a task's memory (Spark reads binary files whole, up to 2 GB).
    """
    step = block_bytes // width * width

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [
                np.flatnonzero(np.frombuffer(ids, f"<u{width}", len(ids) // width) == separator) + begin
                for ids, begin in zip(batch["ids"], batch["begin"], strict=True)
            ]
            yield batch[["file", "begin"]].assign(ends=ends)

    files = spark.read.format("binaryFile").load(path).where("length > 0")
    begins = F.explode(F.expr(f"sequence(0L, length - 1, {step}L)")).alias("at")
    blocks = files.select(F.col("path").alias("file"), "content", begins)
    blocks = blocks.select("file", (F.col("at") / width).cast("long").alias("begin"), F.expr(f"substring(content, int(at) + 1, {step})").alias("ids"))
    found = materialize(blocks.mapInPandas(search, "file string, begin long, ends array<long>"), "separators")

    # One row per file: where it starts in the stream, and the last separator before it.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    last = found.groupBy("file").agg(F.max(F.array_max("ends")).alias("last"))
    sizes = files.select(F.col("path").alias("file"), F.expr(f"length div {width}").alias("size"))
    placed = sizes.join(last, "file").withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = placed.withColumn("earlier", F.coalesce(F.max(F.col("last") + F.col("offset")).over(before), F.lit(-1)))
    placed = materialize(placed, "files")

    in_file = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.withColumn("carried", F.max(F.array_max("ends")).over(in_file)).where("size(ends) > 0")
    carried = carried.join(placed.select("file", "offset", "earlier"), "file")
    carried = carried.withColumn("previous", F.coalesce(F.col("carried") + F.col("offset"), "earlier"))
    ends = F.transform("ends", lambda end: end + F.col("offset"))
    rows = carried.select("previous", ends.alias("ends")).select("previous", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.expr("ends[i - 1]")) + 1
    ended = rows.select(start.alias("start"), (F.col("end") - start).alias("tokens"), F.lit(True).alias("ended"))
    tail = placed.agg(F.sum("size").alias("all"), F.coalesce(F.max(F.col("last") + F.col("offset")), F.lit(-1)).alias("last"))
    tail = tail.where("all > last + 1").selectExpr("last + 1 AS start", "all - last - 1 AS tokens", "false AS ended")
    return ended.union(tail)
