"""Mix document sources to target weights by temperature.

Each source's share of the tokens is raised to one exponent: 1 keeps the natural
mix, 0 makes all sources equal. The exponent is bisected for a target entropy of
the mix or a limit on repetition. The weights become token budgets, and each
budget is spent on permutations of the source: whole passes in new orders, then
the beginning of one more. A pass is ordered by hashes, whose leading bits form
blocks; only the block in which a budget runs out is summed row by row.

Everything is DataFrame operations. Repeating more evens out the mix without
losing a document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

MAX_REPEATS = 2.0
# Bits of a pass's order that number its blocks, of 63.
BLOCK_BITS = 12
IN_BLOCK = 63 - BLOCK_BITS
# Exponents tried in one job (four halvings of the interval), and jobs.
TRIED = 15
JOBS = 5
# Entropy targets below the natural mix's need exponents above 1.
SHARPEST = 8.0


def token_estimate(text: str = "text") -> Column:
    """About how many tokens text column ``text`` has, with or without spaces; 0 for null.

    Counts ASCII letters in fours, digits in pairs and every sign, and of other
    characters the bytes beyond their first.
    """
    body = F.col(text)
    pieces = F.regexp_count(body, F.lit(r"[A-Za-z]{1,4}+|[0-9]{1,2}+|[\p{Punct}]"))
    return F.coalesce(pieces + F.octet_length(body) - F.char_length(body), F.lit(0)).cast("long")


def exponent(shares: DataFrame, max_repeats: float, target_entropy: float | None, budget: float | None) -> float:
    """The smallest exponent whose mix keeps the limit.

    ``shares`` has one positive ``share`` per source, adding up to 1. The limit is
    ``target_entropy`` (in nats) if given, else ``max_repeats``. ``budget`` is the
    size of the mix over the size of all sources; without it the mix is just
    large enough to take every source once.
    """
    low, high = 0.0, 1.0 if target_entropy is None else SHARPEST
    for _ in range(JOBS):
        tried = [low + (high - low) * i / (TRIED + 1) for i in range(TRIED + 1)]
        found = shares.agg(*[m for i, x in enumerate(tried) for m in _measures(x, i)]).first()
        for i, x in enumerate(tried):
            total, logs, most, least = (found[f"{name}{i}"] for name in ("total", "logs", "most", "least"))
            if total is None:
                return 1.0
            if target_entropy is None:
                kept = most * (budget / total if budget else 1 / least) <= max_repeats * (1 + 1e-9)
            else:
                kept = math.log(total) - x * logs / total <= target_entropy + 1e-9
            if kept:
                high = x
                break
            low = x
        if high <= low or high == 0:
            break
    return high


def _measures(x: float, i: int) -> list[Column]:
    """Sums over sources for exponent ``x``: of the powers, of powers times logs, and the extremes of repetition."""
    power, repeats = F.pow("share", F.lit(x)), F.pow("share", F.lit(x - 1))
    return [
        F.sum(power).alias(f"total{i}"),
        F.sum(power * F.ln("share")).alias(f"logs{i}"),
        F.max(repeats).alias(f"most{i}"),
        F.min(repeats).alias(f"least{i}"),
    ]


def _order(key: str, turn: Column) -> Column:
    """Where a row lies in pass ``turn`` of its source: a hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.col(key), turn.cast("int")), 1)


def source_budgets(
    sizes: DataFrame, max_repeats: float, target_entropy: float | None, budget: int | None
) -> DataFrame:
    """Per ``source``: ``repeats`` of it in the mix, whole passes ``full`` and tokens ``rest`` of the last pass.

    ``sizes`` has ``source`` and ``tokens`` per row. A source without tokens is taken once.
    """
    totals = materialize(sizes.groupBy("source").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    whole = totals.agg(F.sum("tokens")).first()[0] or 0
    shares = totals.where("tokens > 0").select((F.col("tokens") / F.lit(whole)).alias("share"))
    size = budget / whole if budget and whole else None
    x = exponent(shares, max_repeats, target_entropy, size)
    found = shares.agg(*_measures(x, 0)).first()
    scale = 1.0 if not whole else size / found["total0"] if size else 1 / found["least0"]
    share = F.col("tokens") / F.lit(max(whole, 1))
    repeats = F.when(F.col("tokens") > 0, F.round(F.pow(share, F.lit(x - 1)) * F.lit(scale), 9)).otherwise(1.0)
    budgets = totals.withColumn("repeats", repeats).withColumn("full", F.floor("repeats").cast("int"))
    return budgets.select("source", "repeats", "full", ((F.col("repeats") - F.col("full")) * F.col("tokens")).alias("rest"))


def _last_pass(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per ``source`` with a part of a pass left to fill: ``cut``, the last place in that pass within the budget."""
    partial = budgets.where("rest > 0").withColumnRenamed("source", "of")
    rows = sizes.join(partial, F.col("source").eqNullSafe(F.col("of"))).withColumn("place", _order("key", F.col("full")))
    rows = rows.select("of", "rest", "place", "tokens", F.shiftright("place", IN_BLOCK).alias("block"))
    blocks = rows.groupBy("of", "rest", "block").agg(F.sum("tokens").alias("here"))
    blocks = blocks.withColumn("upto", F.sum("here").over(Window.partitionBy("of").orderBy("block")))
    edge = blocks.where("upto > rest AND upto - here <= rest").selectExpr("of AS source", "block AS last", "upto - here AS before")
    inside = rows.join(edge, F.col("of").eqNullSafe(F.col("source")) & (F.col("block") == F.col("last")))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("of").orderBy("place"))
    taken = inside.withColumn("upto", upto).groupBy("source", "last")
    start = F.shiftleft(F.col("last").cast("long"), IN_BLOCK) - 1
    return taken.agg(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))).alias("cut")).select(
        F.col("source").alias("of"), F.coalesce("cut", start).alias("cut")
    )


def mix_sources(
    docs: DataFrame,
    source: str = "source",
    key: str = "doc_id",
    tokens: Column | None = None,
    max_repeats: float = MAX_REPEATS,
    target_entropy: float | None = None,
    budget: int | None = None,
) -> DataFrame:
    """The rows of ``docs``, repeated to the mix, with ``epoch`` and ``position``.

    ``epoch`` counts a row's copies from 0. Reading the mix in order of
    ``position`` (0 to 1) meets every source at its weight throughout.
    ``tokens`` measures a row; by default :func:`token_estimate` does. Without a
    ``budget`` in tokens, every row is taken at least once; with one, sources over
    their budget give a random part. Rows with a null source are a source of their own,
    and repeated rows count and stay like others. Columns of ``docs`` called ``epoch`` or
    ``position`` are replaced.
    """
    docs = docs.drop("epoch", "position")
    columns = docs.columns
    sizes = docs.select(
        F.col(source).alias("source"), F.xxhash64(key).alias("key"), (token_estimate() if tokens is None else tokens).alias("tokens")
    )
    sizes = materialize(sizes, "sizes")
    budgets = materialize(source_budgets(sizes, max_repeats, target_entropy, budget), "budgets")
    cuts = _last_pass(sizes, budgets)
    plan = budgets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
    plan = plan.select(*[F.col(c).alias(f"_mix_{c}") for c in ("source", "repeats", "full", "cut")])
    rows = docs.withColumn("_mix_key", F.xxhash64(key)).join(
        materialize(plan, "mix"), F.col(source).eqNullSafe(F.col("_mix_source"))
    )
    more = F.coalesce(_order("_mix_key", F.col("_mix_full")) <= F.col("_mix_cut"), F.lit(False)).cast("int")
    copies = rows.withColumn("_mix_copies", F.col("_mix_full") + more).where("_mix_copies > 0")
    copies = copies.withColumn("epoch", F.explode(F.expr("sequence(0, _mix_copies - 1)")))
    place = (F.col("epoch") + _order("_mix_key", F.col("epoch")) / F.lit(2.0**63)) / F.col("_mix_repeats")
    return copies.select(*columns, "epoch", F.least(place, F.lit(1.0)).alias("position"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents' sources: which document comes where, and how often."""
    mix = mix_sources(read_table(spark, folder, "documents"))
    return mix.select("doc_id", "source", "epoch", "position")
