"""Turn raw documents into packed training sequences.

Documents without a recognizable language go, one document of each group of near
copies stays, secrets are masked, sources are mixed to more even weights, and the
result is packed into sequences. Each stage is written as a table before the
next one reads it, so a failed run can go on from the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.language import UNDETERMINED, language, learn_languages
from fleetpulse.llm.mixing import mix_sources
from fleetpulse.llm.packing import pack_documents
from fleetpulse.llm.secrets import learn_formats, masked
from fleetpulse.llm.simhash import without_near_duplicates
from fleetpulse.llm.vocabulary import vocabulary_file
from fleetpulse.plans.publish import materialize
from fleetpulse.sources.tables import read_table

# Smallest mean probability of the words' own languages.
LEAST_SURE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, and those whose words belong to no language by at least ``LEAST_SURE``.

    Texts that mix languages stay, however evenly.
    """
    found = docs.withColumn("_found", language("text", learn_languages(docs)))
    return found.where((F.col("_found.lang") != UNDETERMINED) & (F.col("_found.sure") >= LEAST_SURE)).drop("_found")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose fingerprints are close."""
    return without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every credential in the texts."""
    hidden = docs.withColumn("text", masked("text", learn_formats(docs)))
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that no source dominates as much."""
    return mix_sources(docs).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    return pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
