"""Prepare a corpus for training: five stages, each over all that the one before kept.

``run`` writes every stage's result to the shared folder and reads it back, so a lost
executor costs a stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.contamination import find_leaks
from ledgerlake.llm.mixing import mix_sources
from ledgerlake.llm.near_duplicates import keep_one
from ledgerlake.llm.repeats import stored
from ledgerlake.llm.secrets import redact_secrets
from ledgerlake.llm.toxicity import fit_toxicity, score_toxicity


def _text_key() -> Column:
    """Names a text, so that decisions hold for rows with null or repeated ids too."""
    return F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.withColumn("__key", _text_key()).join(keys.select("__key").distinct(), "__key", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose text is more likely toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_toxicity(docs.select(_text_key().alias("__key"), "text"), model, id="__key")
    return _without(docs, stored(scored.where("score >= 0.5"), "toxic-texts"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return keep_one(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, stored(find_leaks(docs.select(_text_key().alias("__key"), "text"), benchmark, id="__key"), "leaking-texts"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in the order of the mix, with the words to take from each; drop those not taken.

    A document that the mix takes twice is two rows, each at its own position.
    """
    mixed = mix_sources(docs, carry=True)
    return mixed.select("document.*", F.col("finish").alias("mix_position"), F.col("taken").alias("mix_words"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the mixed corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
