"""Score texts for toxicity with boosted trees over a few dense features."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.repeats import stored
from ledgerlake.llm.sampling import bounded_sample, held_out

# Insults that count from the start; further words are learned from labels.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch sie tu te toi ton ta tes vous "
                          "votre vos tú ti tus usted ustedes vosotros vuestro".split())
STEM = 5         # letters of a word's beginning that are learned as a stem
NEAR = 8         # words between an insult and the person addressed
_WORD = re.compile(r"[^\W_]+")
_OBFUSCATED = re.compile(r"[^\W\d_][0-9@$*#!+]+[^\W\d_]|(\w)\1\1")


def toxic_terms(texts: DataFrame, most_terms: int = 2_000) -> dict[str, float]:
    """Words and stems (marked by a final ``-``) far more frequent in toxic texts.

    Returns the log ratio of document frequencies for at most ``most_terms`` terms.
    ``texts`` has ``text`` and ``toxic``.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    stems = F.transform(F.filter(words, lambda w: F.length(w) >= STEM), lambda w: F.concat(F.substr(w, F.lit(1), F.lit(STEM)), F.lit("-")))
    of = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    ratio = (F.log((F.col("bad") + 0.5) / (of.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (of.get(0, 0) + 1)))
    rows = (texts.select("toxic", F.explode(F.array_distinct(F.concat(words, stems))).alias("term"))
            .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
            .where(F.col("bad") >= max(4, of.get(1, 0) // 200)).withColumn("ratio", ratio).where("ratio > 2")
            .orderBy((F.col("bad") * F.col("ratio")).desc(), "term").limit(most_terms).collect())
    return {insult: 4.0 for insult in INSULTS} | {row.term: row.ratio for row in rows}


def measure(text: str, terms: dict[str, float]) -> list[float]:
    """Lexicon hits and densities (words, stems), nearness to the second person, capitals,
    punctuation and obfuscation rates."""
    words = _WORD.findall(text.lower())
    n, size = max(len(words), 1), max(len(text), 1)
    whole = [i for i, word in enumerate(words) if word in terms]
    stems = [s for word in words if len(word) >= STEM and (s := terms.get(word[:STEM] + "-"))]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in whole)
    letters = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    return [float(len(whole)), len(whole) / n, sum(terms[words[i]] for i in whole) / n, float(len(stems)), len(stems) / n,
            sum(stems) / n, near / n, float(((letters >= 65) & (letters <= 90)).sum()) / size,
            (text.count("!") + text.count("?")) / size, sum(1 for _ in _OBFUSCATED.finditer(text)) / n]


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    trees: Model | None = None
    calibration: Model | None = None


def _measured(documents: DataFrame, terms: dict[str, float], id: str, text: str, more: str = "") -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(value.as_py() or "", shared.value) for value in batch.column("text")]
            kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch(kept | {"measures": pa.array(rows, pa.list_(pa.float64()))})

    kind = dict(documents.select(id).dtypes)[id]
    columns = [F.col(id).alias("id"), F.col(text).cast("string").alias("text")] + ([F.col(more).alias(more)] if more else [])
    schema = f"id {kind}, " + (f"{more} int, " if more else "") + "measures array<double>"
    return documents.select(*columns).mapInArrow(run, schema).withColumn("features", array_to_vector("measures"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text",
                 label: str = "toxic", most_rows: int = 30_000) -> ToxicityModel:
    """Learn from about ``most_rows`` labelled rows; rows held out are not read.

    Half of them give the lexicon, a third the trees and a sixth the calibration, so that no part
    judges words or scores that it was made from. Without toxic and clean labels in each part the
    model only has its word list.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull() & ~held_out(F.col(id))).select(
        F.col(id), F.col(label).cast("int").alias("toxic")).dropDuplicates([id])
    # Bounded by most_rows, so it is sent to the texts rather than the texts to it.
    known = F.broadcast(bounded_sample(known, id, most_rows))
    texts = documents.select(id, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).join(known, id)
    texts = stored(texts.withColumn("part", F.pmod(F.xxhash64(F.lit("part"), id), F.lit(6))), "toxicity-labels")
    terms = toxic_terms(texts.where("part < 3"))
    rows = stored(_measured(texts.where("part >= 3").withColumn("toxic", F.col("toxic") + 2 * (F.col("part") == 5).cast("int")),
                            terms, id, "text", "toxic").drop("features"), "toxicity-measures")
    rows = rows.withColumn("features", array_to_vector("measures"))
    if {row.toxic for row in rows.select("toxic").distinct().collect()} != {0, 1, 2, 3}:
        return ToxicityModel(terms)
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, seed=7).fit(rows.where("toxic < 2").coalesce(8))
    raw = trees.transform(rows.where("toxic >= 2")).select(
        vector_to_array("probability")[1].alias("raw"), (F.col("toxic") - 2).cast("double").alias("toxic"))
    return ToxicityModel(terms, trees, IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id`` and ``score``, the calibrated chance that a text is toxic (0 to 1).

    Null and empty texts are scored like texts without words. Null and repeated ids are kept; other
    columns are not read. A model without trees scores 1 where words of its list stand, else 0.
    """
    rows = _measured(documents, model.terms, id, text)
    if model.trees is None:
        return rows.select(F.col("id").alias(id), (F.col("measures")[0] > 0).cast("double").alias("score"))
    raw = model.trees.transform(rows).select("id", vector_to_array("probability")[1].alias("raw"))
    return model.calibration.transform(raw).select(
        F.col("id").alias(id), F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    scored = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
