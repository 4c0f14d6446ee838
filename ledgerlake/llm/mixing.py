"""Mix the sources of a corpus to target weights by weighted fair queueing."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
# Prefix sums are taken inside (source, slot) groups, so that one source's documents are
# spread over this many tasks.
SLOTS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source (``source``, ``source_size``).

    Weights are dealt to the sources in code point order, null last. A source is taken at most
    ``most`` times over; what it can't give is shared out again by weight. That fills all sources
    to one common level per unit of weight, which is found from the sources sorted by the level at
    which they run out.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy("runs_out", "rank").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("rank") % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(most)
    level = ((F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (sizes.withColumn("rank", F.row_number().over(order) - 1)
            .withColumns({"weight": weight, "full": full}).withColumn("runs_out", F.col("full") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("target", F.least("full", F.col("weight") * F.max("level").over(everything)))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                most: float = 2, id: str = "doc_id", source: str = "source", text: str = "text",
                seed: int = 17, carry: bool = False) -> DataFrame:
    """Say how many words the mix takes from each document, and when.

    The documents of a source are shuffled by a hash. A document's virtual finish time is the
    words of its source up to and with it, over the source's target; a second round through the
    source goes on from there. All sources reach their targets at time 1, where their words add
    up to ``share`` of the corpus (or ``most`` times the corpus if that is less), so the queue is
    sorted by finish time and cut there. The one document of a source that is open at the cut is
    taken in part.

    Returns one row per input row in the order of the queue: ``id``, ``size`` (words),
    ``source_size``, ``target``, ``finish`` (null where the target is 0) and ``taken`` (words,
    repeats counted). With ``carry`` it returns what the mix consists of instead: one row per round
    in which a document is taken, with that round's ``finish`` and ``taken``, and ``document``, a
    struct of all input columns. Null texts have size 0; a null source is a source of its own.
    Reruns give the same rows.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    place = F.xxhash64(F.lit(seed), F.col(id), F.col(text))
    rows = documents.select(
        F.col(id).alias("id"), F.col(source).cast("string").alias("source"), name.alias("name"),
        word_count(F.col(text)).alias("size"), place.alias("place"),
        F.shiftrightunsigned(place, 52).alias("slot"),
        *([F.struct(*[documents[c] for c in documents.columns]).alias("document")] if carry else []))
    slots = rows.groupBy("name", "slot").agg(F.first("source").alias("source"), F.sum("size").alias("words"))
    sizes = slots.groupBy("name").agg(F.first("source").alias("source"), F.sum("words").alias("source_size"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"), "source_size", "target")
    earlier = Window.partitionBy("name").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("name", "slot", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ahead")).join(
        targets, "name")
    queue = Window.partitionBy("name", "slot").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    goal, start = F.round("target").cast("long"), F.col("start")
    rounds = F.array(*[F.struct(
        F.try_divide((begun + F.col("size")).cast("double"), F.col("target")).alias("finish"),
        F.greatest(F.lit(0), F.least(F.col("size"), goal - begun)).cast("long").alias("taken"))
        for begun in (start + F.col("source_size") * n for n in range(ceil(most)))])
    mixed = (rows.withColumn("within", F.coalesce(F.sum("size").over(queue), F.lit(0)))
            .join(slots, ["name", "slot"]).withColumn("start", F.col("ahead") + F.col("within"))
            .withColumn("rounds", rounds))
    shown = [F.col("id").alias(id), "size", "source_size", "target"]
    if carry:
        mixed = mixed.select(*shown, "document", F.inline("rounds")).where("taken > 0")
    else:
        mixed = mixed.select(*shown, F.col("rounds")[0]["finish"].alias("finish"), F.aggregate(
            "rounds", F.lit(0).cast("long"), lambda total, r: total + r["taken"]).alias("taken"))
    return mixed.orderBy(F.col("finish").asc_nulls_last())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources, weighted 5, 2 and 1, takes from every document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
