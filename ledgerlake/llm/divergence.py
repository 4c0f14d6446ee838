"""Find sources that write differently from others in the same language.

Every source gives each common term of its language a smoothed probability. Two sources are
compared term by term with a symmetric divergence, summed over all those terms. The comparison is
cut like a cube into cells of (sources, sources, terms): a task gets the slices of two blocks of
sources for one block of terms, compares them, and the cells' sums are added along the terms. So no
task holds a language's vocabulary or all its sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.folding import fold_table, utf8
from ledgerlake.llm.repeats import stored

SCALE = 1_000_000_000    # probabilities are whole billionths
SOURCES, TERMS = 64, 4096   # about how many sources and terms make a block
MOST_COUNTERS = 300_000  # terms that a task counts before it passes them on

LETTERS = fold_table(digits=False)
COUNTS = "lang string, source string, term string, count long, documents long"


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences of each term, and documents that hold it, by ``lang`` and ``source``.

    A task adds up its own documents first, so a very common term is a few rows a task.
    """

    def rows(found: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, holders) in found.items():
            yield pa.record_batch({
                "lang": pa.repeat(lang, len(counts)), "source": pa.repeat(source, len(counts)),
                "term": pa.array(counts.keys(), pa.binary()).view(pa.string()), "count": pa.array(counts.values(), pa.int64()),
                "documents": pa.array(map(holders.__getitem__, counts), pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), utf8(batch["text"])):
                counts, holders = found.setdefault((lang, source), (Counter(), Counter()))
                once = Counter(text.translate(LETTERS).split())
                size -= len(counts)
                counts.update(once)
                holders.update(once.keys())
                size += len(counts)
                if size > MOST_COUNTERS:
                    yield from rows(found)
                    found, size = {}, 0
        yield from rows(found)

    return documents.mapInArrow(run, COUNTS).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _probability(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)); decimals keep the product exact."""
    share = F.call_function("div", (count + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                            F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(20,0)"))
    return share + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _compare(key: tuple, rows: pa.Table) -> pa.Table:
    """Sum the divergences of one cell: the sources of block ``a`` against those of block ``b``."""
    lang, a, b = (value.as_py() for value in key[:3])
    names = rows.filter(pc.is_null(rows["term"]))
    sources = names["source"].to_pylist()
    block = names["block"].to_numpy()
    p = np.repeat(names["p"].to_numpy()[:, None], names["terms"][0].as_py(), axis=1)
    counted = rows.filter(pc.is_valid(rows["term"]))
    if len(counted):
        at = pc.index_in(counted["source"], names["source"].combine_chunks()).to_numpy()
        term = counted["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        p[at, term] = counted["p"].to_numpy()
    second = np.flatnonzero(block == b)
    found = []
    for i in np.flatnonzero(block == a):
        others = second[second > i] if a == b else second
        apart = p[others] - p[i]
        sums = (apart * apart // (p[others] + p[i])).sum(axis=1)
        for j, value in zip(others, sums.tolist()):
            found += [(sources[i], sources[j], value), (sources[j], sources[i], value)]
    source, item, value = zip(*found) if found else ((), (), ())
    return pa.table({"lang": pa.array([lang] * len(found), pa.string()), "source": pa.array(source, pa.string()),
                     "item": pa.array(item, pa.string()), "value": pa.array(value, pa.int64())})


def source_divergence(documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
                      least_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language, and name the terms that set each source apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In the part ``pair`` the item
    is another source of the language and the value their divergence over all terms that stand in
    ``least_documents`` documents of the language or more; sources without such terms are compared too,
    and a language without any gives 0. In the part ``term`` the items are the ``top_terms`` terms that
    the source uses more than its language does. Ranks start at 1 with the highest value; ties go by
    the item. A null language, source or text is empty. Other columns are not read.
    """
    rows = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias) for name, alias in
                              ((lang, "lang"), (source, "source"), (text, "text"))])
    term = Window.partitionBy("lang", "term")
    kept = stored(count_terms(rows).select(
        "lang", "source", "term", "count", F.sum("count").over(term).alias("in_lang"), F.sum("documents").over(term).alias("holders"),
        (F.row_number().over(term.orderBy("source")) == 1).cast("int").alias("first"),
    ).where(F.col("holders") >= least_documents).drop("holders"), "source-terms")

    langs = kept.groupBy("lang").agg(F.sum("first").alias("terms"), F.sum("count").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])
    in_lang = Window.partitionBy("lang")
    groups = stored(groups.withColumn("blocks", F.ceil(F.count("source").over(in_lang) / SOURCES)).select(
        "*", F.pmod(F.xxhash64("source"), "blocks").alias("block"),
        F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)).alias("term_blocks")), "source-groups")
    kept = kept.join(groups, ["lang", "source"]).withColumn("p", _probability(F.col("count"), F.col("total"), F.col("terms")))

    q = _probability(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    distinctive = kept.withColumn("q", q).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    distinctive = distinctive.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    slice_of = F.pmod(F.xxhash64("term"), "term_blocks").alias("slice")
    sizes = kept.where("first = 1").select("lang", slice_of).groupBy("lang", "slice").agg(F.count("*").alias("terms"))
    unseen = _probability(F.lit(0), F.col("total"), F.col("terms")).alias("p")
    headers = groups.select("lang", "source", "block", "blocks", unseen, F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("slice"))
    headers = headers.join(sizes, ["lang", "slice"], "left").na.fill(0, ["terms"]).withColumn("term", F.lit(None).cast("string"))
    counted = kept.select("lang", slice_of, "source", "block", "blocks", "p", F.lit(0).alias("terms"), "term")
    # Each slice goes to every cell that compares its sources.
    cells = headers.select(counted.columns).unionByName(counted).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other", "blocks")
    pairs = cells.groupBy("lang", "a", "b", "slice").applyInArrow(_compare, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(distinctive)


def audited_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all documents diverge, and by which terms."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
