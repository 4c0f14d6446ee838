"""Rank all documents of a corpus for a set of queries by the words they share.

Documents are scored term at a time. A task takes a part of the documents and goes through each
query's terms, rarest first, adding what a term is worth to the accumulators of the documents that
hold it. Once all terms that are left could not lift a new document to the k-th place, no
accumulators are added any more; those that can still get there are completed exactly. Only a
task's best documents leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from ledgerlake.llm.folding import fold_table, utf8
from ledgerlake.llm.repeats import stored

FREQUENCY_SCALE = 1_000_000_000
WORDS = fold_table(digits=True)
QUERY_CHARS = 8_000_000      # text of the queries that are answered together
SHARD_POSTINGS = 2_000_000   # postings that a task scores together


def document_terms(documents: DataFrame, vocabulary: dict[bytes, int], id: str, text: str) -> DataFrame:
    """For each document with terms its ``id``, number of terms ``n``, and the ``terms`` (numbers) and
    ``counts`` of those in the vocabulary."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            size, terms, counts, ends = [], [], [], [0]
            for value in utf8(batch["text"]):
                words = value.translate(WORDS).split()
                found = Counter(map(number, words))
                found.pop(None, None)
                size.append(len(words))
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            rows = pa.record_batch({
                "id": batch["id"], "n": pa.array(size, pa.int64()),
                "terms": pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                "counts": pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64()))})
            yield rows.filter(pc.greater(rows["n"], 0))

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"id {kind}, n long, terms array<int>, counts array<long>")


@dataclass
class Query:
    """Terms of a query by falling weight, so the rarest come first."""

    terms: np.ndarray
    weights: np.ndarray
    floor: int = 0                              # score at the k-th place so far
    best: np.ndarray | None = None              # the k highest scores so far


class Shard:
    """Postings of some documents: who holds a term, and what the term is worth there per unit of weight."""

    def __init__(self, rows: pa.Table, documents: int, length: int, n_terms: int):
        n = rows["n"].to_numpy()
        norm = 50 + (50 * n * documents) // length
        terms, counts = (rows[name].combine_chunks() for name in ("terms", "counts"))
        holder = np.repeat(np.arange(len(n)), pc.list_value_length(terms).to_numpy())
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy()
        order = np.argsort(term, kind="stable")
        self.size = len(n)
        self.holder = holder[order]
        self.gain = ((FREQUENCY_SCALE * count) // (1000 * count + 20 * norm[holder]))[order]
        self.ends = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.ends))
        if len(held):
            self.highest[held] = np.maximum.reduceat(self.gain, self.ends[held])
        place = np.empty(self.size, dtype=np.int64)
        place[pc.sort_indices(rows["id"], null_placement="at_start").to_numpy()] = np.arange(self.size)
        self.place = place

    def search(self, query: Query, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents that may be among the query's ``k`` best, and their scores."""
        held = self.highest[query.terms] > 0
        terms, weights = query.terms[held], query.weights[held]
        bounds = weights * self.highest[terms]
        left = np.r_[np.cumsum(bounds[::-1])[::-1][1:], 0]    # what later terms can add at most
        reached = np.cumsum(bounds)
        scores = np.zeros(self.size, dtype=np.int64)
        alive = None
        for i, term in enumerate(terms):
            span = slice(self.ends[term], self.ends[term + 1])
            holder, gain = self.holder[span], self.gain[span]
            if alive is not None:
                kept = alive[holder]
                holder, gain = holder[kept], gain[kept]
            scores[holder] += weights[i] * gain
            if alive is None and left[i] < max(query.floor, reached[i]):
                kth = query.floor
                if self.size > k and left[i] >= kth:
                    kth = max(kth, int(np.partition(scores, self.size - k)[self.size - k]))
                if left[i] < kth:
                    alive = (scores > 0) & (scores + left[i] >= kth)
        found = np.flatnonzero(scores if alive is None else alive & (scores >= query.floor))
        found = found[scores[found] > 0]
        found = found[np.lexsort((self.place[found], -scores[found]))[:k]]
        best = scores[found] if query.best is None else np.sort(np.r_[query.best, scores[found]])[::-1][:k]
        query.best, query.floor = best, int(best[k - 1]) if len(best) >= k else 0
        return found, scores[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch["terms"].flatten()) + len(batch)
        if size >= SHARD_POSTINGS:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if size:
        yield pa.Table.from_batches(waiting)


def _best_of_tasks(index: DataFrame, queries: list[Query], documents: int, length: int, n_terms: int, k: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [Query(query.terms, query.weights) for query in shared.value]
        for rows in _shards(batches):
            shard = Shard(rows, documents, length, n_terms)
            found = [shard.search(query, k) for query in own]
            at = np.concatenate([documents for documents, _ in found])
            yield pa.record_batch({
                "query": np.repeat(np.arange(len(own), dtype=np.int32), [len(documents) for documents, _ in found]),
                "id": rows["id"].combine_chunks().take(pa.array(at)), "score": np.concatenate([scores for _, scores in found])})

    kind = index.schema["id"].dataType.simpleString()
    return index.mapInArrow(run, f"query int, id {kind}, score long")


def _search(documents: DataFrame, texts: dict, query_kind: StructField, id: str, text: str, k: int) -> DataFrame:
    """Answer the queries of one block: ``texts`` has the terms of each query by its id."""
    spark = documents.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts.values())))}
    index = stored(document_terms(documents, vocabulary, id, text), "search-index")
    n, length = index.agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(vocabulary), dtype=np.int64)
    for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
    queries = []
    for terms in texts.values():
        own = np.array(sorted(vocabulary[term] for term in terms), dtype=np.int64)
        own = own[np.argsort(-weight[own], kind="stable")]
        queries.append(Query(own, weight[own]))
    names = spark.createDataFrame(list(enumerate(texts)), StructType([StructField("query", IntegerType()), query_kind]))
    best = _best_of_tasks(index, queries, n, length or 1, len(vocabulary), k)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "query").select(query_kind.name, "rank", F.col("id").alias(id), "score")


def best_documents(documents: DataFrame, queries: DataFrame, id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text", k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: ``query_id``, ``rank``, ``id``, ``score``.

    Equal scores are ordered by ``id``. Documents that share no term with a query are not returned for
    it; a query without terms gets no rows. Rows of ``queries`` with the same id are one query with the
    terms of all. Repeated documents are ranked one by one. Null texts have no terms; null ids are kept.
    ``id`` and ``query_id`` must have different names. Other columns are not read.

    Queries are answered in blocks of about ``QUERY_CHARS`` characters, so what is sent to the tasks
    does not grow with their number.
    """
    spark = documents.sparkSession
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).cast("string").alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    kind = StructField(query_id, queries.schema[query_id].dataType)
    results = []
    for block in range(blocks):
        texts: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toLocalIterator():
            texts.setdefault(row.id, set()).update((row.text or "").encode("utf-8", "replace").translate(WORDS).split())
        if any(texts.values()):
            results.append(_search(documents, texts, kind, id, text, k))
    if not results:
        schema = StructType([kind, StructField("rank", IntegerType()), documents.schema[id]])
        return spark.createDataFrame([], schema).withColumn("score", F.lit(0).cast("long"))
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return best_documents(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
