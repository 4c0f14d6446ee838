"""Find benchmark items inside texts by their rarest shingles and SimHash over windows of an item's size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.repeats import BitTable, stored
from ledgerlake.llm.rolling import U64, mix
from ledgerlake.llm.shingles import shingles

RADIUS = 23      # bits of 64 that the fingerprints of a window and its item may differ in
ITEM = "item_id string, item long, words int, print long, shingles array<long>"


def _sized(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Shingles bound to the size of the items that they are looked up for."""
    return mix(hashes + words * U64(0x9FB21C651E98DF25))


def _fingerprints(hashes: np.ndarray, length: int) -> np.ndarray:
    """SimHash of every run of ``length`` shingles."""
    signs = np.unpackbits(mix(hashes).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return np.packbits(sums[length:] - sums[:-length] > 0, axis=1).view(np.uint64).ravel()


def _items(benchmark: DataFrame, item: str, text: str, words: int) -> DataFrame:
    """One row per non-empty benchmark item with its size, fingerprint and shingles; ``item`` names its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, offsets in shingles(batch.column("text"), words):
                sizes = [len((value.as_py() or "").encode().split()) for value in batch.column("text").slice(first, len(offsets) - 1)]
                rows = [(first + i, n, hashes[a:b]) for i, (n, a, b) in enumerate(zip(sizes, offsets[:-1], offsets[1:])) if n]
                yield pa.record_batch({
                    "item_id": batch.column("item_id").take(pa.array([r[0] for r in rows], pa.int64())),
                    "item": pa.array([int(mix(np.bitwise_xor.reduce(mix(r[2] + np.arange(len(r[2]), dtype=np.uint64)), keepdims=True)).view(np.int64)[0])
                                      for r in rows], pa.int64()),
                    "words": pa.array([r[1] for r in rows], pa.int32()),
                    "print": pa.array([int(_fingerprints(r[2], len(r[2])).view(np.int64)[0]) for r in rows], pa.int64()),
                    "shingles": pa.array([r[2].view(np.int64) for r in rows], pa.list_(pa.int64()))})

    return benchmark.select(F.col(item).cast("string").alias("item_id"), F.col(text).cast("string").alias("text")).mapInArrow(run, ITEM)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", words: int = 5, least: float = 0.8) -> DataFrame:
    """Return one row per document and benchmark item that it holds: ``id``, ``item``, ``similarity``
    and ``start`` (first word of the most similar window, from 0).

    Windows have the item's number of words; a text that is shorter, but has at least ``least`` of the
    item's number of shingles, is one window. The similarity of a window and an item is
    the weighted Jaccard index of their five-word shingles. A shingle weighs one over the number of
    different items that hold it, so phrases common to many items count little. A window can only be
    similar enough if it has one of the item's rarest shingles, those that together hold more than
    ``1 - least`` of its weight. So an item is looked up by these, and compared if the SimHashes differ
    in at most ``RADIUS`` bits. Items with the same
    words are one item for this, and each of their ids is returned.

    Which shingles the benchmark has is sent to the tasks as a bit table of fixed size, so only
    windows that can be similar enough are fingerprinted. An item of fewer than five words is one
    shingle and is found wherever these words stand in a row. Null and empty texts and items match nothing.
    Rows with equal ids count as one document; other columns are not read.
    """
    every = stored(_items(benchmark, item, item_text, words), "benchmark-items")
    items = stored(every.drop("item_id").dropDuplicates(["item"]), "benchmark-texts")
    each = items.select("item", "words", F.explode(F.array_distinct("shingles")).alias("shingle"))
    weights = each.groupBy("shingle").agg((1 / F.count("*")).alias("weight"))
    rarest = Window.partitionBy("item").orderBy(F.desc("weight"), "shingle")
    owned = stored(each.join(weights, "shingle").withColumns({
        "ahead": F.sum("weight").over(rarest) - F.col("weight"), "total": F.sum("weight").over(Window.partitionBy("item"))})
        .withColumn("rare", F.col("ahead") <= (1 - least) * F.col("total") + 1e-9), "benchmark-shingles")
    context = items.sparkSession.sparkContext
    any_size = context.broadcast(BitTable.of(each.select(F.col("shingle").alias("hash"))))

    def sized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("shingle").to_numpy().view(np.uint64)
            sizes = batch.column("words").to_numpy().astype(np.uint64)
            yield pa.record_batch({"hash": _sized(hashes, sizes).view(np.int64)})

    by_size, rare = (context.broadcast(BitTable.of(rows.select("words", "shingle").mapInArrow(sized, "hash long")))
                     for rows in (owned, owned.where("rare")))
    sizes = sorted(row.words for row in items.select("words").distinct().collect())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, lengths, prints, contents = [], [], [], [], []
            for first, hashes, offsets in shingles(batch.column("text"), words):
                hits = np.r_[0, np.cumsum(any_size.value.has(hashes))]
                for text_ in np.flatnonzero(hits[offsets[1:]] > hits[offsets[:-1]]):
                    own = hashes[offsets[text_]:offsets[text_ + 1]]
                    for size in sizes:
                        if size < words:
                            continue
                        length = size - words + 1
                        if len(own) < least * length - 1e-9:
                            break
                        span = min(length, len(own))
                        known = np.r_[0, np.cumsum(by_size.value.has(_sized(own, np.array([size], np.uint64))))]
                        # Shingles of no item weigh 1 each, as much as any, so too many rule a window out.
                        enough = span - length * (1 - least) / least - 1e-9
                        found = np.flatnonzero(known[span:] - known[:-span] >= max(enough, 1))
                        if len(found):
                            low, high = found[0], found[-1] + span
                            near = _fingerprints(own[low:high], span)
                            for start in found.tolist():
                                rows.append(first + int(text_))
                                starts.append(start)
                                lengths.append(size)
                                prints.append(int(near[start - low].astype(np.int64)))
                                contents.append(own[start:start + span].view(np.int64))
            for size in (size for size in sizes if size < words):
                for first, hashes, offsets in shingles(batch.column("text"), size):
                    places = np.flatnonzero(by_size.value.has(_sized(hashes, np.array([size], np.uint64))))
                    text_ = np.searchsorted(offsets, places, side="right") - 1
                    # The first place of each item in a text is enough.
                    _, once = np.unique(np.stack([text_.astype(np.uint64), hashes[places]]), axis=1, return_index=True)
                    for place, row in zip(places[once].tolist(), text_[once].tolist()):
                        rows.append(first + row)
                        starts.append(place - int(offsets[row]))
                        lengths.append(size)
                        prints.append(int(_fingerprints(hashes[place:place + 1], 1).view(np.int64)[0]))
                        contents.append(hashes[place:place + 1].view(np.int64))
            keys = [np.unique(own[rare.value.has(_sized(own.view(np.uint64), np.array([size], np.uint64)))])
                    for own, size in zip(contents, lengths)]
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(rows, pa.int64())), "start": pa.array(starts, pa.int32()),
                "words": pa.array(lengths, pa.int32()), "print": pa.array(prints, pa.int64()),
                "shingles": pa.array(contents, pa.list_(pa.int64())), "keys": pa.array(keys, pa.list_(pa.int64()))})

    kind = dict(documents.select(id).dtypes)[id]
    found = documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        windows, f"id {kind}, start int, words int, print long, shingles array<long>, keys array<long>")
    index = stored(owned.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"), F.max("total").alias("total"),
        F.collect_list(F.when(F.col("rare"), F.col("shingle"))).alias("rare"))
        .join(items.select("item", "words", F.col("print").alias("item_print")), "item"), "benchmark-index")
    # A window and an item can have several rare shingles in common; they are compared at the first.
    pairs = found.withColumn("key", F.explode("keys")).join(index.withColumn("key", F.explode("rare")), ["words", "key"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).where(
        F.col("key") == F.get(F.array_intersect("keys", "rare"), F.lit(0)))
    shared = F.aggregate(F.array_intersect("shingles", F.map_keys("weights")), F.lit(0.0),
                         lambda total, s: total + F.element_at("weights", s))
    strange = F.size(F.filter("shingles", lambda s: ~F.map_contains_key("weights", s)))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"))).alias("best")
    return (pairs.withColumn("similarity", shared / (F.col("total") + strange)).where(F.col("similarity") >= least)
            .groupBy("id", "item").agg(best).join(every.select("item", "item_id").distinct(), "item")
            .groupBy("id", "item_id").agg(F.max("best").alias("best"))
            .select(F.col("id").alias(id), F.col("item_id").alias(item), "best.similarity", (-F.col("best.before")).alias("start")))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, and which."""
    documents, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(documents, benchmark)
