"""Group near-duplicate texts by Order MinHash and banded alignment."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.repeats import BitTable, keyed_texts, stored
from ledgerlake.llm.rolling import U64, mix
from ledgerlake.llm.shingles import numbered, shingles

SKETCHES = 14    # pairs of k-mers per text; of texts with 0.9 of their words alike, 99 in 100 share one
ALIGNED = 5      # words of the k-mers that are aligned; shorter ones find more, but large groups then take far longer
PARTNERS = 4     # texts that a group of candidates is compared with in one quick pass
PASSES = 2       # quick passes, which leave less to do for the comparison of all pairs
BLOCK = 1000     # texts of a large group that are compared with as many others in one task


def order_minhash(hashes: np.ndarray, offsets: np.ndarray, sketches: int = SKETCHES) -> np.ndarray:
    """Per text and sketch, a hash of its two smallest k-mers in text order. No text may be empty."""
    out = np.empty((len(offsets) - 1, sketches), dtype=np.uint64)
    sizes, starts = np.diff(offsets), offsets[:-1]
    place = np.arange(len(hashes))
    top = np.iinfo(np.uint64).max
    for sketch in range(sketches):
        values = mix(hashes ^ mix(np.array([sketch + 1], dtype=np.uint64)))
        first = np.minimum.reduceat(values, starts)
        at_first = np.minimum.reduceat(np.where(values == np.repeat(first, sizes), place, len(values)), starts)
        values[at_first] = top
        second = np.minimum.reduceat(values, starts)
        at_second = np.minimum.reduceat(np.where(values == np.repeat(second, sizes), place, len(values)), starts)
        ahead, after = np.where(at_first <= at_second, (first, second), (second, first))
        out[:, sketch] = mix(ahead + U64(sketch)) ^ after * U64(3)
    return out


def rising(values: np.ndarray) -> np.ndarray:
    """Indices of a longest rising run of ``values``."""
    if not (np.diff(values) < 0).any():
        return np.arange(len(values))
    ends: list[int] = []     # smallest value that ends a run of each length
    last: list[int] = []     # and its index
    before = np.full(len(values), -1)
    for index, value in enumerate(values.tolist()):
        at = bisect_left(ends, value)
        ends[at:at + 1], last[at:at + 1] = [value], [index]
        before[index] = last[at - 1] if at else -1
    run = [last[-1]]
    while before[run[-1]] >= 0:
        run.append(before[run[-1]])
    return np.array(run[::-1])


def alignment(a: np.ndarray, b: np.ndarray, least: float, words: int = ALIGNED) -> float:
    """Share of words that two texts have in the same order, out of all their words.

    Both are arrays of numbered k-mers of ``words`` words, so each occurs once, and the best
    alignment is the longest rising run of positions. The words under its k-mers are shared, so a
    changed word costs itself and not all k-mers around it. More than ``least`` can't be shared if
    positions differ by more than the words that may be missing, so only a band is aligned.
    Returns 0 for less than ``least``.
    """
    sizes = len(a) + words - 1, len(b) + words - 1
    if min(sizes) < least * max(sizes):
        return 0.0
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=False, return_indices=True)
    near = np.abs(in_a - in_b) <= int((1 - least) * max(sizes)) + 1
    order = np.argsort(in_a[near])
    in_a, in_b = in_a[near][order], in_b[near][order]
    if not len(in_a):
        return 0.0
    run = rising(in_b)
    same = min(words + int(np.minimum(np.diff(places[run]), words).sum()) for places in (in_a, in_b))
    share = same / (sum(sizes) - same)
    return share if share >= least else 0.0


def shared_counts(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of common values for all pairs of a ``left`` and a ``right`` set. No set repeats a value."""
    text = np.repeat(np.arange(len(sets)), [len(values) for values in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    column, text = (np.cumsum(common) - 1)[column][common[column]], text[common[column]]
    order = np.argsort(column, kind="stable")
    column, text = column[order], text[order]
    same = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(common.sum()), 4096):
        part = slice(*np.searchsorted(column, [first, first + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[text[part], column[part] - first] = 1
        same += held[left] @ held[right].T
    return same


def block_links(keys: np.ndarray, labels: np.ndarray, kmers: list[np.ndarray], left: np.ndarray, right: np.ndarray,
                least: float, words: int = ALIGNED) -> list[tuple[int, int]]:
    """Links that join the labels of similar texts, from all pairs of a ``left`` and a ``right`` text.

    The words that two texts share in any order are counted for all pairs at once: a run of n common
    k-mers has n - 1 common neighbours and covers n + ``words`` - 1 words. Only pairs that share
    enough of them and have no common label yet are aligned.
    """
    sizes = np.array([len(k) for k in kmers]) + words - 1
    neighbours = [k[:-1].astype(np.uint64) << U64(32) | k[1:] for k in kmers]
    same = words * shared_counts(kmers, left, right) - (words - 1) * shared_counts(neighbours, left, right)
    enough = same >= least * (sizes[left][:, None] + sizes[right] - same) - 1e-3 * sizes[right]
    i, j = np.nonzero(enough & (labels[left][:, None] != labels[right]))
    i, j, labels, found = left[i], right[j], labels.copy(), []
    while len(i):
        a, b = i[0], j[0]
        if alignment(kmers[a], kmers[b], least) > 0:
            found.append((min(keys[a], keys[b]), max(keys[a], keys[b])))
            labels[labels == labels[b]] = labels[a]
            apart = labels[i] != labels[j]
            i, j = i[apart], j[apart]
        else:
            i, j = i[1:], j[1:]
    return found


def remaining_links(groups: DataFrame, kmers: DataFrame, least: float) -> DataFrame:
    """Compare all candidates whose labels differ (``groups``: ``sketch``, ``key``, ``label``).

    A group of more than ``BLOCK`` texts is cut into blocks by a hash, and each pair of blocks is a
    group of its own. Texts of the most common label are not compared with each other, so they
    are sent only to the blocks of the others.
    """
    counted = groups.groupBy("sketch", "label").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("who"))
    sketches = counted.groupBy("sketch").agg(
        F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("most"), F.sum("n").alias("n"),
        F.bit_xor("who").alias("who")).where("n > most AND n > 2")  # a group of two was compared by the first pass
    # Similar texts share several sketches; equal groups are compared once.
    sketches = sketches.groupBy("who", "n").agg(F.min_by(F.struct("sketch", "main", "most"), "sketch").alias("one")).select("one.*", "n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    whole = F.col("n") <= BLOCK
    others = F.when(whole, 1).otherwise(blocks(F.col("n") - F.col("most")))
    every = F.when(whole, 1).otherwise(others + blocks(F.col("most")))
    main = ~whole & (F.col("label") == F.col("main"))
    place = F.xxhash64("key", F.lit("block"))
    block = F.when(main, others + F.pmod(place, every - others)).otherwise(F.pmod(place, others)).cast("int")
    cells = groups.join(sketches, "sketch").select("sketch", "key", "label", block.alias("block"), F.explode(
        F.sequence(F.lit(0), F.when(main, others).otherwise(every) - 1)).alias("other")).select(
        "sketch", "key", "label", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(cell: pa.Table) -> pa.Table:
        block = cell["block"].to_numpy()
        left, right = (np.flatnonzero(block == cell[side][0].as_py()) for side in ("low", "high"))
        found = block_links(cell["key"].to_numpy(), cell["label"].to_numpy(), [
            np.frombuffer(k.as_py(), np.uint32) for k in cell["kmers"]], left, right, least)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return cells.join(kmers, "key").groupBy("sketch", "low", "high").applyInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """Label each linked key with the smallest key that it is connected to (``key``, ``label``)."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "near-links")
    labels = stored(both.groupBy(F.col("a").alias("key")).agg(F.least("key", F.min("b")).alias("label")), "near-labels")
    while True:
        near = both.join(labels, both["b"] == labels["key"]).select(
            F.col("a").alias("key"), "label", F.lit(None).cast("long").alias("old"))
        lower = labels.withColumn("old", F.col("label")).union(near).groupBy("key").agg(
            F.min("label").alias("label"), F.min("old").alias("old"))
        jump = labels.select(F.col("key").alias("label"), F.col("label").alias("next"))
        lower = stored(lower.join(jump, "label", "left").select("key", F.least("label", "next").alias("label"), "old"), "near-labels")
        labels = lower.drop("old")
        if not lower.where("label != old").limit(1).count():
            return labels


def similar_texts(documents: DataFrame, text: str = "text", words: int = 5, least: float = 0.8) -> DataFrame:
    """Link different texts that share at least ``least`` of their words in order.

    A word counts if it is shared in a run of ``ALIGNED``
    words, so pairs just above ``least`` with scattered edits can fall below it.
    Returns the labels of linked texts (``key``: hash of the text, ``label``). Texts are candidates
    if one of their sketches agrees. In each group of candidates all texts are compared with the smallest key, which is the same in most sketches of one large
    group of copies, and then with up to ``PARTNERS`` texts of other labels. That joins most similar
    texts; at last all candidates that still have different labels are compared.
    """
    texts = keyed_texts(documents, text)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, hashes, offsets in shingles(batch.column("text"), words):
                full = np.flatnonzero(np.diff(offsets))
                if len(full):
                    tuples = order_minhash(numbered(hashes, offsets), np.r_[offsets[full], offsets[-1]])
                    yield pa.record_batch({"sketch": tuples.ravel().view(np.int64), "key": np.repeat(keys[first + full], SKETCHES)})

    sketches = stored(texts.mapInArrow(sketch, "sketch long, key long"), "near-sketches")
    shared = sketches.groupBy("sketch").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high")
    groups = stored(sketches.join(shared.select("sketch"), "sketch").distinct(), "near-groups")
    wanted = texts.sparkSession.sparkContext.broadcast(BitTable.of(groups.select(F.col("key").alias("hash"))))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.value.has(batch.column("key").to_numpy().view(np.uint64))))
            keys = batch.column("key")
            for first, hashes, offsets in shingles(batch.column("text"), ALIGNED):
                # 32 bits are enough to tell apart the k-mers of two texts.
                short = (numbered(hashes, offsets) >> U64(32)).astype(np.uint32)
                yield pa.record_batch({"key": keys.slice(first, len(offsets) - 1), "kmers": pa.array(
                    [short[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())})

    kmers = stored(texts.mapInArrow(members, "key long, kmers binary").dropDuplicates(["key"]), "near-kmers")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = [alignment(np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32), least) > 0
                     for a, b in zip(batch.column("a_kmers"), batch.column("b_kmers"))]
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    def labelled(labels: DataFrame) -> DataFrame:
        return groups.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))

    grouped, links = groups.withColumn("label", F.col("key")), None
    for turn in range(PASSES):
        slot = F.pmod(F.xxhash64("label", "sketch", F.lit(turn)), F.lit(PARTNERS if turn else 1))
        partners = grouped.groupBy("sketch", slot.alias("slot")).agg(
            F.min_by(F.struct("key", "label"), F.xxhash64("key", "sketch", F.lit(turn)) if turn else F.col("key")).alias("hub"),
            F.min("label").alias("low"), F.max("label").alias("high")).groupBy("sketch").agg(
            F.collect_list("hub").alias("hubs"), F.min("low").alias("low"), F.max("high").alias("high")).where(
            "low != high").select("sketch", F.explode("hubs").alias("hub"))
        pairs = stored(grouped.join(partners, "sketch").where("label != hub.label").select(
            F.least("key", "hub.key").alias("a"), F.greatest("key", "hub.key").alias("b")).distinct(), "near-pairs")
        found = stored(pairs.join(kmers.select(F.col("key").alias("a"), F.col("kmers").alias("a_kmers")), "a")
                       .join(kmers.select(F.col("key").alias("b"), F.col("kmers").alias("b_kmers")), "b")
                       .mapInArrow(align, "a long, b long"), "near-found")
        links = found if links is None else links.union(found)
        grouped = labelled(components(links))
    return components(links.union(stored(remaining_links(grouped, kmers, least), "near-found")))


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5,
                    least: float = 0.8) -> DataFrame:
    """Return one row per input row: ``id``, ``class_id`` (the smallest id of its class) and
    ``class_size``.

    Rows with equal texts, null and empty ones included, are one class with all texts linked to them.
    A text of fewer than ``words`` words is one k-mer. Null and repeated ids are kept; a class without
    any id has a null ``class_id``. Other columns are not read.
    """
    labels = similar_texts(documents, text, words, least)
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(id).alias("id"), F.xxhash64(value).alias("key")).join(labels, "key", "left").withColumn(
        "label", F.coalesce("label", "key"))
    sizes = stored(rows.groupBy("label").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")), "near-sizes")
    return rows.join(sizes, "label").select(F.col("id").alias(id), "class_id", "class_size")


def keep_one(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each class of near duplicates, the one with the smallest id (nulls last)."""
    labels = similar_texts(documents, text)
    columns = documents.columns
    rows = documents.select(F.struct(*columns).alias("row"), F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit(""))).alias("key"))
    rows = rows.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    order = F.struct(F.col(f"row.{id}").isNull(), f"row.{id}", "key")
    return rows.groupBy("label").agg(F.min_by("row", order).alias("row")).select("row.*")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
