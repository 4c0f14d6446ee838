"""Finding long passages that occur more than once in a corpus.

The search keeps every shuffle far smaller than the corpus without missing a
repeat. Each window of ``W`` tokens picks one short *anchor* inside it by a rule
that looks at the window alone, so equal windows pick equal anchors. Anchors are
counted first; a window whose anchor occurs once cannot repeat and is left out.

Which anchors repeat is passed on as a bit table of fixed size (``BitTable``).
It can only let extra windows through, never lose one, and the windows let
through are compared by their own hashes.

Places are named by the hash of their text and an offset, so exact copies of a
text name the same places. They are counted apart, by text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.rolling import SLICE_BYTES, U64, RangeHash, anchors, mix, split_runs, text_slices, window_starts
from ledgerlake.session import new_work_dir

PLACES = "hash long, key long, start int, count int, known boolean"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_texts(documents: DataFrame, text: str) -> DataFrame:
    """The texts (null: empty) with a 64-bit hash that names them."""
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    return documents.select(F.xxhash64(value).alias("key"), value.alias("text"))


class BitTable:
    """A set of 64-bit hashes as 2**28 bits (32 MiB), whatever the number of hashes."""

    PAGE_BITS, PAGES_BITS = 16, 12

    def __init__(self, pages: dict[int, bytes]):
        self._pages = pages
        self._bits = None

    @classmethod
    def of(cls, hashes: DataFrame) -> BitTable:
        """Build the table from the column ``hash``; each page is packed in its own group."""
        page = F.shiftrightunsigned("hash", 64 - cls.PAGES_BITS).cast("int").alias("page")
        bit = F.shiftrightunsigned("hash", 64 - cls.PAGES_BITS - cls.PAGE_BITS).bitwiseAND(
            (1 << cls.PAGE_BITS) - 1).cast("int").alias("bit")

        def pack(group: pa.Table) -> pa.Table:
            bits = np.zeros(1 << cls.PAGE_BITS, dtype=bool)
            bits[group["bit"].to_numpy()] = True
            return pa.table({"page": group["page"][:1], "bits": pa.array([np.packbits(bits).tobytes()])})

        rows = hashes.select(page, bit).distinct().groupBy("page").applyInArrow(
            pack, "page int, bits binary").collect()
        return cls({row.page: bytes(row.bits) for row in rows})

    def has(self, hashes: np.ndarray) -> np.ndarray:
        if self._bits is None:
            empty = bytes(1 << (self.PAGE_BITS - 3))
            self._bits = np.frombuffer(b"".join(
                self._pages.get(i, empty) for i in range(1 << self.PAGES_BITS)), dtype=np.uint8)
            self._pages = {}   # a worker keeps one copy
        bit = (hashes >> U64(64 - self.PAGES_BITS - self.PAGE_BITS)).astype(np.int64)
        return (self._bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


class Windows:
    """The windows of one slice of texts, grouped by the anchor they pick.

    ``first[i]`` to ``last[i]`` are the starts of the windows of run ``i``, ``at[i]`` the
    position of its anchor and ``anchor[i]`` the anchor's hash.
    """

    def __init__(self, codes: RangeHash, offsets: np.ndarray, keys: np.ndarray,
                 length: int, anchor_length: int):
        self.hash, self.offsets, self.length = codes, offsets, length
        grams = codes.every(anchor_length)
        at = anchors(grams, length - anchor_length + 1)
        self.first, self.last = split_runs(window_starts(offsets, length)[:len(at)], at)
        self.at = at[self.first]
        self.anchor = grams[self.at]
        self._keys = keys

    def keep(self, mask: np.ndarray) -> None:
        for name in ("first", "last", "at", "anchor"):
            setattr(self, name, getattr(self, name)[mask])

    def places(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The key of the text at each position, and the offset in it."""
        row = np.searchsorted(self.offsets, positions, side="right") - 1
        return self._keys[row], positions - self.offsets[row]


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``first[i] .. first[i] + count[i] - 1``."""
    total = int(count.sum())
    skip = np.repeat(first - np.r_[0, np.cumsum(count)[:-1]], count) if total else np.empty(0, np.int64)
    return skip + np.arange(total)


Tokens = Callable[[np.ndarray, np.ndarray], tuple[RangeHash, np.ndarray]]


def scan(texts: DataFrame, tokens: Tokens, length: int, anchor_length: int,
         rows: Callable[[Iterator[Windows]], pa.RecordBatch], schema: str, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Run ``rows`` over the windows of each Arrow batch; a text met twice in a batch counts once.

    Memory follows the tokens of a slice, so a search with many tokens a byte takes smaller slices.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64)
            once = np.unique(keys, return_index=True)[1]
            if len(once) < len(keys):
                once.sort()
                batch, keys = batch.take(pa.array(once)), keys[once]

            def slices(column=batch.column("text"), keys=keys) -> Iterator[Windows]:
                for first, data, offsets in text_slices(column, slice_bytes):
                    codes, bounds = tokens(data, offsets)
                    if len(bounds) > 1 and int(bounds[-1]) >= length:
                        yield Windows(codes, bounds, keys[first:first + len(bounds) - 1], length, anchor_length)

            yield rows(slices())

    return texts.mapInArrow(run, schema)


def repeated_anchors(texts: DataFrame, tokens: Tokens, length: int, anchor_length: int, slice_bytes: int = SLICE_BYTES) -> BitTable:
    """The anchors that occur at two places or more."""

    def rows(slices: Iterator[Windows]) -> pa.RecordBatch:
        found, place = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for windows in slices:
            key, offset = windows.places(windows.at)
            found.append(windows.anchor)
            place.append(mix(key + offset.astype(np.uint64)) >> U64(33))
        return pa.record_batch({"hash": np.concatenate(found).view(np.int64),
                                "place": np.concatenate(place).astype(np.int32)})

    counted = scan(texts, tokens, length, anchor_length, rows, "hash long, place int", slice_bytes).groupBy("hash").agg(
        F.min("place").alias("low"), F.max("place").alias("high"))
    return BitTable.of(counted.where("low != high"))


def announce(hashes: np.ndarray, keys: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Rows of ``PLACES`` for the ranges found in a batch.

    Of ranges that repeat inside the batch one row keeps the shared hash, to tell other
    batches; the rest are known to repeat and get a hash of their own. So a very common
    passage adds one row per batch, not one per document, to the group of its hash.
    """
    order = np.argsort(hashes, kind="stable")
    hashes, keys, starts, counts = hashes[order], keys[order], starts[order], counts[order]
    if len(hashes):
        head = np.r_[True, hashes[1:] != hashes[:-1]]
        group = np.cumsum(head) - 1
        known = (np.bincount(group) > 1)[group]
        hashes = np.where(head, hashes, mix(keys ^ mix(starts.astype(np.uint64) + U64(1))))
    else:
        known = np.empty(0, dtype=bool)
    return pa.record_batch({"hash": hashes.view(np.int64), "key": keys.view(np.int64),
                            "start": starts.astype(np.int32), "count": counts.astype(np.int32),
                            "known": known})


def repeated(places: DataFrame) -> DataFrame:
    """Of rows of ``PLACES``, those whose hash stands at two places or more."""
    same = Window.partitionBy("hash")
    elsewhere = (F.max("known").over(same) | (F.min("key").over(same) != F.max("key").over(same))
                 | (F.min("start").over(same) != F.max("start").over(same)))
    return places.withColumn("elsewhere", elsewhere).where("elsewhere").select("key", "start", "count")


def with_repeats(documents: DataFrame, id: str, text: str, found: DataFrame, label: str) -> DataFrame:
    """Each document's ``id`` and ``text`` with its repeated windows (``starts``, ``counts``).

    ``copied`` says that another document has exactly this text.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    copies = (documents.select(F.xxhash64(value).alias("key")).groupBy("key").count().where("count > 1")
              .select("key", F.lit(-1).alias("start"), F.lit(0).alias("count")))
    by_text = found.unionByName(copies).groupBy("key").agg(
        F.collect_list(F.struct("start", "count")).alias("places"))
    by_text = stored(by_text.select(
        "key", F.exists("places", lambda p: p["start"] == -1).alias("copied"),
        F.col("places.start").alias("starts"), F.col("places.count").alias("counts")), label)
    whole = documents.select(F.col(id).alias("id"), value.alias("text"), F.xxhash64(value).alias("key"))
    return whole.join(by_text, "key", "left").drop("key")


def covered(size: int, starts: np.ndarray, counts: np.ndarray, length: int, copied: bool) -> np.ndarray:
    """Mask of the tokens covered by repeated windows of one text of ``size`` tokens."""
    if copied and size >= length:
        return np.ones(size, dtype=bool)
    real = starts >= 0
    edge = np.zeros(size + 1, dtype=np.int64)
    np.add.at(edge, starts[real], 1)
    np.add.at(edge, starts[real] + counts[real] - 1 + length, -1)
    return np.cumsum(edge[:-1]) > 0
