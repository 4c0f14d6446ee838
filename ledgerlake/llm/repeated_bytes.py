"""Remove byte strings that the corpus holds more than once.

Windows of ``length`` bytes are grouped by hashes in three passes; no suffix is sorted. A
pass keeps no group of one:

1. the first groups windows by a short string inside them, chosen by its hash, so that a
   few hundred neighbouring windows share one entry;
2. the next groups blocks of ``BLOCK`` neighbouring windows: equal blocks repeat as a
   whole, blocks that agree only in the part common to all their windows go on;
3. the last groups single windows by the hash of all their bytes. Groups that are still
   equal are the repeated strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm import repeats
from ledgerlake.llm.rolling import U64, RangeHash, byte_hash, mix

ANCHOR_BYTES, BLOCK = 64, 16
SLICE_BYTES = 400_000   # every byte is a token with several 8-byte values


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[RangeHash, np.ndarray]:
    return byte_hash(data), offsets


class _Blocks:
    """Blocks of neighbouring windows, cut at fixed distances from the anchor they share.

    A block spans the starts ``first`` to ``first + BLOCK - 1``; the anchor's own windows
    among them are ``low`` to ``high``. ``core`` hashes the bytes that all windows of the
    block share, ``union`` all their bytes (a value of its own where the text ends before).
    """

    def __init__(self, windows: repeats.Windows):
        near, far = (windows.at - windows.last) // BLOCK, (windows.at - windows.first) // BLOCK
        run = np.repeat(np.arange(len(near)), far - near + 1)
        at = windows.at[run]
        last = at - repeats.spread(near, far - near + 1) * BLOCK
        self.first = last - BLOCK + 1
        self.low, self.high = np.maximum(self.first, windows.first[run]), np.minimum(last, windows.last[run])
        self.core = windows.hash(last, self.first + windows.length)
        text = np.searchsorted(windows.offsets, at, side="right") - 1
        inside = (self.first >= windows.offsets[text]) & (last + windows.length <= windows.offsets[text + 1])
        key, offset = windows.places(at)
        self.key, self.start = key, offset - (at - self.first)
        self.union = mix(key ^ mix(self.start.astype(np.uint64)))
        self.union[inside] = windows.hash(self.first[inside], last[inside] + windows.length)


def _announce(core: np.ndarray, union: np.ndarray, key: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """One row for each core of a batch, and one for each further copy of a whole block.

    The row of a core says if the batch has different blocks around it (``mixed``) or copies
    of one block (``known``). Further copies are known to repeat and get a hash of their own.
    """
    order = np.lexsort((union, core))
    core, union, key, start = core[order], union[order], key[order], start[order]
    head = np.r_[True, core[1:] != core[:-1]][:len(core)]
    fresh = head | np.r_[True, union[1:] != union[:-1]][:len(core)]
    group, block = np.cumsum(head) - 1, np.cumsum(fresh) - 1
    mixed = (np.bincount(group, weights=fresh) > 1)[group] if len(core) else head
    known = (np.bincount(block) > 1)[block] if len(core) else head
    own = known & ~head
    core = np.where(own, mix(key ^ mix(start.astype(np.uint64) + U64(1))), core)
    keep = head | own
    return pa.record_batch({"core": core.view(np.int64)[keep], "union": union.view(np.int64)[keep],
                            "key": key.view(np.int64)[keep], "start": start.astype(np.int32)[keep],
                            "known": known[keep], "mixed": (mixed & head)[keep]})


def remove_repeated_bytes(documents: DataFrame, length: int = 400, id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Drop each UTF-8 byte covered by a ``length``-byte string that also starts anywhere else.

    Returns one row per input row: ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs) and ``kept`` (the remaining bytes; a cut may fall inside a character). A null
    or empty text has no bytes. Copies of one text remove each other whole, the first included.
    Null and repeated ids are kept as they are; other columns are not read. ``length`` must be
    at least 80, so that an anchor and a block of suffixes fit.
    """
    if length < ANCHOR_BYTES + BLOCK:
        raise ValueError(f"length must be at least {ANCHOR_BYTES + BLOCK}")
    texts = repeats.keyed_texts(documents, text)
    context = texts.sparkSession.sparkContext
    common = context.broadcast(repeats.repeated_anchors(texts, _bytes, length, ANCHOR_BYTES, SLICE_BYTES))

    def blocks(slices: Iterator[repeats.Windows]) -> pa.RecordBatch:
        parts = [(*[np.empty(0, np.uint64)] * 3, np.empty(0, np.int64))]
        for found in slices:
            found.keep(common.value.has(found.anchor))
            block = _Blocks(found)
            once = np.unique(block.first, return_index=True)[1]
            parts.append((block.core[once], block.union[once], block.key[once], block.start[once]))
        return _announce(*map(np.concatenate, zip(*parts)))

    same = Window.partitionBy("core")
    differs = F.max("mixed").over(same) | (F.min("union").over(same) != F.max("union").over(same))
    elsewhere = (F.max("known").over(same) | (F.min("key").over(same) != F.max("key").over(same))
                 | (F.min("start").over(same) != F.max("start").over(same)))
    blocks = repeats.stored(
        repeats.scan(texts, _bytes, length, ANCHOR_BYTES, blocks,
                     "core long, union long, key long, start int, known boolean, mixed boolean", SLICE_BYTES)
        .withColumns({"differs": differs, "elsewhere": elsewhere}).where("differs or elsewhere")
        .select("core", "key", "start", "differs"), "repeated-blocks")
    open_cores = context.broadcast(repeats.BitTable.of(blocks.where("differs").select(F.col("core").alias("hash"))))

    def suffixes(slices: Iterator[repeats.Windows]) -> pa.RecordBatch:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        for found in slices:
            found.keep(common.value.has(found.anchor))
            block = _Blocks(found)
            split = open_cores.value.has(block.core)
            starts = repeats.spread(block.low[split], (block.high - block.low + 1)[split])
            parts.append((found.hash(starts, starts + length), *found.places(starts)))
        hashes, keys, starts = map(np.concatenate, zip(*parts))
        return repeats.announce(hashes, keys, starts, np.ones(len(starts), np.int64))

    single = repeats.repeated(repeats.scan(texts, _bytes, length, ANCHOR_BYTES, suffixes, repeats.PLACES, SLICE_BYTES))
    whole = blocks.where("not differs").select("key", "start", F.lit(BLOCK).alias("count"))
    marked = repeats.with_repeats(documents, id, text, single.unionByName(whole), "repeated-bytes")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, spans = [], [], [], []
            for value, copied, starts, counts in zip(*(batch.column(c) for c in ("text", "copied", "starts", "counts"))):
                data = value.as_buffer().to_pybytes()
                sizes.append(len(data))
                spans.append(0)
                if starts.is_valid:
                    mask = repeats.covered(len(data), starts.values.to_numpy(), counts.values.to_numpy(),
                                           length, copied.as_py())
                    spans[-1] = int(np.count_nonzero(mask & ~np.r_[False, mask[:-1]][:len(mask)]))
                    data = np.frombuffer(data, dtype=np.uint8)[~mask].tobytes()
                kept.append(data)
                gone.append(sizes[-1] - len(data))
            yield pa.record_batch({
                "id": batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    kind = dict(documents.select(id).dtypes)[id]
    return marked.mapInArrow(
        cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id)


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once its repeated 400-byte strings are removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_bytes(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
