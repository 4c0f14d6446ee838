"""Remove word passages that the corpus holds more than once.

Every window of ``length`` words gets a Rabin-Karp hash; hashes are counted over the
whole corpus, and the windows that repeat are merged into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import repeats
from ledgerlake.llm.rolling import RangeHash, byte_hash, word_bounds

ANCHOR_WORDS = 8


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[RangeHash, np.ndarray]:
    starts, ends, bounds = word_bounds(data, offsets)
    return RangeHash(byte_hash(data)(starts, ends)), bounds


def remove_repeated_words(documents: DataFrame, length: int = 35, id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Drop each word covered by a ``length``-word window that also starts anywhere else.

    Returns one row per input row: ``id``, ``n_words``, ``n_removed``, ``kept_text`` (kept
    words joined by one space) and ``removed`` (maximal removed intervals of words, end
    exclusive). Words are runs of characters other than ASCII white space. A null or empty
    text has no words. Copies of one text remove each other whole, the first included.
    Null and repeated ids are kept as they are; other columns are not read.
    """
    anchor_length = min(ANCHOR_WORDS, length)
    texts = repeats.keyed_texts(documents, text)
    common = repeats.repeated_anchors(texts, _words, length, anchor_length)
    common = texts.sparkSession.sparkContext.broadcast(common)

    def windows(slices: Iterator[repeats.Windows]) -> pa.RecordBatch:
        parts = [(np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64))]
        for found in slices:
            found.keep(common.value.has(found.anchor))
            starts = repeats.spread(found.first, found.last - found.first + 1)
            parts.append((found.hash(starts, starts + length), *found.places(starts)))
        hashes, keys, starts = map(np.concatenate, zip(*parts))
        return repeats.announce(hashes, keys, starts, np.ones(len(starts), np.int64))

    places = repeats.scan(texts, _words, length, anchor_length, windows, repeats.PLACES)
    marked = repeats.with_repeats(documents, id, text, repeats.repeated(places), "repeated-words")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, spans = [], [], [], []
            for value, copied, starts, counts in zip(*(batch.column(c) for c in ("text", "copied", "starts", "counts"))):
                words = value.as_buffer().to_pybytes().split()
                intervals = []
                if starts.is_valid:
                    mask = repeats.covered(len(words), starts.values.to_numpy(), counts.values.to_numpy(),
                                           length, copied.as_py())
                    edges = np.flatnonzero(np.diff(np.r_[False, mask, False])).reshape(-1, 2)
                    intervals = [{"start": int(a), "end": int(b)} for a, b in edges]
                    sizes.append(len(words))
                    words = list(compress(words, ~mask))
                else:
                    sizes.append(len(words))
                gone.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
                spans.append(intervals)
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(gone, pa.int64()), "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})

    kind = dict(documents.select(id).dtypes)[id]
    return marked.mapInArrow(cut, f"id {kind}, n_words long, n_removed long, kept_text string, "
                                  "removed array<struct<start: long, end: long>>").withColumnRenamed("id", id)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once its repeated 35-word passages are removed."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeated_words(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
