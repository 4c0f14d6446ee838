"""Identify the language of texts by their words, and by parts of words not seen before."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.repeats import stored
from ledgerlake.llm.sampling import bounded_sample, held_out

LONGEST_GRAM = 4
_WORD = re.compile(r"[^\W\d_]+")
# Signs such as ½ and ² count as word characters, but they are no letters.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isnumeric() and not c.isdecimal() and not c.isalpha())
_LETTERS = re.compile(rf"[^\W\d_{_NUMBER_SIGNS}]+")
_SCORED_WORDS = 200_000  # words whose scores a task remembers


def letter_words(text: str) -> list[str]:
    """Runs of letters in lower case. The exact pattern is slow, so it only reads texts that need it."""
    text = text.lower()
    words = _WORD.findall(text)
    return words if "".join(words).isalpha() or not words else _LETTERS.findall(text)


class LanguageModel:
    """Log frequencies per language of words and of character n-grams.

    ``tables[0]`` holds words, ``tables[n]`` n-grams; each maps to a row of ``scores``.
    """

    def __init__(self, languages: list[str], counts: list[dict[str, dict[str, int]]]):
        self.languages = languages
        self.tables: list[dict[str, np.ndarray]] = []
        for table in counts:
            matrix = np.array([[c.get(lang, 0) for lang in languages] for c in table.values()] or [[0] * len(languages)], float)
            scores = np.log((matrix + 0.1) / (matrix.sum(axis=0) + 0.1 * len(matrix)))
            self.tables.append(dict(zip(table, scores)))

    def word(self, word: str) -> np.ndarray:
        """Score a word per language; one not seen falls back to its longest known n-grams."""
        known = self.tables[0].get(word)
        if known is not None:
            return known
        padded = f" {word} "
        for n in range(len(self.tables) - 1, 0, -1):
            table = self.tables[n]
            found = [s for i in range(len(padded) - n + 1) if (s := table.get(padded[i:i + n])) is not None]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def fit_languages(documents: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang",
                  most_rows: int = 20_000, most_terms: int = 25_000) -> LanguageModel:
    """Count words and n-grams per language on about ``most_rows`` labelled rows.

    Of every language the ``most_terms`` most frequent words are kept, and as many n-grams of each
    length, so a rare language keeps its words beside a common one. Held-out rows and rows without a
    language are not read.
    """
    labelled = documents.where(F.col(lang).isNotNull() & ~held_out(F.col(id))).select(id, text, lang)
    words = (bounded_sample(labelled, id, most_rows)
             .select(F.col(lang).alias("lang"), F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))).alias("term"))
             .groupBy("lang", "term").count())
    words = stored(words, "language-words")
    padded = F.concat(F.lit(" "), "term", F.lit(" "))
    counts = []
    for n in range(LONGEST_GRAM + 1):
        terms = words if n == 0 else words.select("lang", "count", F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(padded) - n + 1, F.lit(1))),
            lambda i: F.substr(padded, i, F.lit(n)))).alias("term")).groupBy("lang", "term").agg(F.sum("count").alias("count"))
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "term"))
        rows = (terms.withColumn("place", place).groupBy("term").agg(F.min("place").alias("place"), F.map_from_entries(F.collect_list(
            F.struct("lang", "count"))).alias("by")).where(F.col("place") <= most_terms).orderBy("term").collect())
        counts.append({row.term: row.by for row in rows})
    return LanguageModel(sorted({lang for by in counts[0].values() for lang in by}), counts)


def identify_languages(documents: DataFrame, model: LanguageModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``id``, ``lang_pred`` and ``score`` (the prediction's share among all languages).

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if the model has
    learned no language. Null and repeated ids are kept; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        rows: dict[str, int] = {}
        scores = np.empty((_SCORED_WORDS, len(model.languages)))
        for batch in batches:
            names, shares = [], []
            for value in batch.column("text"):
                words = letter_words(value.as_py() or "")
                if not words or not model.languages:
                    names.append("und")
                    shares.append(0.0)
                    continue
                total = np.zeros(len(model.languages))
                for first in range(0, len(words), 10_000):
                    part = words[first:first + 10_000]
                    if len(rows) + len(part) > _SCORED_WORDS:
                        rows.clear()
                    for word in set(part).difference(rows):
                        scores[len(rows)] = model.word(word)
                        rows[word] = len(rows)
                    total += scores[[rows[word] for word in part]].sum(axis=0)
                # Neighbouring words aren't independent: count a text as ten words at most.
                total *= min(1.0, 10 / len(words))
                odds = np.exp(total - total.max())
                names.append(model.languages[int(total.argmax())])
                shares.append(float(odds.max() / odds.sum()))
            yield pa.record_batch({"id": batch.column("id"), "lang_pred": pa.array(names, pa.string()), "score": pa.array(shares, pa.float64())})

    kind = dict(documents.select(id).dtypes)[id]
    return documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(documents, fit_languages(documents))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
