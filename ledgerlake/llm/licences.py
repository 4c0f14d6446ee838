"""Find licence notices in texts through a positional index of their rarest words."""

from __future__ import annotations

from functools import reduce
from math import log
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words after A-Z are lower-cased: letters, digits and anything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Short phrases and their labels; every place where one stands is counted.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Label, opening words of the notice, and the phrase that must be there word for word.
NOTICES = (
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution", "creative commons attribution"),
    ("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("lgpl", "this library is free software under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
)
LOOKUPS = 2      # rarest words (of four letters or more) by which a notice is looked up
SHARE = 0.6      # of a notice's weight that has to be in place


def lowered(text: Column) -> Column:
    """The text (null: empty) with A-Z, and no other letters, in lower case."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_rarity(documents: DataFrame, text: str = "text") -> dict[str, float]:
    """Inverse document frequency of the notices' words (some sixty) over all documents.

    A text counts for a word that it holds anywhere, also inside a longer one.
    """
    vocabulary = sorted({word for _, notice, _ in NOTICES for word in notice.split()})
    counted = documents.select(F.lower(F.col(text).cast("string")).alias("low")).agg(
        F.count("*").alias(""), *[F.count_if(F.contains("low", F.lit(word))).alias(word) for word in vocabulary]).first()
    return {word: log(1 + (1 + counted[""]) / (1 + counted[word])) for word in vocabulary}


def find_licences(documents: DataFrame, text: str = "text", into: str = "licence") -> DataFrame:
    """Add the struct ``into``: ``n_words``, ``places`` (``start`` and ``label`` of each phrase of
    ``PHRASES``, words counted from 0), ``labels`` (of notices found) and ``score`` (0 to 1).

    A notice is looked up by its rarest words in the corpus. Each place of such a word says where
    the notice would begin; there its words are compared by position. The notice is found if the
    words in place carry most of its weight and its key phrase is complete. Null and empty texts
    have no words. An existing column of that name is replaced; other columns stay as they are.
    """
    rarity = word_rarity(documents, text)
    rarest = [sorted({w for w in notice.split() if len(w) > 3}, key=lambda w: (-rarity[w], w))[:LOOKUPS] for _, notice, _ in NOTICES]
    lookups = {w for words in rarest for w in words}
    hints = sorted(lookups | {phrase.split()[0] for phrase, _ in PHRASES})
    low, words = F.col("__low"), F.col("__words")
    hinted = F.lit(False)
    for word in sorted(lookups):
        hinted = hinted | F.contains(low, F.lit(word))
    for phrase, _ in PHRASES:
        hinted = hinted | reduce(and_, [F.contains(low, F.lit(word)) for word in phrase.split()])
    rows = documents.withColumn("__low", F.lower(F.coalesce(F.col(text).cast("string"), F.lit("")))).withColumn(
        "__words", F.when(hinted, F.regexp_extract_all(lowered(F.col(text)), F.lit(WORD), 0)))
    # The places of all words that start a phrase or look up a notice, found in one pass.
    rows = rows.withColumn("__hits", F.filter(
        F.transform(words, lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda hit: hit["word"].isin(hints)))
    stands = lambda phrase, at: F.forall(
        F.array(*[F.struct(F.lit(i).alias("i"), F.lit(w).alias("w")) for i, w in enumerate(phrase.split())]),
        lambda part: F.coalesce(F.get(words, at + part["i"]) == part["w"], F.lit(False)))
    places = F.concat(*[F.transform(
        F.filter("__hits", lambda hit: (hit["word"] == phrase.split()[0]) & stands(phrase, hit["at"])),
        lambda hit: F.struct(hit["at"].alias("start"), F.lit(label).alias("label"))) for phrase, label in PHRASES])

    def best(notice: str, key: str, lookups: list[str]) -> Column:
        parts = notice.split()
        weight = sum(rarity[w] for w in parts)
        template = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(w).alias("w"), F.lit(rarity[w] / weight).alias("share"))
                             for i, w in enumerate(parts)])
        phrase_at = notice[:notice.index(key)].count(" ")
        begins = F.array_distinct(F.flatten(F.array(*[F.transform(
            F.filter("__hits", lambda hit: hit["word"] == w), lambda hit: hit["at"] - i)
            for i, w in enumerate(parts) if w in lookups])))
        share = lambda begin: F.aggregate(template, F.lit(0.0), lambda total, part: total + F.when(
            F.get(words, begin + part["i"]) == part["w"], part["share"]).otherwise(0.0))
        return F.coalesce(F.array_max(F.transform(F.filter(begins, lambda b: stands(key, b + phrase_at)), share)), F.lit(0.0))

    found = F.array(*[F.struct(best(notice, key, lookups).alias("share"), F.lit(label).alias("label"))
                      for (label, notice, key), lookups in zip(NOTICES, rarest)])
    nothing = "array<struct<start:int,label:string>>"
    rows = rows.withColumn("__found", F.when(words.isNotNull(), F.filter(found, lambda f: f["share"] >= SHARE)))
    return rows.withColumn(into, F.struct(
        F.when(words.isNotNull(), F.size(words)).otherwise(F.regexp_count(
            F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(ANY_CASE_WORD))).cast("long").alias("n_words"),
        F.coalesce(places, F.array().cast(nothing)).alias("places"),
        F.coalesce(F.array_sort(F.array_distinct("__found.label")), F.array().cast("array<string>")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max("__found.share"), F.lit(0.0))).alias("score"))).drop("__low", "__words", "__hits", "__found")


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    rows = find_licences(spark.read.parquet(f"{folder}/documents.parquet"))
    at, base = F.col("licence.places.start"), F.array_distinct("licence.places.label")
    return rows.select(
        "doc_id", "licence.n_words", F.size("licence.places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("licence.labels"))), ",").alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.col("licence.score")).alias("score"))
