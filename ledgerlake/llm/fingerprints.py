"""Order MinHash fingerprints of texts, sensitive to edits and to moved passages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 3      # words in a k-mer
SAMPLE = 32      # smallest k-mers that are kept
_PLACE_BITS = 24


def _high(x: Column) -> Column:
    return F.shiftright(x, _PLACE_BITS)


def _low(x: Column) -> Column:
    return x.bitwiseAND((1 << _PLACE_BITS) - 1)


def _packed(hash: Column, place: Column) -> Column:
    return F.shiftleft(_high(hash), _PLACE_BITS).bitwiseOR(place.cast("long"))


def _numbered(sorted_kmers: Column, x: Column, j: Column) -> Column:
    """Hash a k-mer anew with the number of equal ones before it, but never to a smaller value.

    The first of equal k-mers keeps its hash, so the smallest hashes can be picked before numbering.
    Equal k-mers stand together in text order, so the first is found by steps of halving length.
    """
    same = lambda at: _high(F.get(sorted_kmers, at)) == _high(x)
    first = F.aggregate(F.array(*[F.lit(1 << b) for b in range(_PLACE_BITS - 1, -1, -1)]), j, lambda at, step: F.when(
        (at >= step) & same(at - step), at - step).otherwise(at))
    return F.when((j > 0) & same(j - 1), F.greatest(x, _packed(F.xxhash64(_high(x), j - first), _low(x)))).otherwise(x)


def add_fingerprint(texts: DataFrame, text: str, into: str) -> DataFrame:
    """Add an Order MinHash signature (array of 32-bit hashes, in text order) of a text column.

    K-mers of three words are hashed with their occurrence number. The 32 smallest are put back
    in text order, and each pair of neighbours becomes one hash of the signature. Texts of fewer
    words form one k-mer; null and empty texts have an empty signature. Equal texts have equal
    signatures. Other columns stay as they are.
    """
    w, h, few, k, s = (f"__{into}_{part}" for part in ("words", "hashes", "few", "kmers", "sample"))
    words = F.split(F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r")), r"[\x20\x09-\x0D]+")
    kmers = F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))), lambda i: _packed(
        F.xxhash64(*[F.get(F.col(w), i + n) for n in range(SHINGLE)]), i))
    # Of a long text, hashes under this bound are enough if they hold a full sample.
    bound = (F.lit(-2.0 ** 63) + 2.0 ** 64 * 2 * SAMPLE / F.greatest(F.size(h), F.lit(3 * SAMPLE))).cast("long")
    small = F.filter(F.col(h), lambda x: x < bound)
    enough = F.size(F.array_distinct(F.transform(F.col(few), _high))) >= SAMPLE
    numbered = F.sort_array(F.transform(F.col(k), lambda x, j: _numbered(F.col(k), x, j)))
    in_order = F.transform(F.array_sort(F.transform(F.slice(numbered, 1, SAMPLE), lambda x: F.struct(
        _low(x).alias("place"), _high(x).alias("kmer")))), lambda x: x["kmer"])
    pairs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(s) - 2, F.lit(0))), lambda i: F.hash(
        F.get(F.col(s), i), F.get(F.col(s), i + 1)))
    return (texts.withColumn(w, words).withColumn(h, kmers).withColumn(few, small)
            .withColumn(k, F.sort_array(F.when(enough, F.col(few)).otherwise(F.col(h)))).withColumn(s, in_order)
            .withColumn(into, F.when(F.get(w, F.lit(0)) != "", pairs).otherwise(F.array().cast("array<int>")))
            .drop(w, h, few, k, s))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of k-mers that two signatures' texts have in common, in the same order (0 to 1).

    Both k-mers of a pair must agree, hence the square root. Two empty texts are alike.
    """
    most = F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))
    return F.when(most == 0, F.lit(1.0)).otherwise(F.sqrt(F.size(F.array_intersect(a, b)) / most))


def shown(signature: Column) -> Column:
    return F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def with_next(documents: DataFrame, id: str, text: str, print_: str) -> DataFrame:
    """Pair every text with the next one by id (after the last: the first).

    Returns ``id``, ``text`` and ``print_`` with ``next_text`` and ``next_print``, null texts as empty. Ids are cut into as many ranges as
    there are shuffle partitions; each range looks to the first document of the one after it. Null
    ids come first; documents with equal ids follow each other by the hash of their text.
    """
    spark = documents.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = documents.select(F.col(id).alias("__id"), F.struct(value.alias("text"), F.col(print_).alias("print")).alias("__own"),
                            F.xxhash64(value).alias("__tie"))
    cuts = rows.select(F.percentile_approx("__id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts))
    at = F.array_position(F.array_sort(F.array_append(F.array(*map(F.lit, cuts)), F.col("__id"))), F.col("__id")) \
        if cuts else F.lit(0)
    rows = rows.withColumn("__range", F.coalesce(at, F.lit(0)).cast("int"))
    order = F.struct(F.col("__id").isNotNull(), "__id", "__tie")
    heads = rows.groupBy("__range").agg(F.min_by("__own", order).alias("head"))
    everything = Window.orderBy("__range")
    heads = heads.select("__range", F.coalesce(
        F.lead("head").over(everything), F.first("head").over(everything)).alias("__head"))
    inside = Window.partitionBy("__range").orderBy(F.col("__id").asc_nulls_first(), "__tie")
    return rows.withColumn("__next", F.lead("__own").over(inside)).join(heads, "__range").select(
        F.col("__id").alias(id), F.col("__own.text").alias(text), F.col("__own.print").alias(print_),
        F.coalesce("__next", "__head").alias("__next")).select(
        id, text, print_, F.col("__next.text").alias("next_text"), F.col("__next.print").alias("next_print"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last quarter comes from the next one."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    rows = with_next(add_fingerprint(documents, "text", "print"), "doc_id", "text", "print")
    size, quarter = F.length("text"), F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - quarter), F.substr("next_text", F.lit(1), quarter))
    rows = add_fingerprint(rows.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print"),
                           "edited", "edited_print")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown(F.col("print")).alias("fingerprint"),
        shown(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"))
