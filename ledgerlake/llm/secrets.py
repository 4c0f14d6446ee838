"""Find credentials in texts: known shapes, and strings that look random.

Shapes are matched by pattern. Other long strings go through a battery of randomness tests:
the encoding is inferred from the alphabet, then the uniformity of its symbols (chi-squared),
the runs above and below its middle, and the correlation of neighbours are tested. A string is
reported if it is as uniform as a random one while ordinary text of its length would hardly be,
with the rate of false reports held down for each length class over the whole corpus.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, and its least length; in the order of the report.
SHAPES = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
# A string of at least 20 symbols, not part of a longer one. It may follow "=", as in NAME=value.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

# Texts without any of these (in lower case) can't match, and are not searched by pattern.
HINTS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",)}

# Alphabet in value order, and the chance that two symbols of encoded ordinary text agree.
ENCODINGS = {
    "hex": ("0123456789abcdef", 0.17),
    "base32": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.09),
    "base64": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.066),
}


def spans(text: Column, pattern: str, group: int = 0, least: int = 0, maybe: Column | None = None) -> Column:
    """Matches of a pattern from left to right as structs of ``start``, ``end`` and ``value``.

    Offsets count characters; ``value`` is the whole match. Matches whose ``group`` is shorter
    than ``least`` are left out. A text is searched only where the cheap test ``maybe`` holds.
    """
    expr = F.lit(pattern)
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, expr, 0).alias("value"),
        F.regexp_extract_all(text, expr, group).alias("part"))
    kind = "array<struct<start:int,end:int,value:string,size:int>>"
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.coalesce(F.length(match["value"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"),
                        F.length(match["part"]).alias("size"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    every = F.aggregate(found, begin, step, lambda state: state["spans"])
    kept = F.transform(F.filter(every, lambda s: s["value"].isNotNull() & (s["size"] >= least)),
                       lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))
    some = F.rlike(text, expr) if maybe is None else maybe & F.rlike(text, expr)
    return F.when(some, kept).otherwise(F.array().cast("array<struct<start:int,end:int,value:string>>"))


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def _candidates(text: Column) -> Column:
    return spans(text, CANDIDATE)


def randomness(value: Column) -> Column:
    """Test one string. Returns ``n`` (symbols), ``surprise``, the chance that ordinary text of
    this length is as uniform, and ``mixed``, whether its runs and neighbours look random."""
    plain = F.translate(F.regexp_replace(value, "=+$", ""), "-_", "+/")

    def tested(encoding: str, symbols: Column) -> Column:
        alphabet, agree = ENCODINGS[encoding]
        size, middle = float(len(alphabet)), (len(alphabet) - 1) / 2
        n = F.length(symbols).cast("double")
        characters = F.split(symbols, "(?!^)(?!$)")
        squares = F.aggregate(F.array_distinct(characters), F.lit(0.0), lambda total, c: total + F.pow(
            n - F.length(F.replace(symbols, c, F.lit(""))), F.lit(2.0)))
        ordinary = size - 1 + (size * agree - 1) * n
        far = (ordinary - (squares * size / n - n)) / F.sqrt(2 * (2 * ordinary - size))
        start = F.struct(F.lit(None).cast("double").alias("last"), F.lit(0.0).alias("turns"), F.lit(0.0).alias("pull"))

        def step(state: Column, c: Column) -> Column:
            offset = F.position(c, F.lit(alphabet)) - 1 - middle
            turned = F.coalesce(((state["last"] > 0) != (offset > 0)).cast("double"), F.lit(0.0))
            return F.struct(offset.cast("double").alias("last"), (state["turns"] + turned).alias("turns"),
                            (state["pull"] + F.coalesce(state["last"] * offset, F.lit(0.0))).alias("pull"))

        walk = F.aggregate(characters, start, step)
        runs = (walk["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4)
        serial = walk["pull"] / ((size * size - 1) / 12) / F.sqrt(n - 1)
        return F.struct(n.cast("int").alias("n"), _upper_tail(far).alias("surprise"),
                        ((F.abs(runs) < 3.3) & (F.abs(serial) < 3.3)).alias("mixed"))

    return (F.when(F.rlike(plain, F.lit("^([0-9a-f]+|[0-9A-F]+)$")), tested("hex", F.lower(plain)))
            .when(F.rlike(plain, F.lit("^[A-Z2-7]+$")), tested("base32", plain))
            .otherwise(tested("base64", plain)))


def _decibels(surprise: Column) -> Column:
    return F.least(F.floor(-10 * F.log10(F.greatest(surprise, F.lit(1e-30)))), F.lit(300)).cast("int")


def _length_class(n: Column) -> Column:
    return F.floor(F.log2(n.cast("double"))).cast("int")


def least_surprise(tests: DataFrame, rate: float) -> dict[int, int]:
    """For each length class the surprise (in decibels) from which on a string is reported.

    The step-up rule of Benjamini and Hochberg on counts per decibel: the expected number of
    ordinary strings this surprising stays under ``rate`` times the strings reported. A class
    doubles the length, so the result has some twenty entries at most.
    """
    beyond = Window.partitionBy("class").orderBy(F.col("level").desc())
    counted = tests.groupBy(_length_class(F.col("n")).alias("class"), _decibels(F.col("surprise")).alias("level")).agg(
        F.count("*").alias("strings"), F.count_if("mixed").alias("reported"))
    passing = (counted.withColumns({"reported": F.sum("reported").over(beyond),
                                    "strings": F.sum("strings").over(Window.partitionBy("class"))})
               .where(F.pow(F.lit(10.0), -F.col("level") / 10) * F.col("strings") <= rate * F.col("reported")))
    return {row["class"]: row["level"] for row in passing.groupBy("class").agg(F.min("level").alias("level")).collect()}


def find_secrets(documents: DataFrame, rate: float = 0.01, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the column ``into``: an array of ``start``, ``end`` and ``kind``, sorted by start.

    Offsets count characters, end exclusive. Kinds are those of ``SHAPES``, and ``random`` for
    strings found by the randomness tests outside of them. Spans of different shapes may overlap.
    Null and empty texts have no secrets. An existing column of that name is replaced; all other
    columns, null and repeated rows stay as they are.
    """
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    tests = documents.select(F.explode(_candidates(value)).alias("span")).select(
        randomness(F.col("span.value")).alias("test")).select("test.*")
    levels = least_surprise(tests, rate)
    kind = "array<struct<start:int,order:int,end:int,kind:string>>"

    def labelled(found: Column, order: int, name: str) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(name).alias("kind")))

    def hinted(name: str) -> Column | None:
        found = [F.contains(F.lower(value), F.lit(hint)) for hint in HINTS.get(name, ())]
        return reduce(lambda a, b: a | b, found) if found else None

    shapes = F.concat(*[labelled(spans(value, pattern, group, least, hinted(name)), order, name)
                        for order, (name, pattern, group, least) in enumerate(SHAPES)])

    def reported(span: Column) -> Column:
        test = span["test"]
        level = F.element_at(F.create_map(*[F.lit(x) for pair in levels.items() for x in pair]), _length_class(test["n"]))
        return test["mixed"] & F.coalesce(_decibels(test["surprise"]) >= level, F.lit(False)) & ~F.exists(
            F.col("__shapes"), lambda s: (s["start"] < span["end"]) & (s["end"] > span["start"]))

    found = documents.withColumn("__shapes", shapes)
    every = F.col("__shapes")
    if levels:
        tested = F.transform(_candidates(value), lambda s: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), randomness(s["value"]).alias("test")))
        every = F.concat(every, labelled(F.filter(tested, reported), len(SHAPES), "random"))
    return found.withColumn(into, F.transform(F.array_sort(every.cast(kind)), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))).drop("__shapes")


def redact_secrets(documents: DataFrame, text: str = "text", mark: str = "[SECRET]", rate: float = 0.01) -> DataFrame:
    """Replace every secret in the texts by a mark; overlapping secrets become one mark."""
    found = find_secrets(documents, rate, text, "__secrets")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substr(F.col(text), state["at"] + 1, span["start"] - state["at"])
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(
            fresh, F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"]).alias("text"))

    clean = F.aggregate("__secrets", start, step, lambda state: F.concat(
        state["text"], F.substr(F.col(text), state["at"] + 1)))
    return found.withColumn(text, F.when(F.size("__secrets") > 0, clean).otherwise(F.col(text))).drop("__secrets")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials or random-looking strings."""
    found = find_secrets(spark.read.parquet(f"{folder}/documents.parquet"))
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in SHAPES],
                        F.sha2(shown(base), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"))
