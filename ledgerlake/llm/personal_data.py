"""Find personal data in texts.

E-mail addresses, IP addresses, card numbers and phone numbers have shapes of their own and are
always reported. Other spans (account numbers, national ids, phone numbers without a country code,
dates of birth, names) are only likely personal. For those, weak labelers vote: a check of the shape,
a gazetteer, the words before the span, and certain personal data nearby. How far each labeler can be
trusted is estimated from how they agree over the whole corpus (expectation-maximisation), and the
resulting labels train the classifier that decides about each span.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.repeats import stored

# Kinds with a shape of their own, then those that are voted on.
CERTAIN = ("email", "ip", "card", "phone")
VOTED = ("account", "national_id", "local_phone", "birth_date", "person")
KINDS = CERTAIN + VOTED

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

_NUMBER = re.compile(r"(?<![\w.,%+-])\(?[0-9](?:[ ()/.-]{0,2}[0-9]){6,29}(?![\w%])")
_IBAN = re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?!\w)")
_NAME = re.compile(r"(?<!\w)(?:[A-Z][^\W\d_]*+\.? ){1,3}[A-Z][^\W\d_]++")
_NATIONAL_ID = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}")
_DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})|([0-9]{1,2})[./]([0-9]{1,2})[./]([0-9]{4})")
_WORD = re.compile(r"[^\W\d_]+")

TITLES = frozenset("Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra".split())
# Common first names of English, German, French and Spanish speakers.
FIRST_NAMES = frozenset(
    "Anna Anne Antonio Barbara Carlos Carmen Charles Charlotte Christian Christine Claire Claudia Daniel David "
    "Elizabeth Emily Emma Francisco François George Hans Isabel James Jean Jennifer Jessica John Jorge José Joseph "
    "Juan Julia Julien Karen Karl Klaus Laura Léa Linda Louis Lucas Luis Manuel María Marie Mark Martin Mary Matthew "
    "Michael Nicolas Nicole Olivia Patricia Paul Peter Philippe Pierre Richard Robert Sabine Sarah Sophie Stefan Susan "
    "Thomas Ursula William Wolfgang".split())
ORGANISATIONS = frozenset("Airport Avenue Bank Church College Company Corp Foundation GmbH Group Hotel Inc Institute "
                          "Ltd Museum Park Prize River School Society Square Street University".split())
# Words that announce a kind when they stand before it, and words that announce some other number.
CUES = {
    "account": frozenset("account bank card credit debit iban konto kontonummer compte carte cuenta tarjeta visa".split()),
    "national_id": frozenset("ssn social security passport identity id ausweis passeport dni nif".split()),
    "local_phone": frozenset("call phone tel telephone mobile cell fax telefon handy téléphone teléfono móvil".split()),
    "birth_date": frozenset("born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento".split()),
    "person": frozenset("name named patient employee customer contact signed sincerely dear kunde nom nombre".split()),
}
OTHER_NUMBERS = frozenset("article build chapter commit doi invoice isbn issn item model order page part patent price "
                          "release serial sku ticket total tracking version volume".split())
PRIOR = 20.0                               # spans that the first guess of a labeler's reliability counts for
LABELERS = ("shape", "gazetteer", "context", "company")
SIGNS = (*LABELERS, "separated", "long")   # what the classifier sees, besides the kind
BEFORE, NEAR = 48, 200                     # characters looked at before a span, and around it


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of all spans with a shape of their own, in that order."""
    found, since, at = [], 0, text.find("@")
    while at >= 0:
        # The run of allowed characters before the sign starts the address.
        start, domain = since + len(text[since:at].rstrip(_LOCAL_PART)), _DOMAIN.match(text, at + 1)
        since = at + 1
        if start < at and domain:
            since = domain.end()
            found.append((start, 0, since))
        at = text.find("@", since)
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(part) < 4 and int(part or 0) < 256 for part in (p.lstrip("0") for p in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _date_vote(value: str) -> int:
    y, m, d, d2, m2, y2 = _DATE.fullmatch(value).groups()
    try:
        return 1 if 1900 <= date(int(y or y2), int(m or m2), int(d or d2)).year <= 2020 else -1
    except ValueError:
        return -1


def _iban_vote(value: str) -> int:
    value = value.replace(" ", "")
    return 1 if int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1 else -1


def _shapes(text: str) -> Iterator[tuple[int, int, str, int, int]]:
    """Start, end and kind of spans that may be personal, with the votes on shape and gazetteer."""
    if _DIGIT.search(text):
        for m in _IBAN.finditer(text):
            yield m.start(), m.end(), "account", _iban_vote(m[0]), 0
        for m in _NUMBER.finditer(text):
            value, digits = m[0], _digits(m[0])
            if _NATIONAL_ID.fullmatch(value):
                yield m.start(), m.end(), "national_id", -1 if value[:3] in ("000", "666") or value[0] == "9" else 1, 0
            elif _DATE.fullmatch(value):
                yield m.start(), m.end(), "birth_date", _date_vote(value), 0
            elif 7 <= len(digits) <= 11 and len(digits) < len(value):
                yield m.start(), m.end(), "local_phone", 1 if re.search("[0-9]{3,4}$", value) else -1, int(value[0] in "(0")
            elif 8 <= len(digits) <= 30:
                yield m.start(), m.end(), "account", -1, 0    # a card number would have passed its check
    for m in _NAME.finditer(text):
        words = m[0].replace(".", "").split(" ")
        known = words[0] in FIRST_NAMES or words[0] in TITLES
        if known or words[1] in FIRST_NAMES:
            yield m.start(), m.end(), "person", 0, -1 if words[-1] in ORGANISATIONS else int(known)


def possible_spans(text: str, certain: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[int]]]:
    """Start, kind, end and signs (see ``SIGNS``) of spans that do not touch a certain one or each other."""
    found, places, free = [], np.array([(start, end) for start, _, end in certain], dtype=np.int64).reshape(-1, 2), 0
    reach = np.maximum.accumulate(places[:, 1])
    for start, end, kind, shape, gazetteer in sorted(_shapes(text)):
        before = int(np.searchsorted(places[:, 0], end))
        if start < free or (before and reach[before - 1] > start):
            continue
        free = end
        words = set(_WORD.findall(text[max(0, start - BEFORE):start].lower()))
        context = 1 if words & CUES[kind] else -1 if words & OTHER_NUMBERS else 0
        near = (before < len(places) and places[before, 0] < end + NEAR) or (before and reach[before - 1] > start - NEAR)
        value = text[start:end]
        found.append((start, KINDS.index(kind), end, [shape, gazetteer, context, int(near), int(not value.isalnum()), int(end - start > 14)]))
    return found


def scan_texts(documents: DataFrame, id: str, text: str) -> DataFrame:
    """``id`` with the ``certain`` and ``possible`` spans of each text, a null text being empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = [("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]
        for batch in batches:
            certain = [certain_spans(value.as_py() or "") for value in batch["text"]]
            possible = [possible_spans(value.as_py() or "", spans) for value, spans in zip(batch["text"], certain)]
            yield pa.record_batch({
                "id": batch["id"],
                "certain": pa.array([[dict(zip(("start", "kind", "end"), s)) for s in row] for row in certain], pa.list_(pa.struct(places))),
                "possible": pa.array([[dict(zip(("start", "kind", "end", "signs"), s)) for s in row] for row in possible],
                                     pa.list_(pa.struct([*places, ("signs", pa.list_(pa.int32()))])))})

    kind = documents.schema[id].dataType.simpleString()
    return documents.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"id {kind}, certain array<struct<start:int,kind:int,end:int>>, "
             "possible array<struct<start:int,kind:int,end:int,signs:array<int>>>")


def agreed_labels(kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns (1: personal, -1: not, 0: no opinion).

    ``counts`` says how often each pattern stands in the corpus. Returns the chance that a span with the
    pattern is personal, and for each labeler how often it is right on personal and on other spans. At
    first each is taken to be right four times in five, with the weight of ``PRIOR`` spans.
    """
    right = np.full((votes.shape[1], 2), 0.8)
    share = np.full(kinds.max() + 1, 0.5)
    truth = np.full(len(kinds), 0.5)
    for _ in range(rounds):
        # Chance of the votes if the span is personal, and if it is not.
        yes = np.where(votes > 0, right[:, 0], np.where(votes < 0, 1 - right[:, 0], 1)).prod(axis=1) * share[kinds]
        no = np.where(votes < 0, right[:, 1], np.where(votes > 0, 1 - right[:, 1], 1)).prod(axis=1) * (1 - share[kinds])
        truth = yes / (yes + no)
        for side, (weight, agrees) in enumerate(((counts * truth, votes > 0), (counts * (1 - truth), votes < 0))):
            given = (weight[:, None] * (votes != 0)).sum(axis=0)
            right[:, side] = ((weight[:, None] * agrees).sum(axis=0) + 0.8 * PRIOR) / (given + PRIOR)
        total = np.bincount(kinds, counts, len(share))
        share = (np.bincount(kinds, counts * truth, len(share)) + 0.5 * PRIOR) / (total + PRIOR)
    return truth, right


def span_classifier(scanned: DataFrame) -> Callable[[Column], Column] | None:
    """A condition on the elements ``x`` of ``possible``: personal or not. None if there are no such spans.

    Spans are first counted by kind and signs. There are at most some thousands of combinations, however
    large the corpus, so labels and classifier are fitted on counts of all spans.
    """
    spans = scanned.select(F.explode("possible").alias("x"))
    seen = spans.groupBy("x.kind", "x.signs").agg(F.count("*").alias("count")).orderBy("kind", "signs").collect()
    if not seen:
        return None
    kinds, signs, counts = (np.array([row[i] for row in seen]) for i in range(3))
    truth, _ = agreed_labels(kinds, signs[:, :len(LABELERS)], counts.astype(float))
    rows = []
    for kind, sign, count, chance in zip(kinds, signs, counts, truth):
        features = [float(kind == k) for k in range(len(CERTAIN), len(KINDS))] + sign.astype(float).tolist()
        rows += [(features, 1.0, float(count * chance)), (features, 0.0, float(count * (1 - chance)))]
    train = scanned.sparkSession.createDataFrame(rows, "signs array<double>, label double, weight double").coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-4).fit(train.withColumn("features", array_to_vector("signs")))
    weights = model.coefficients.toArray().tolist()
    by_kind = F.array(*[F.lit(model.intercept + w) for w in weights[:len(VOTED)]])
    by_sign = F.array(*[F.lit(w) for w in weights[len(VOTED):]])
    return lambda x: F.aggregate(F.zip_with(x["signs"], by_sign, lambda a, b: a * b), F.get(by_kind, x["kind"] - len(CERTAIN)), lambda a, b: a + b) > 0


def find_personal_data(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data of every document: ``id``, ``certain`` and ``spans``.

    Both are arrays of ``start``, ``kind`` (a place in ``KINDS``) and ``end``, ordered by start and kind;
    positions count characters and the end is exclusive. ``spans`` holds the certain spans and those that
    the classifier takes for personal. Null and empty texts have none. Null and repeated ids keep their
    rows; other columns are not read.
    """
    scanned = stored(scan_texts(documents, id, text), "personal-data")
    personal = span_classifier(scanned)
    spans = F.col("certain")
    if personal is not None:
        chosen = F.transform(F.filter("possible", personal), lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
        spans = F.array_sort(F.concat("certain", chosen))
    return scanned.select(F.col("id").alias(id), "certain", spans.alias("spans"))


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.size(F.array_remove(F.transform("certain", lambda s: F.when(s["kind"] == k, 1).otherwise(0)), 0)).cast("long")
              .alias(f"n_{kind}") for k, kind in enumerate(CERTAIN)]
    return found.select("doc_id", *counts, F.sha2(_listed("certain"), 256).alias("base_sha256"), _listed("spans").alias("spans"))
