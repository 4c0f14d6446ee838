"""Learned document typing from human-reviewed labels (Spark ML).

Features of each parsed document: the counts of title and body cues per
document type (8 numbers), and the hashed tokens of its title line. Text is
lower-cased and trimmed first, so case and surrounding white space never
change a prediction. A multinomial logistic regression learns how much each
cue and title word counts; the compact features let it generalize from a
few dozen reviewed documents. Training, featurization and scoring are all
distributed Spark ML stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (HashingTF, IndexToString, RegexTokenizer, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.extract import DOCUMENT_TYPES, _elements, cue_scores
from ledgerlake.operators.reviews import document_type_labels

HELD_OUT_SUFFIXES = ("0", "1", "2")


@dataclass
class TypeModel:
    model: PipelineModel
    held_out_accuracy: float | None
    held_out_documents: int


def document_texts(parsed: DataFrame) -> DataFrame:
    """One row per distinct document id: its text and whether it has elements."""
    df = parsed.withColumn("_elements", _elements(F.col("parsed_document")))
    lowered = F.transform("_elements", lambda e: F.struct(
        e["page"].alias("page"), e["position"].alias("position"), e["kind"].alias("kind"),
        F.lower(F.trim(e["text"])).alias("text")))
    per_row = df.select(
        "document_id",
        F.coalesce(F.try_element_at(lowered, F.lit(1))["text"], F.lit("")).alias("title"),
        (F.size("_elements") > 0).alias("has_elements"),
        cue_scores(lowered).alias("cues"))
    # Equal ids are equal bytes, so any row of an id stands for all of them;
    # the largest (has_elements, title, cues) is taken to make the choice stable.
    best = F.max(F.struct("has_elements", "title", "cues"))
    return per_row.groupBy("document_id").agg(best.alias("b")).select(
        "document_id", "b.has_elements", "b.title", "b.cues")


def _with_features_text(df: DataFrame) -> DataFrame:
    return df.withColumn("cue_vector", array_to_vector(F.col("cues").cast("array<double>")))


def is_held_out(document_id: Column) -> Column:
    return F.substring(document_id, -1, 1).isin(*HELD_OUT_SUFFIXES)


def train_document_type_model(parsed: DataFrame, reviews: DataFrame,
                              num_features: int = 1 << 12) -> TypeModel:
    texts = _with_features_text(document_texts(parsed))
    labels = document_type_labels(reviews).where(F.col("label").isin(*DOCUMENT_TYPES))
    labelled = texts.where("has_elements").join(labels, "document_id")
    train = labelled.where(~is_held_out(F.col("document_id")))
    test = labelled.where(is_held_out(F.col("document_id")))
    indexer = StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="title", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="title_tf", numFeatures=num_features),
        VectorAssembler(inputCols=["cue_vector", "title_tf"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_index", maxIter=200,
                           regParam=0.01, family="multinomial"),
    ])
    model = pipeline.fit(train)
    scored = _predict(model, test)
    agg = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.col("predicted_type") == F.col("label"), 1).otherwise(0)).alias("ok")).first()
    accuracy = (agg.ok / agg.n) if agg.n else None
    return TypeModel(model, accuracy, agg.n)


def _predict(model: PipelineModel, texts: DataFrame) -> DataFrame:
    scored = model.transform(texts)
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=labels)
    return to_label.transform(scored).withColumn(
        "predicted_type", F.when(F.col("predicted_label").isin(*DOCUMENT_TYPES), F.col("predicted_label"))
        .otherwise(F.lit("other")))


def predict_document_types(model: TypeModel, parsed: DataFrame) -> DataFrame:
    """One row per distinct document id; NULL type exactly when it has no elements."""
    texts = _with_features_text(document_texts(parsed))
    scored = _predict(model.model, texts.where("has_elements"))
    empty = texts.where(~F.col("has_elements")).select(
        "document_id", F.lit(None).cast("string").alias("predicted_type"))
    return scored.select("document_id", "predicted_type").unionByName(empty)


# -- learned field labels -------------------------------------------------------

LEARNED_FIELDS = ("document_number", "document_date", "total_amount")


@dataclass
class LabelModel:
    labels: dict[str, tuple[str, ...]]
    held_out_accuracy: dict[str, float | None]


def candidate_labels(parsed: DataFrame) -> DataFrame:
    """Every text element split into a printed label and the value after it.

    ``Label: value`` splits at the colon; otherwise the label is the text
    before the first token that holds a digit (``TOTAL DUE 13.038,39``).
    """
    from ledgerlake.operators.extract import _elements
    els = parsed.select("document_id", F.explode(_elements(F.col("parsed_document"))).alias("e")).where(
        F.col("e.kind") == "text")
    text = F.col("e.text")
    colon = r"^\s*([^:]+?)\s*:\s*(.+)$"
    digit = r"^\s*([^0-9]+?)\s+(\S*[0-9].*)$"
    label = F.when(text.rlike(colon), F.regexp_extract(text, colon, 1)).otherwise(
        F.regexp_extract(text, digit, 1))
    value = F.when(text.rlike(colon), F.regexp_extract(text, colon, 2)).otherwise(
        F.regexp_extract(text, digit, 2))
    return els.select("document_id", F.col("e.position").alias("position"),
                      F.lower(F.trim(label)).alias("label"), F.trim(value).alias("value")).where(
        F.col("label") != "")


def _value_matches(field: str, value: Column, reviewed: Column) -> Column:
    from ledgerlake.functions.canonical import canonical_date
    from ledgerlake.functions.printed import fix_scan_date, fix_scan_identifier, printed_amount
    if field == "document_number":
        return F.upper(fix_scan_identifier(value)) == F.upper(F.trim(reviewed))
    if field == "document_date":
        return canonical_date(fix_scan_date(value)) == reviewed.try_cast("date")
    return printed_amount(value).try_cast("decimal(18,2)") == reviewed.try_cast("decimal(18,2)")


def train_field_labels(parsed: DataFrame, reviews: DataFrame, min_support: int = 2,
                       min_precision: float = 0.6) -> dict[str, tuple[str, ...]]:
    """Printed labels that introduce each reviewed field, learned from training documents.

    A label is kept for a field when, on documents reviewed for that field, the
    value after it equals the reviewed value at least ``min_support`` times and
    in at least ``min_precision`` of its appearances. The result is a small
    dictionary (distinct labels), brought to the driver as model parameters.
    """
    from ledgerlake.operators.reviews import latest_field_values
    train_ids = parsed.select("document_id").distinct().where(~is_held_out(F.col("document_id")))
    cands = candidate_labels(parsed.join(train_ids, "document_id", "left_semi"))
    truth = latest_field_values(reviews).where(F.col("field_name").isin(*LEARNED_FIELDS)
                                               & F.col("latest_value").isNotNull())
    joined = cands.join(truth, "document_id")
    hit = None
    for field in LEARNED_FIELDS:
        cond = (F.col("field_name") == field) & _value_matches(field, F.col("value"), F.col("latest_value"))
        hit = cond if hit is None else hit | cond
    stats = joined.withColumn("hit", F.coalesce(hit, F.lit(False))).groupBy("field_name", "label").agg(
        F.count(F.lit(1)).alias("seen"), F.count(F.when(F.col("hit"), 1)).alias("hits"))
    kept = stats.where((F.col("hits") >= min_support)
                       & (F.col("hits") >= F.lit(min_precision) * F.col("seen")))
    learned: dict[str, list[str]] = {f: [] for f in LEARNED_FIELDS}
    for r in kept.select("field_name", "label").collect():
        learned[r.field_name].append(r.label)
    return {f: tuple(sorted(v)) for f, v in learned.items()}


def learned_label_set(learned: dict[str, tuple[str, ...]]) -> dict[str, tuple[str, ...]]:
    """The default label set with the learned labels in place for learned fields."""
    from ledgerlake.operators.extract import FIELD_LABELS
    labels = {f: labs for f, labs in FIELD_LABELS.items() if f not in ("document_date", "total_amount")}
    labels["document_date"] = learned.get("document_date") or FIELD_LABELS["document_date"]
    labels["total_amount"] = learned.get("total_amount") or FIELD_LABELS["total_amount"]
    number_labels = tuple(lab for lab in learned.get("document_number", ())
                          if not any(lab in v for v in labels.values()))
    if number_labels:
        labels["document_number"] = number_labels
    return labels


def extract_with_learned_labels(parsed: DataFrame, learned: dict[str, tuple[str, ...]]) -> DataFrame:
    """Extraction payloads using the learned labels; a learned document-number
    label fills ``document_number`` directly, the type-specific number otherwise."""
    from ledgerlake.operators import extract
    return extract.extract_fields(parsed, learned_label_set(learned))


def field_accuracy(extracted: DataFrame, reviews: DataFrame) -> dict[str, float | None]:
    """Share of held-out reviewed documents whose built header field equals the review."""
    from ledgerlake.operators.headers import build_documents
    from ledgerlake.operators.reviews import latest_field_values
    docs = build_documents(extracted).where(is_held_out(F.col("document_id"))).dropDuplicates(["document_id"])
    truth = latest_field_values(reviews).where(F.col("latest_value").isNotNull())
    cols = {"document_type": F.col("document_type"), "document_number": F.col("business_document_number"),
            "document_date": F.col("document_date").cast("string"), "currency": F.col("currency"),
            "seller_name": F.col("seller_name"), "total_amount": F.col("total_amount").cast("string")}
    joined = truth.join(docs, "document_id")
    result = {}
    for field, col in cols.items():
        sub = joined.where(F.col("field_name") == field)
        agg = sub.agg(F.count(F.lit(1)).alias("n"), F.count(
            F.when(F.upper(F.col("latest_value")) == F.upper(col), 1)).alias("ok")).first()
        result[field] = (agg.ok / agg.n) if agg.n else None
    return result
