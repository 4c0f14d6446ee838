"""Hand-written edge cases for value canonicalization and printed amounts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerlake.functions.values import iso_date


def _one(spark, fn, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_iso_dates(spark):
    values = ["2024", "2024-3", "2024-03-04T10:00", "2024-03-04 junk", "2024/03/04", "2024-02-30", None]
    assert _one(spark, iso_date, values) == [dt.date(2024, 1, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 4),
                                             dt.date(2024, 3, 4), None, None, None]


def test_utc_boundaries_do_not_depend_on_session_zone(spark, sf001):
    from ledgerlake.plans import analytics, documents, intake
    builds = [documents.gold_vendor_spend, analytics.late_arriving_documents,
              analytics.stage_latency_stats, intake.ingest_volume_by_extension]
    utc = [sorted(map(repr, b(spark, sf001).collect())) for b in builds]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = [sorted(map(repr, b(spark, sf001).collect())) for b in builds]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
