"""Property checks over generated extraction payloads (made up for the test)."""

from __future__ import annotations

import datetime as dt
import decimal
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators import curated, headers, spend

money = st.decimals(min_value=-1000, max_value=100000, places=2, allow_nan=False, allow_infinity=False)
maybe_money = st.one_of(st.none(), money)
doc_type = st.sampled_from(["invoice", "receipt", "purchase_order", "other", " Invoice ", "", None])


@st.composite
def payload(draw):
    fields = {"document_type": draw(doc_type), "document_number": draw(st.sampled_from(["N-1", "N-2", "", None])),
              "seller_name": draw(st.sampled_from(["Acme", "ACME", " Acme ", None])),
              "document_date": draw(st.sampled_from(["2024-03-04", "2024-2-30", "2023-12", None])),
              "currency": draw(st.sampled_from(["usd", "EUR", None])),
              "subtotal": draw(maybe_money), "tax_amount": draw(maybe_money),
              "shipping_amount": draw(maybe_money), "discount_amount": draw(maybe_money),
              "total_amount": draw(maybe_money)}
    response = {k: {"value": (float(v) if isinstance(v, decimal.Decimal) else v)}
                for k, v in fields.items() if draw(st.booleans()) or v is not None}
    return response


def _frame(spark, responses, flip_discount=False):
    ts = dt.datetime(2024, 6, 1)
    rows = []
    for i, r in enumerate(responses):
        r = json.loads(json.dumps(r))
        if flip_discount and r.get("discount_amount", {}).get("value") is not None:
            r["discount_amount"]["value"] = -r["discount_amount"]["value"]
        rows.append((f"d{i % 5}", f"/p/{i}.pdf", f"{i}.pdf", "pdf", 1, ts, ts, ts,
                     json.dumps({"response": r}), ts))
    return spark.createDataFrame(rows, "document_id string, source_file_path string, source_file_name string, "
                                       "file_extension string, file_size_bytes long, source_modified_at timestamp, "
                                       "ingested_at timestamp, parsed_at timestamp, extracted_document string, "
                                       "extracted_at timestamp")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payload(), min_size=1, max_size=25))
def test_validation_laws(spark, responses):
    df = _frame(spark, responses)
    docs = headers.validation_view(df)
    assert docs.count() == len(responses)
    flipped = headers.validation_view(_frame(spark, responses, flip_discount=True))
    assert docs.exceptAll(flipped).count() == 0 and flipped.exceptAll(docs).count() == 0
    valid = curated.valid_documents(headers.build_documents(df))
    totals = valid.where(F.col("document_type").isin("invoice", "receipt")).agg(
        F.sum("total_amount")).first()[0]
    spent = spend.vendor_spend(valid).agg(F.sum("total_spend")).first()[0]
    assert (totals or 0) == (spent or 0)
