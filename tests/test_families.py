"""Document families: connected components checked against a brute-force
union-find over the same links."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlake.operators.families import document_families
from ledgerlake.plans import documents as D


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for path, doc_id, doc_type, seller, number in rows:
        find(path)
        groups.setdefault(("c", doc_id), []).append(path)
        key_number = number.upper() if number is not None else None
        if doc_type and seller is not None and seller.strip(" ") and key_number and key_number.strip():
            groups.setdefault(("b", doc_type, seller.strip(" ").upper(), key_number), []).append(path)
        elif doc_type and seller is not None and key_number and key_number.strip():
            groups.setdefault(("b", doc_type, seller.strip(" ").upper(), key_number), []).append(path)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    return {p: (min(ms), len(ms)) for ms in comps.values() for p in ms}


def test_families_match_union_find(spark, odd):
    headers = D.silver_documents(spark, odd)
    rows = [tuple(r) for r in headers.select("source_file_path", "document_id", "document_type",
                                              "seller_name", "business_document_number").collect()]
    expected = _brute_force(rows)
    got = {r.source_file_path: (r.family_id, r.family_size) for r in document_families(headers).collect()}
    assert got == expected


def test_chains_join_transitively(spark):
    # Made-up rows: a-b share content, b-c share business identity, c-d share content.
    rows = [("/a", "h1", "invoice", "Acme", "INV-1"), ("/b", "h1", "invoice", "ACME ", "INV-2"),
            ("/c", "h2", "invoice", "acme", "inv-2"), ("/d", "h2", None, None, None),
            ("/e", "h3", "invoice", "Other", " "), ("/f", "h4", "invoice", "Other", " ")]
    df = spark.createDataFrame(rows, "source_file_path string, document_id string, document_type string, "
                                     "seller_name string, business_document_number string")
    got = {r.source_file_path: (r.family_id, r.family_size) for r in document_families(df).collect()}
    assert got == {"/a": ("/a", 4), "/b": ("/a", 4), "/c": ("/a", 4), "/d": ("/a", 4),
                   "/e": ("/e", 1), "/f": ("/f", 1)}
