"""Personal data: certain spans against plain patterns, voted spans on made-up sentences."""

from __future__ import annotations

import re
import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm import personal_data as personal

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == 1:
        return all(int(part) <= 255 for part in value.split("."))
    if kind == 2:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a@.1 -+()2%0é", max_size=60) | st.text(alphabet="0123456789- ", max_size=40))
def test_certain_spans_equal_plain_patterns(text):
    plain = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(PATTERNS) for m in re.finditer(pattern, text) if holds(kind, m[0]))
    assert personal.certain_spans(text) == plain


def test_very_long_texts_take_linear_time():
    start = time.perf_counter()
    for piece in ("1", "a", "@", "a@", "1.", "1 ", "+1(", "A", "Ab ", "DE12 "):
        text = piece * (300_000 // len(piece))
        personal.possible_spans(text, personal.certain_spans(text))
    assert time.perf_counter() - start < 60


def test_labelers_that_agree_are_trusted():
    """The third labeler votes at random, the others follow the truth nine times in ten."""
    pick = np.random.default_rng(2)
    truth = pick.random(4000) < 0.3
    votes = np.where(truth, 1, -1)[:, None] * np.where(pick.random((4000, 3)) < 0.9, 1, -1)
    votes[:, 2] = pick.choice([-1, 1], 4000)
    chance, right = personal.agreed_labels(np.zeros(4000, dtype=int), votes, np.ones(4000))
    assert ((chance > 0.5) == truth).mean() > 0.85
    assert right[:2].min() > 0.8 and right[2].max() < 0.65


# Invented people, numbers and sentences.
SENTENCES = [
    ("Please call 555-0137 today.", "local_phone"), ("Her SSN 123-45-6789 is on file.", "national_id"),
    ("He was born 04.03.1961 in Ulm.", "birth_date"), ("Signed: Dr. Maria Keller", "person"),
    ("Konto DE89 3704 0044 0532 0130 00 bitte.", "account"),
    ("Order 4952935900253053 was sent.", None), ("Invoice item 000-12-3456 is out.", None), ("We stayed at Paul Street, near.", None),
]


def test_voted_spans(spark):
    rows = [(i, text + " " * (i % 7)) for i, (text, _) in enumerate(SENTENCES * 30)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        text, kind = SENTENCES[row.doc_id % len(SENTENCES)]
        assert [personal.KINDS[s.kind] for s in row.spans] == ([kind] if kind else []), text


def test_odd_rows_and_other_columns(spark):
    mail = "é a.b@c.de x"
    rows = [(1, mail, 5), (1, mail, 5), (None, mail, 6), (2, None, 7), (3, "", 8)]
    found = personal.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, certain int"))
    assert sorted(((r.doc_id or 0), [tuple(s) for s in r.spans]) for r in found.collect()) == [
        (0, [(2, 0, 10)]), (1, [(2, 0, 10)]), (1, [(2, 0, 10)]), (2, []), (3, [])]
    assert personal.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
