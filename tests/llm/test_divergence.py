"""Divergence of sources against whole-number arithmetic over whole vocabularies."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerlake.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows, least):
    holders, by_group, by_lang = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        holders[lang].update(set(terms))
        by_group[lang, source].update(terms)
        by_lang[lang].update(terms)

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    expected = Counter()
    for lang, held in holders.items():
        kept = [term for term, n in held.items() if n >= least]

        def shares(counts):
            total = sum(counts[term] for term in kept)
            return {term: 1 + 10**9 * (counts[term] + 2) // (total + 2 * len(kept)) for term in kept}

        own = {source: shares(counts) for (other, source), counts in by_group.items() if other == lang}
        whole = shares(by_lang[lang])
        for source, p in own.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source)
            terms = sorted((-apart(p[t], whole[t]), t.encode()) for t in kept if by_group[lang, source][t] and p[t] > whole[t])[:10]
            for part, ranked in (("pair", pairs), ("term", terms)):
                expected.update((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(ranked, 1))
    return expected


def documents(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, source string, text string, term string, p int")


@pytest.mark.parametrize("sources,terms", [(64, 4096), (2, 16)])
def test_equals_whole_vocabularies(spark, monkeypatch, sources, terms):
    """Small blocks cut the comparison into many cells; the sums stay the same."""
    monkeypatch.setattr(divergence, "SOURCES", sources)
    monkeypatch.setattr(divergence, "TERMS", terms)
    monkeypatch.setattr(divergence, "MOST_COUNTERS", 40)
    pick = random.Random(8)
    vocabulary = [a + b for a in "abcdeÉé漢" for b in "XyzÖw"] + ["I", "i"]
    rows = [(pick.choice(["en", "de", None]), pick.choice(["hot", "hot", "s1", "s2", "s3", "s4", None]),
             " ".join(pick.choices(vocabulary, range(1, len(vocabulary) + 1), k=pick.randint(0, 30)))) for _ in range(300)]
    rows += [("en", "silent", None), ("en", "digits", "12 34"), ("xx", "a", "rare words"), ("xx", "b", ""), ("yy", "alone", "word " * 5000)] + rows[:30]
    found = divergence.source_divergence(documents(spark, rows))
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert Counter(map(tuple, found.collect())) == audited(rows, 10)


def test_empty_table(spark):
    assert divergence.source_divergence(documents(spark, [])).count() == 0
