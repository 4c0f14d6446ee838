"""Languages of made-up texts: signs that are no letters, and a rare language beside a common one."""

from __future__ import annotations

from ledgerlake.llm import languages

SCHEMA = "doc_id long, text string, lang string"


def test_signs_are_no_letters_and_rare_languages_keep_their_words(spark):
    common = [(i, " ".join(f"wor{chr(97 + i % 26)}{chr(97 + j)}" for j in range(20)), "aa") for i in range(300)]
    rare = [(1000 + i, "zulu zebra zinc", "bb") for i in range(4)]
    model = languages.fit_languages(spark.createDataFrame(common + rare, SCHEMA), most_terms=5)
    assert {"zulu", "zebra", "zinc"} <= set(model.tables[0]) and len(model.tables[0]) == 8
    asked = spark.createDataFrame([(1, "½ ² 12 Ⅷ _", None), (2, "zebra²", None), (3, None, None), (4, "wora", None)], SCHEMA)
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(asked, model).collect()}
    assert found == {1: "und", 2: "bb", 3: "und", 4: "aa"}
