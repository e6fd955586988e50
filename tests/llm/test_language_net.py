"""Languages of held-out texts and of odd rows.  All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

from funnelkit.llm.language_net import find_language, fit_language

SYLLABLES = {"aa": ["the", "ing", "tion", "ou", "wh"], "bb": ["sch", "ung", "ö", "ich", "tz"], "cc": ["ción", "ll", "ñ", "os", "ar"]}
DOCS = "doc_id long, text string, lang string, score string"


def text_in(lang, r, words):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 4))) for _ in range(words)).capitalize()


def test_languages_are_learned_and_hold_for_other_texts(spark):
    r = random.Random(4)
    langs = [r.choice(["aa", "aa", "aa", "bb", "cc"]) for _ in range(900)]
    rows = [(i, text_in(lang, r, r.randrange(3, 120)), lang, "clash") for i, lang in enumerate(langs)]
    long = text_in("bb", r, 40_000) + text_in("aa", r, 5_000)  # its end must not decide, nor its beginning alone
    odd = [(1000, None, "aa", None), (1001, "", "bb", None), (1002, "12 ... 34", "cc", None), (1003, long, None, None), (None, rows[5][1], None, None), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows + odd, DOCS)
    network = fit_language(docs, training=F.col("doc_id") % 3 != 1, windows=1500)
    assert network.languages == ["aa", "bb", "cc"]
    found = find_language(docs, network, keep=["lang"]).collect()
    held_out = [x.lang_pred == x.lang for x in found if x.doc_id is not None and x.doc_id < 1000 and x.doc_id % 3 == 1]
    assert len(held_out) == 300 and sum(held_out) > 290
    by_id = {x.doc_id: (x.lang_pred, x.score) for x in found}
    assert len(found) == 906 and all(0 <= x.score <= 1 for x in found)
    assert by_id[1000] == by_id[1001] == by_id[1002] == ("und", 0.0)
    assert by_id[1003][0] == "bb" and by_id[None] == by_id[5]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "Some text", None, None)], DOCS)
    network = fit_language(docs)
    assert [(x.lang_pred, x.score) for x in find_language(docs, network).collect()] == [("und", 0.0)]
    assert find_language(docs.where("false"), network).count() == 0
    one = fit_language(docs.withColumn("lang", F.lit("aa")))
    assert find_language(docs, one).first().lang_pred == "aa"
