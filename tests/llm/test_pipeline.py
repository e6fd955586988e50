"""Each stage of the corpus pipeline on small tables with odd rows.  All texts are made up for the tests."""

import random

import corpus_pipeline as P
import pytest
from pyspark.sql import functions as F

# Names that the operators use for results of their own.
COLUMNS = "doc_id long, text string, lang string, n_chars long, score double, others string, kept string, spans string, text_hash long"
WORDS = ["lo", "rem", "ip", "sum", "dolor", "sit", "amet", "nunc", "quis", "vel", "est", "non", "ut", "sed", "orci", "eget", "ante", "duis", "urna", "arcu"]


def prose(r, n):
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "xx", len(t or ""), None, "own", None, None, 5) for i, t in texts], COLUMNS)


@pytest.fixture()
def folder(spark, scratch):
    r = random.Random(9)
    junk = lambda: " | ".join(r.choice(WORDS).upper() + "!!" for _ in range(r.randrange(20, 90)))
    docs = [(i, prose(r, r.randrange(20, 90)) + "." if i % 2 else junk()) for i in range(300)]
    frame(spark, docs).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", prose(r, 30)), (None, None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def by_id(df):
    return {x.doc_id: x for x in df.collect()}


def test_rejected_documents_go_and_good_ones_stay_whole(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = P.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    found = by_id(kept)
    assert sum(i % 2 for i in found) > 145 and sum(i % 2 == 0 for i in found) < 5
    assert all(found[i] == x for i, x in by_id(docs).items() if i in found)


def test_one_of_each_group_of_copies_stays(spark, folder):
    r = random.Random(1)
    one, two = prose(r, 300), prose(r, 300)
    docs = frame(spark, [(5, one), (3, one + " end"), (9, two), (7, None), (8, ""), (9, two), (None, prose(r, 50))])
    kept = P.keep_one_of_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns and sorted((x.doc_id for x in kept.collect()), key=str) == [3, 7, 9, None]


def test_passages_of_some_fifty_words_are_cut_from_all_documents(spark, folder):
    r = random.Random(2)
    passage = " ".join(r.choice(WORDS) for _ in range(60))
    assert 250 < len(passage) < 330
    texts = [(1, prose(r, 40) + " " + passage), (2, passage + " " + prose(r, 40)), (3, prose(r, 80)), (4, None), (5, ""), (None, prose(r, 9))]
    docs = frame(spark, texts)
    cut = P.cut_repeated_text(spark, docs, folder)
    found = by_id(cut)
    assert cut.columns == docs.columns and len(found) == 6
    assert all(passage[5:-5] not in found[i].text for i in (1, 2)) and all(len(found[i].text) > 200 for i in (1, 2))
    assert found[3].text == texts[2][1] and found[None].text == texts[5][1] and not found[4].text
    assert all(x.n_chars == len(x.text) and x.others == "own" for x in found.values())


def test_benchmark_passages_are_cut(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("item_id = 'b1'").first().text
    docs = frame(spark, [(1, "Before it. " + item.upper() + " After it."), (2, "clean"), (3, None), (1, "clean")])
    found = sorted(tuple(x)[:2] for x in P.cut_benchmark_passages(spark, docs, folder).collect())
    assert [(i, (t or "").split()) for i, t in found] == [(1, ["Before", "it.", "After", "it."]), (1, ["clean"]), (2, ["clean"]), (3, [])]


def test_all_stages_take_empty_tables_and_run_in_order(spark, folder):
    empty = frame(spark, [])
    for _, stage in P.STAGES:
        assert stage(spark, empty, folder).count() == 0
    result = P.run(spark, folder)
    good = spark.read.parquet(f"{folder}/documents.parquet").where(F.col("doc_id") % 2 == 1)
    assert result.columns == ["doc_id", "n_tokens", "ids"] and good.count() - result.count() < 10
