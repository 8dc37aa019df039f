"""Each stage of the corpus pipeline and the whole run on made-up documents."""

import random

import pytest

import corpus_pipeline
from shopstage.session import fresh_dir


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(6)
    letters = {"xx": "aeioulmn", "yy": "krztpsgä"}
    rows, labels = [], []
    for i in range(400):
        lang = rng.choice(list(letters))
        words = ["".join(rng.choices(letters[lang], k=5)) for _ in range(40)]
        bad = i % 4 == 0
        rows.append((i, " ".join(words + ["buyjunk", "spamspam"] * 4 * bad), lang, "site", 1, "made up"))
        labels.append((i, 0 if bad else 1, 0))
    rows += [(1000, rows[1][1], "xx", "site", 1, None), (1001, None, None, None, None, None), (1002, "", "xx", "site", 0, ""), (1003, "12 34", None, "site", 0, "")]
    path = fresh_dir(spark, "test-corpus")
    # more columns, with names that the stages use themselves
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, folder)
    assert good.schema == docs.schema
    ids = {r.doc_id for r in good.collect()}
    assert not {i for i in range(400) if i % 4 == 0} & ids and len({i for i in range(400) if i % 4} - ids) < 10
    known = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert known.columns == docs.columns
    assert {i for i in range(400)} | {1000} == {r.doc_id for r in known.collect()}
    alone = {r.doc_id for r in corpus_pipeline.keep_one_of_copies(spark, docs, folder).collect()}
    assert alone == {r.doc_id for r in docs.collect()} - {1000}
    pieces = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in docs.collect()}


def test_every_stage_takes_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert [stage(spark, none, folder).count() for _, stage in corpus_pipeline.STAGES] == [0, 0, 0, 0]


def test_run(spark, folder):
    ids = {p.doc_id for p in corpus_pipeline.run(spark, folder).collect()}
    assert 1 in ids and not {0, 4, 1000, 1001, 1003} & ids
