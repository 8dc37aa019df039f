"""Erased feeds against plain Python over the same rows."""

from collections import Counter

import pyarrow.parquet as pq

from shopstage.plans.erasure import OWNERS, erase_customers
from shopstage.session import fresh_dir

PERSONAL = {"first_name", "last_name", "email", "contact_email", "phone", "address1", "address2", "browser_ip", "note", "latitude", "longitude"}


def _personal(value, inside=""):
    """All personal values of a row, at any depth; the store's own locations aside."""
    if isinstance(value, list):
        return [p for v in value for p in _personal(v, inside)]
    if not isinstance(value, dict) or inside == "assigned_location":
        return []
    own = [v for k, v in value.items() if v is not None and (k in PERSONAL or k == "name" and "last_name" in value or k == "value" and inside == "note_attributes")]
    return own + [p for k, v in value.items() for p in _personal(v, k)]


def _at(row, path):
    if not path:
        return []
    outer, _, inner = path.partition(".")
    return [element[inner] for element in row[outer] or [] if element] if inner else [row[outer]]


def _plain(email):
    return (email or "").strip(" ").lower()


def test_no_personal_value_is_left_and_other_rows_stay(spark, data_root, sf001):
    for folder in (sf001, f"{data_root}/odd"):
        customers = pq.read_table(f"{folder}/customer_feed.parquet").to_pylist()
        ids = {r["id"] for r in customers if r["id"] is not None and r["id"] % 7 == 0}
        emails = {_plain(r["email"]) for r in customers if r["id"] in ids} - {""}
        target = fresh_dir(spark, "test-erased")
        report = {r.feed: (r.rows, r.erased_rows) for r in
                  erase_customers(spark, folder, target, spark.createDataFrame([(i,) for i in ids], "id long")).collect()}
        assert ids and set(report) == set(OWNERS)
        for feed, (id_path, email_path) in OWNERS.items():
            before = spark.read.parquet(f"{folder}/{feed}.parquet")
            after = spark.read.parquet(f"{target}/{feed}.parquet")
            assert after.dtypes == before.dtypes
            theirs, others = [], []
            for r in (r.asDict(recursive=True) for r in before.collect()):
                hit = any(i in ids for i in _at(r, id_path)) or any(_plain(e) in emails for e in _at(r, email_path))
                (theirs if hit else others).append(r)
            got = [r.asDict(recursive=True) for r in after.collect()]
            assert report[feed] == (len(got), len(theirs)) == (len(theirs) + len(others), len(theirs))
            left = Counter(map(repr, others))
            assert not left - Counter(map(repr, got))
            got = [r for r in got if not left[repr(r)]]
            assert not any(_personal(r) for r in got)
            keep = ("id", "created_at", "total_price", "line_items", "balance")
            assert sorted(str([r.get(k) for k in keep]) for r in got) == sorted(str([r.get(k) for k in keep]) for r in theirs)


def test_nobody_asked_and_empty_feeds(spark, sf0001):
    nobody = spark.createDataFrame([], "id long")
    report = erase_customers(spark, sf0001, fresh_dir(spark, "test-erased"), nobody).collect()
    assert all(r.rows and not r.erased_rows for r in report)
    empty = fresh_dir(spark, "test-empty-feeds")
    for feed in OWNERS:
        spark.read.parquet(f"{sf0001}/{feed}.parquet").limit(0).write.parquet(f"{empty}/{feed}.parquet")
    report = erase_customers(spark, empty, fresh_dir(spark, "test-erased"), nobody).collect()
    assert [(r.rows, r.erased_rows) for r in report] == [(0, 0)] * len(OWNERS)
