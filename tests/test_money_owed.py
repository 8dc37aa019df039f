"""Unpaid orders and gift card liability against plain Python over the same rows."""

from collections import defaultdict
import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from shopstage import reports
from shopstage.session import fresh_dir
from shopstage.streaming.unpaid_orders import stream_unpaid_orders


def _rows(folder, feed, names, without=()):
    found = pq.read_table(f"{folder}/{feed}.parquet").to_pylist()
    low = [(r, r["source_table"].lower()) for r in found]
    return [r for r, name in low if "storefront" in name and name.endswith(names) and not name.startswith("v1")
            and not any(w in name for w in ("googleanalytics", *without))]


def _current(rows):
    newest = {}
    for r in rows:
        key, load = (r["source_table"], r["id"]), (r["_loader_batch_runtime"], r["_loader_batch_id"])
        if key not in newest or load > newest[key][0]:
            newest[key] = load, r
    return [r for _, r in newest.values()]


def _unpaid(folder):
    paid = {}
    for r in _current(_rows(folder, "transaction_feed", "transactions", ("tender", "balance"))):
        if r["status"] == "success" and r["kind"] in ("sale", "capture"):
            paid[r["order_id"]] = min(r["created_at"], paid.get(r["order_id"], r["created_at"]))
    out = set()
    for r in _current(_rows(folder, "order_feed", "orders")):
        at = paid.get(r["id"])
        if r["test"] is False and r["cancelled_at"] is None and Decimal(r["total_price"] or 0) > 0 and (at is None or at - r["created_at"] > dt.timedelta(hours=24)):
            out.add((*r["source_table"].split("_")[:2], r["id"], r["created_at"], r["currency"], Decimal(r["total_price"]), at))
    return out


def test_unpaid_orders_in_any_order_of_arrival(spark, data_root, sf001):
    want = _unpaid(sf001)
    assert want and any(r[-1] for r in want)
    assert {tuple(r) for r in stream_unpaid_orders(spark, sf001).collect()} == want
    # Newest versions first, payments after their orders are stored, and a stop in between.
    target, orders, payments = (fresh_dir(spark, f"test-unpaid-{k}") for k in range(3))
    order_rows, payment_rows = (spark.read.parquet(f"{sf001}/{f}.parquet") for f in ("order_feed", "transaction_feed"))
    late = order_rows.approxQuantile("_loader_batch_runtime", [0.5], 0.0)[0]
    order_rows.where(order_rows._loader_batch_runtime > late).write.parquet(orders)
    payment_rows.limit(0).write.parquet(payments)
    first = stream_unpaid_orders(spark, sf001, target, order_dir=orders, payment_dir=payments)
    assert first.where("paid_at IS NOT NULL").isEmpty() and not first.isEmpty()
    payment_rows.repartition(2).write.mode("append").parquet(payments)
    order_rows.where(order_rows._loader_batch_runtime <= late).coalesce(1).write.mode("append").parquet(orders)
    again = stream_unpaid_orders(spark, sf001, target, order_dir=orders, payment_dir=payments, max_files_per_trigger=3)
    assert {tuple(r) for r in again.collect()} == want


def test_liability_equals_a_count_for_each_day(spark, data_root, sf001):
    for folder in (sf001, f"{data_root}/odd"):
        cards, first, last = defaultdict(list), {}, dt.date(2025, 7, 2)
        for r in _rows(folder, "gift_card_feed", "gift_cards"):
            cards[r["source_table"], r["id"]].append(r)
            group, day = (*r["source_table"].split("_")[:2], r["currency"]), r["updated_at"].date()
            first[group] = min(first.get(group, day), day)
        want = {(*g, d + dt.timedelta(n)): [Decimal(0), 0] for g, d in first.items() for n in range((last - d).days + 1)}
        for (table, _), versions in cards.items():
            versions.sort(key=lambda r: (r["updated_at"], r["_loader_batch_runtime"], r["_loader_batch_id"]))
            day = versions[0]["updated_at"].date()
            while day <= last:
                now = [r for r in versions if r["updated_at"].date() <= day][-1]
                balance = Decimal(now["balance"] or 0)
                if balance > 0 and (now["disabled_at"] is None or now["disabled_at"].date() > day) and (now["expires_on"] is None or now["expires_on"] >= day):
                    total = want[(*table.split("_")[:2], now["currency"], day)]
                    total[0], total[1] = total[0] + balance, total[1] + 1
                day += dt.timedelta(1)
        got = {(r.brand, r.store, r.currency, r.day): [r.liability, r.cards] for r in reports.gift_card_liability(spark, folder).collect()}
        assert got == want and any(cards for _, cards in want.values())
