"""Queries without an exact SQL statement: checked against brute force and their bounds."""

import math

from compare import duck
from shopstage import reports

CUR = """
WITH cur AS (
  SELECT *, split_part(source_table, '_', 1) AS brand, split_part(source_table, '_', 2) AS store
  FROM order_feed
  WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
    AND lower(source_table) NOT LIKE '%googleanalytics%'
  QUALIFY row_number() OVER (PARTITION BY source_table, id
                             ORDER BY _loader_batch_runtime DESC, _loader_batch_id DESC) = 1
), o AS (SELECT * FROM cur WHERE test = false)
"""


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return find


def test_identity_resolution_matches_union_find(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        _, links = duck(d, """
            SELECT id, nullif(lower(trim(email)), '') FROM customer_feed
            WHERE lower(source_table) LIKE '%storefront%customers' AND lower(source_table) NOT LIKE 'v1%'
              AND lower(source_table) NOT LIKE '%googleanalytics%'
            UNION ALL
            SELECT c.id, nullif(lower(trim(e)), '') FROM (
              SELECT unnest(customer) AS c, email FROM order_feed
              WHERE lower(source_table) LIKE '%storefront%orders' AND lower(source_table) NOT LIKE 'v1%'
                AND lower(source_table) NOT LIKE '%googleanalytics%'),
              LATERAL (SELECT unnest([c.email, email]) AS e)""")
        links = [(i, e) for i, e in links if i is not None]
        find = _union_find([(("id", i), ("email", e)) for i, e in links if e is not None])
        ids = {i for i, _ in links}
        comp_of = {i: find(("id", i)) for i in ids}
        members, emails = {}, {}
        for i, c in comp_of.items():
            members.setdefault(c, set()).add(i)
        for i, e in links:
            if e is not None:
                emails.setdefault(comp_of[i], set()).add(e)
        want = {i: (min(members[c]), len(members[c]), len(emails.get(c, ()))) for i, c in comp_of.items()}
        got = {r.customer_id: (r.identity_id, r.identity_size, r.emails)
               for r in reports.customer_identity_resolution(spark, d).collect()}
        assert got == want


def test_order_value_quantiles_within_rank_error(spark, sf001):
    _, values = duck(sf001, CUR + """
        SELECT brand, store, currency, list(CAST(total_price AS DOUBLE) ORDER BY CAST(total_price AS DOUBLE))
        FROM o WHERE total_price IS NOT NULL GROUP BY ALL""")
    exact = {(b, s, c): v for b, s, c, v in values}
    rows = reports.order_value_quantiles_approx(spark, sf001).collect()
    assert {(r.brand, r.store, r.currency) for r in rows} == set(exact)
    for r in rows:
        v = exact[(r.brand, r.store, r.currency)]
        n = len(v)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = v[max(1, math.floor((q - 0.01) * n)) - 1]
            hi = v[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got <= hi


def test_distinct_buyers_within_five_percent(spark, sf001):
    _, exact = duck(sf001, CUR + """
        SELECT brand, store, CAST(date_trunc('month', created_at) AS DATE), count(*),
               count(DISTINCT nullif(lower(trim(email)), '')) FROM o GROUP BY ALL""")
    want = {(b, s, m.isoformat()): (n, e) for b, s, m, n, e in exact}
    rows = reports.distinct_buyers_approx(spark, sf001).collect()
    assert len(rows) == len(want)
    for r in rows:
        n, e = want[(r.brand, r.store, r.month.isoformat())]
        assert r.orders == n
        assert abs(r.buyers - e) <= (5 if e < 100 else 0.05 * e)
