"""Published and quarantined rows against the rows that a plain build gives."""

from collections import Counter

from shopstage import jobs
from shopstage.plans.publish import BROKEN, Rule, publish_checked, quarantine_table
from shopstage.plans.refresh import entity_table
from shopstage.session import fresh_dir
from shopstage.sinks import DAY

RULES = {"transactions": [Rule("order_id"), Rule("gateway"), Rule("user_id", holds_back=False), Rule("status", ("success", "failure"))],
         "locations": [Rule("zip"), Rule("country", ("US", "GB"))]}


def _breaks(row, rule):
    return row[rule.column] is None if rule.accepted is None else row[rule.column] not in (None, *rule.accepted)


def test_rows_that_break_a_rule_are_held_back(spark, data_root):
    odd, target = f"{data_root}/odd", fresh_dir(spark, "test-published")
    report = {(r.entity, r.check_name, r.column_name): r.failing_rows
              for r in jobs.publish_checked_entities(spark, odd, target, rules=RULES).collect()}
    for name, rules in RULES.items():
        rows = [r.asDict() for r in jobs.build_entity(spark, odd, name).drop("_last_updated").collect()]
        broken = [[f"{r.check}:{r.column}" for r in rules if r.holds_back and _breaks(row, r)] for row in rows]
        for rule in rules:
            assert report.pop((name, rule.check, rule.column)) == sum(_breaks(row, rule) for row in rows)
        assert report.pop((name, "any", "*")) == sum(map(bool, broken)) > 0
        published = entity_table(spark, target, name).read().drop(DAY, "_last_updated").collect()
        held = quarantine_table(spark, target, name).read().drop(DAY, "_last_updated").collect()
        assert Counter(repr(r.asDict()) for r in published) == Counter(repr(row) for row, b in zip(rows, broken) if not b)
        assert Counter(repr(r.asDict()) for r in held) == Counter(repr(row | {BROKEN: b}) for row, b in zip(rows, broken) if b)
    assert not report


def test_empty_entity(spark, sf0001):
    target = fresh_dir(spark, "test-published")
    none = jobs.build_entity(spark, sf0001, "locations").limit(0)
    assert publish_checked(none, "locations", RULES["locations"], target, jobs.DEFAULT_CONFIG)[-1] == ("locations", "any", "*", 0)
    assert entity_table(spark, target, "locations").read().isEmpty()
