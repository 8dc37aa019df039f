"""Publishing staged entities without the rows that break a declared check.

The checks are counted while the staged rows are written, so no table is built or read a
second time for them.  Rows that break a rule go to a quarantine table with the rules'
names, all others to the published table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopstage.config import StageConfig
from shopstage.plans.entities import ENTITIES
from shopstage.plans.refresh import entity_table
from shopstage.session import stored
from shopstage.sinks import EntityTable

BROKEN = "broken_rules"
REPORT_SCHEMA = "entity string, check_name string, column_name string, failing_rows bigint"


@dataclass(frozen=True)
class Rule:
    """A column must not be null or, with ``accepted``, must hold one of these values or null.
    A rule that doesn't hold rows back is only reported."""

    column: str
    accepted: tuple | None = None
    holds_back: bool = True

    @property
    def check(self) -> str:
        return "not_null" if self.accepted is None else "accepted_values"

    def broken(self) -> Column:
        value = F.col(self.column)
        return value.isNull() if self.accepted is None else F.coalesce(~value.isin(*self.accepted), F.lit(False))


def declared_rules(names: Iterable[str], only_reported: Sequence[tuple[str, str]] = ()) -> dict[str, list[Rule]]:
    """The declared not-null and accepted-value rules of entities; flags can't break theirs."""
    return {name: [Rule(c, holds_back=(name, c) not in only_reported) for c in ENTITIES[name].not_null]
            + [Rule(c, tuple(v)) for c, v in ENTITIES[name].accepted.items() if set(v) != {True, False}] for name in names}


def quarantine_table(spark, target_dir: str, name: str) -> EntityTable:
    """Where the rows of entity ``name`` that were held back lie, with ``broken_rules``."""
    return EntityTable(spark, f"{target_dir.rstrip('/')}/quarantine/{name}", None)


def publish_checked(built: DataFrame, name: str, rules: Sequence[Rule], target_dir: str, cfg: StageConfig) -> list[tuple]:
    """Write the rows of one staged entity to its published and quarantine tables in ``target_dir``.

    Returns ``(entity, check_name, column_name, failing_rows)`` of each rule and, as check
    'any' of column '*', the number of rows held back."""
    spark, seen = built.sparkSession, Observation()
    holding = [F.when(r.broken(), F.lit(f"{r.check}:{r.column}")) for r in rules if r.holds_back]
    marked = built.withColumn(BROKEN, F.array_compact(F.array(*holding)) if holding else F.array().cast("array<string>"))
    counts = [F.count_if(r.broken()).alias(f"rule{i}") for i, r in enumerate(rules)]
    staged = stored(marked.observe(seen, F.count("*").alias("rows"), F.count_if(F.size(BROKEN) > 0).alias("held"), *counts), "checked")
    published, held = entity_table(spark, target_dir, name), quarantine_table(spark, target_dir, name)
    published.write_full(staged.where(F.size(BROKEN) == 0).drop(BROKEN), run=cfg.run_id)
    held.write_full(staged.where(F.size(BROKEN) > 0), run=cfg.run_id)
    if published.stats()[0] + held.stats()[0] != seen.get["rows"]:
        raise RuntimeError(f"published and quarantined rows of {name} are not the {seen.get['rows']} staged ones")
    found = [(name, r.check, r.column, seen.get[f"rule{i}"]) for i, r in enumerate(rules)]
    return [*found, (name, "any", "*", seen.get["held"])]


def publish_all(builds: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]], target_dir: str, cfg: StageConfig) -> DataFrame:
    """``publish_checked`` for each of the staged frames by entity name; one report of all."""
    rows = [row for name, built in builds.items() for row in publish_checked(built, name, rules[name], target_dir, cfg)]
    return next(iter(builds.values())).sparkSession.createDataFrame(rows, REPORT_SCHEMA)
