"""Repairs against a search over all edits; the conversations are made up."""

import hashlib
import random

from shopstage.llm.turn_repair import cheapest_edits, numbered_turns, repair_plans, repair_report, repaired_turns


def _search(initials, gone, cut_off):
    """The least (cost, audit) over all edits: best continuation of each turn and grammar state."""
    n, best = len(initials), {}
    for i in range(n, -1, -1):
        for _ in range(3):  # inserts stay at the same turn
            for state, due, then in (("start", "u", "a due"), ("system", "u", "a due"), ("a due", "a", "done"), ("done", "u", "a due")):
                ways = [(0, "")] if i == n and state in ("start", "done") else []
                if (i, then) in best:
                    ways.append((3 + best[i, then][0], "I" + best[i, then][1]))
                if i < n:
                    ways.append((4 + best[i + 1, state][0], "D" + best[i + 1, state][1]))
                    if not gone[i]:
                        end = 3 * cut_off[i]
                        cost, audit = best[i + 1, then]
                        ways.append((end + cost, "K" + audit) if initials[i] == due else (end + 3 + cost, "R" + audit))
                        if initials[i] == "s" and state == "start":
                            ways.append((end + best[i + 1, "system"][0], "K" + best[i + 1, "system"][1]))
                if ways:
                    best[i, state] = min(ways)
    return best[0, "start"]


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(3)
    for _ in range(1500):
        n = rng.randint(0, 12)
        initials = "".join(rng.choices("ssuuuaaa x", k=n))
        gone = [rng.random() < 0.2 for _ in range(n)]
        cut_off = [not g and rng.random() < 0.2 for g in gone]
        assert cheapest_edits(initials, gone, cut_off) == _search(initials, gone, cut_off), (initials, gone, cut_off)


def test_a_long_conversation():
    cost, audit = cheapest_edits("ua" * 600 + "a" + "ua" * 600, [False] * 2401, [False] * 2401)
    assert (cost, len(audit)) == (3, 2402)


def test_report(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 7, "assistant", "Because \n"), (2, None, None, "?"),
        (3, None, "user", None), (3, None, "user", " \n"),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in repair_report(frame, spark.createDataFrame([(1,), (2,), (3,), (4,)], "conv_id long")).collect()}

    def facts(r):
        return r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert facts(found[1]) == (0, 0, 0, 0, 0, 0, "KKK")
    assert found[1].repaired_sha256 == digest("system:Be kind.\nuser:Hi.\nassistant:Hello!")
    assert facts(found[2]) == (1, 0, 1, 1, 2, 11, "DKDK")
    assert found[2].repaired_sha256 == digest("user:Why?\nassistant:Because \n")
    assert facts(found[3]) == (0, 2, 0, 0, 1, 8, "DD")
    assert facts(found[4]) == (0, 0, 0, 0, 0, 0, "")
    assert found[3].repaired_sha256 == found[4].repaired_sha256 == digest("")
    assert repair_report(frame.limit(0)).count() == 0


def test_repaired_turns_alternate(spark):
    rng = random.Random(9)
    rows = [(f"c{i % 40}", i, rng.choice(["system", "user", "assistant", "tool"]), rng.choice(["Yes.", "No!", "Well", ""])) for i in range(400)]
    numbered = numbered_turns(spark.createDataFrame(rows, "conv_id string, turn long, role string, text string"))
    roles = {}
    for r in repaired_turns(numbered, repair_plans(numbered)).orderBy("place").collect():
        roles[r.conv_id] = roles.get(r.conv_id, "") + r.role[0]
    assert roles and all(r.removeprefix("s") == "ua" * (len(r) // 2) for r in roles.values())
