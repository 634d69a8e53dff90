"""Repairs against a search over all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from rodostar.llm import conversation_repair as repair

# Made-up turns for the test, damaged on purpose.
ROLES = ["system", "user", "assistant", "user", "assistant", None, "tool", ""]
TEXTS = ["Yes.", "No!", "And then", "", " \n", None, "Why? ", "Go on.", "One more?", "it ends"]


def first_faults(rows):
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("b" if not end else "d" if (role, text) in seen else "t" if end[-1] not in ".!?" else "-")
        seen.add((role, text))
    return faults


def cheapest(rows, faults):
    """Cost, edits and turns of the cheapest repair, by trying edits in order of cost and then of their letters."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, k, shape, turns = heapq.heappop(queue)
        if (k, shape[-1:]) in done:
            continue
        done.add((k, shape[-1:]))
        if k == len(rows) and shape[-1:] in ("", "a"):
            return cost, edits, turns
        new, full = ("a", "assistant") if shape[-1:] == "u" else ("u", "user")
        heapq.heappush(queue, (cost + 5, edits + "I", k, shape + new, (*turns, (full, ""))))
        if k == len(rows):
            continue
        role, text = rows[k]
        heapq.heappush(queue, (cost + 2, edits + "D", k + 1, shape, turns))
        if faults[k] in "t-":
            extra = 5 * (faults[k] == "t")
            heapq.heappush(queue, (cost + 1 + extra, edits + "R", k + 1, shape + new, (*turns, (full, text))))
            if role[:1] == new or role[:1] == "s" and not shape:
                heapq.heappush(queue, (cost + extra, edits + "K", k + 1, shape + role[0], (*turns, (role, text))))


def expected(turns):
    rows = sorted((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns)
    numbers = {t for known, t, *_ in rows if known}
    said = [row[2:] for row in rows]
    faults = first_faults(said)
    cost, edits, repaired = cheapest(said, faults)
    initials = [role[:1] for role, _ in said]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in "bdt"),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest(),
    )


def test_cheapest_repairs_in_any_sections(spark):
    rng = random.Random(5)
    talks = {i: [(rng.choice([None, *range(12)]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 9))] for i in range(150)}
    talks[200] = [(k, "user", "same.") for k in range(60)]  # nearly all turns must go
    talks[201] = [(k, rng.choice(ROLES), f"{k}{rng.choice('.. ')}") for k in range(80)]
    rows = [(conv_id, *turn, 1) for conv_id, turns in talks.items() for turn in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int").repartition(3)
    for size in (3, repair.SECTION_TURNS):
        report = repair.summarise_repairs(repair.repair_conversations(turns, size))
        found = {row.conv_id: tuple(row)[1:] for row in report.collect()}
        assert found.keys() == talks.keys()
        for conv_id, own in talks.items():
            assert found[conv_id] == expected(own), (size, conv_id, own)


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.summarise_repairs(repair.repair_conversations(turns)).count() == 0
