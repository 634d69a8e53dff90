"""Repair conversations whose turns do not alternate, at the least cost.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn.  Each turn is kept, given another role or deleted,
and empty turns may be inserted; a Viterbi search finds the cheapest edits.

Conversations of any length are searched in parallel.  Sorted turns are cut into
sections, and each section computes, from its last turn back to its first, what
the rest of the conversation costs from every state.  It starts from a guess of
the costs behind it.  Where the next section found other costs, not just the
same ones plus a constant, a fix-up pass runs the section again, as far as the
two results still differ.  After the last pass the costs of all sections fit
together, and sections trace the edits from their first turn on.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rodostar.session import materialize

SECTION_TURNS = 5_000
SECTION_CHARS = 2_000_000

RETYPE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that may come next from each state, and where a kept turn leads by its role's initial.
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM} | {(state, "ua"[new == ASSISTANT]): new for state, new in enumerate(NEXT)}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# What is left to pay behind the last turn: missing turns are inserted.
AT_END = (0, 2 * INSERT, INSERT, 0)

BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"


@lru_cache(maxsize=100_000)
def costs_before(initial: str, fault: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost from each state on before a turn, given those after it."""
    costs = [DELETE + cost for cost in after]
    if fault in (TRUNCATED, SOUND):
        extra = UNFINISHED if fault == TRUNCATED else 0
        for state in range(4):
            costs[state] = min(costs[state], RETYPE + extra + after[NEXT[state]])
            if (state, initial) in KEPT:
                costs[state] = min(costs[state], extra + after[KEPT[state, initial]])
    for _ in range(2):  # a second insertion leads back to where a first one started
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def without_constant(costs) -> tuple[int, ...]:
    least = min(costs)
    return tuple(cost - least for cost in costs)


def scan_back(initials: str, faults: str, behind: tuple[int, ...], guess: tuple[int, ...] | None = None, found=None) -> tuple[int, ...]:
    """Costs before the first turn, less their least, given those behind the last.

    ``found`` is what an earlier scan returned from ``guess``; the scan ends where both run together.
    """
    for initial, fault in zip(reversed(initials), reversed(faults)):
        if behind == guess:
            return found
        behind = without_constant(costs_before(initial, fault, behind))
        guess = guess and without_constant(costs_before(initial, fault, guess))
    return behind


def all_costs(initials: str, faults: str, behind: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Costs before every turn and behind the last, on one scale."""
    costs = [behind]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        least = min(costs[-1])
        before = costs_before(initial, fault, without_constant(costs[-1]))
        costs.append(tuple(cost + least for cost in before))
    return costs[::-1]


def trace(initials: str, faults: str, costs: list[tuple[int, ...]], state: int, last: bool) -> tuple[str, int]:
    """Edits of a section from a state on, the least in ASCII order of the cheapest, and the state behind it."""
    edits, k = [], 0
    while k < len(initials):
        here, after = costs[k], costs[k + 1]
        extra = UNFINISHED if faults[k] == TRUNCATED else 0
        if here[state] == DELETE + after[state]:
            edits.append("D")
        elif here[state] == INSERT + here[NEXT[state]]:
            edits.append("I")
            state = NEXT[state]
            continue
        elif (kept := KEPT.get((state, initials[k]))) is not None and here[state] == extra + after[kept]:
            edits.append("K")
            state = kept
        else:
            edits.append("R")
            state = NEXT[state]
        k += 1
    while last and state in (SYSTEM, USER):
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def apply_edits(edits: str, roles: list[str], texts: list[str], state: int) -> list[dict]:
    """The repaired turns of a section."""
    turns, rows = [], iter(zip(roles, texts))
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(rows)
        if edit == "D":
            continue
        state = KEPT[state, role[:1]] if edit == "K" else NEXT[state]
        turns.append({"role": role if edit == "K" else ROLES[state], "text": text})
    return turns


def _faults(turns: DataFrame) -> DataFrame:
    """Different turns of each conversation with their number of ``copies`` and first fault (of the first copy)."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("said", F.sha2("text", 256))
    order = F.struct(F.col("turn").isNotNull(), "turn")
    # Only turns that were said more than once need a look at the first time.
    again = rows.groupBy("conv_id", "role", "said").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    rows = rows.join(again.drop("times"), ["conv_id", "role", "said"], "left")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK)
        .when(F.col("first").isNotNull() & (F.col("first") != order), DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED)
        .otherwise(SOUND)
    )
    return rows.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


SECTION = (
    "conv_id long, section long, initials string, faults string, first_turn long, last_turn long, numbers long, "
    "roles array<string>, texts array<string>"
)


def _sections(turns: DataFrame, section_turns: int) -> DataFrame:
    """Sorted turns in sections, a row each; a long conversation has many, in any number of tasks."""
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text"]

    def sections(batches):
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("conv_id", "turn", "role", "text", "copies", "fault"))):
                if held and (row[0] != held[-1][0] or len(held) >= section_turns or size >= SECTION_CHARS):
                    yield _section(number, held)
                    number, held, size = number + 1, [], 0
                conv_id, turn, role, text, copies, fault = row
                held.append((conv_id, turn, role, text, fault))
                held += [(conv_id, turn, role, text, fault if fault == BLANK else DUPLICATE)] * (copies - 1)
                size += len(text)
        if held:
            yield _section(number, held)

    return _faults(turns).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(sections, SECTION)


def _section(number: int, rows: list[tuple]) -> pa.RecordBatch:
    conv_ids, turns, roles, texts, faults = zip(*rows)
    known = [turn for turn in turns if turn is not None]
    # The initial of an empty role is a space, so that there is one for every turn.
    values = {
        "conv_id": (conv_ids[0], pa.int64()),
        "section": (number, pa.int64()),
        "initials": ("".join(role[:1] or " " for role in roles), pa.string()),
        "faults": ("".join(faults), pa.string()),
        "first_turn": (known[0] if known else None, pa.int64()),
        "last_turn": (known[-1] if known else None, pa.int64()),
        "numbers": (len(set(known)), pa.int64()),
        "roles": (roles, pa.list_(pa.string())),
        "texts": (texts, pa.list_(pa.string())),
    }
    return pa.record_batch([pa.array([value], kind) for value, kind in values.values()], names=list(values))


def _converge(sections: DataFrame) -> DataFrame:
    """``sections`` with ``behind``: what the rest of the conversation costs from each state, up to a constant."""
    in_order = Window.partitionBy("conv_id").orderBy("section")
    # Turns that must go change all costs alike, so a section of only those passes on what it gets.
    costs = F.when(F.col("faults").rlike("[-t]"), F.col("costs"))
    found = F.first(costs, ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    behind = F.coalesce(found, F.array(*(F.lit(c).cast("long") for c in AT_END)))

    def scan(batches):
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("initials", "faults", "behind", "guess", "costs"))
            costs = [
                scan_back(i, f, tuple(b), g and tuple(g), c and tuple(c)) for i, f, b, g, c in zip(*columns)
            ]
            kept = [batch[name] for name in ("conv_id", "section", "initials", "faults", "behind")]
            yield pa.record_batch([*kept, pa.array(costs, pa.list_(pa.int64()))], names=["conv_id", "section", "initials", "faults", "guess", "costs"])

    schema = "conv_id long, section long, initials string, faults string, guess array<long>, costs array<long>"
    nothing = F.lit(None).cast("array<long>")
    first = sections.withColumns({"behind": F.array(*(F.lit(c).cast("long") for c in AT_END)), "guess": nothing, "costs": nothing})
    scanned = materialize(first.mapInArrow(scan, schema), "section_costs")
    while True:
        linked = scanned.withColumn("behind", behind)
        if linked.where("behind <> guess").isEmpty():
            return scanned.withColumnRenamed("guess", "behind").drop("costs")
        scanned = materialize(linked.mapInArrow(scan, schema), "section_costs")


def _stitch(sections: DataFrame) -> DataFrame:
    """The state in which each section begins, and what it shares with the section before it."""
    in_order = Window.partitionBy("conv_id").orderBy("section")

    def ends(batches):
        for batch in batches:
            states = []
            columns = (batch[name].to_pylist() for name in ("initials", "faults", "behind", "last"))
            for initials, faults, behind, last in zip(*columns):
                costs = all_costs(initials, faults, tuple(behind))
                states.append([trace(initials, faults, costs, state, last)[1] for state in range(4)])
            yield batch.append_column("ends", pa.array(states, pa.list_(pa.int64())))

    def begin(batches):
        state = START
        for batch in batches:
            states = []
            for last, after in zip(batch["last"].to_pylist(), batch["ends"].to_pylist()):
                states.append(state)
                state = START if last else after[state]
            names = ["conv_id", "section", "behind", "last"]
            yield pa.record_batch([*(batch[name] for name in names), pa.array(states, pa.int64())], names=[*names, "state"])

    marked = sections.withColumn("last", F.lead("section").over(in_order).isNull())
    traced = marked.mapInArrow(ends, ", ".join(f"{n} {t}" for n, t in marked.dtypes) + ", ends array<long>")
    traced = traced.select("conv_id", "section", "behind", "last", "ends").repartition("conv_id").sortWithinPartitions("conv_id", "section")
    return traced.mapInArrow(begin, "conv_id long, section long, behind array<long>, last boolean, state long")


REPAIRED = (
    "conv_id long, section long, initials string, faults string, first_turn long, last_turn long, numbers long, "
    "turns array<struct<role: string, text: string>>, edits string, cost long"
)


def repair_conversations(turns: DataFrame, section_turns: int = SECTION_TURNS) -> DataFrame:
    """Repaired conversations in sections of up to ``section_turns`` turns; most have one.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  A row per section
    holds its repaired ``turns`` and the ``edits``, a letter each in order: Keep,
    Retype the role, Delete and Insert.  Of the cheapest edits, the least in ASCII
    order are taken; ``cost`` is their price.  ``initials`` and ``faults`` describe
    the turns as they were: blank (b), duplicate of an earlier one (d), truncated
    before its end mark (t) or sound (-).  The first two kinds must be deleted.

    Null roles and texts count as one space.  Turns come in order of ``turn``, null
    first, then by role and text; repeated rows are duplicates.  Rows without a
    ``conv_id`` are one conversation.  Other columns are ignored, and an empty
    table gives an empty result.
    """
    sections = materialize(_sections(turns, section_turns), "sections")
    states = _stitch(_converge(sections.select("conv_id", "section", "initials", "faults")))

    def repair(batches):
        for batch in batches:
            names = ("initials", "faults", "behind", "last", "state", "roles", "texts")
            repaired, edits, costs = [], [], []
            for initials, faults, behind, last, state, roles, texts in zip(*(batch[name].to_pylist() for name in names)):
                done, _ = trace(initials, faults, all_costs(initials, faults, tuple(behind)), state, last)
                edits.append(done)
                repaired.append(apply_edits(done, roles, texts, state))
                per_turn = zip(done.replace("I", ""), faults)
                unfinished = sum(edit != "D" and fault == TRUNCATED for edit, fault in per_turn)
                costs.append(RETYPE * done.count("R") + DELETE * done.count("D") + INSERT * done.count("I") + UNFINISHED * unfinished)
            kept = ["conv_id", "section", "initials", "faults", "first_turn", "last_turn", "numbers"]
            turn = pa.struct([("role", pa.string()), ("text", pa.string())])
            columns = [pa.array(repaired, pa.list_(turn)), pa.array(edits, pa.string()), pa.array(costs, pa.int64())]
            yield pa.record_batch([*(batch[name] for name in kept), *columns], names=[*kept, "turns", "edits", "cost"])

    joined = sections.withColumnRenamed("conv_id", "own").join(
        states.withColumnRenamed("section", "number"), F.col("own").eqNullSafe(F.col("conv_id")) & (F.col("section") == F.col("number"))
    )
    return joined.drop("own", "number").mapInArrow(repair, REPAIRED)


REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: faults, cost, all edits and a digest of the repaired text.

    ``gaps`` counts the numbers missing between the first and the last turn, and
    ``illegal`` the neighbours that no sound conversation has.  The digest covers
    ``role:text`` of all turns, joined by line breaks.  Sections stream through
    a task one at a time, so a long conversation is never held as a whole.
    """

    def report(own: dict) -> pa.RecordBatch:
        gaps = own["last_turn"] - own["first_turn"] + 1 - own["numbers"] if own["numbers"] else 0
        counts = [own["faults"].get(fault, 0) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        row = [own["conv_id"], gaps, *counts, own["illegal"], own["cost"], "".join(own["edits"]), own["digest"].hexdigest()]
        fields = [field.split() for field in REPORT.split(", ")]
        return pa.record_batch([pa.array([v], pa.int64() if kind == "long" else pa.string()) for v, (_, kind) in zip(row, fields)], names=[n for n, _ in fields])

    def fold(batches):
        own = None
        for batch in batches:
            for row in batch.to_pylist():
                if own is None or own["conv_id"] != row["conv_id"]:
                    if own:
                        yield report(own)
                    own = {"conv_id": row["conv_id"], "faults": {}, "illegal": 0, "cost": 0, "edits": [], "digest": hashlib.sha256()}
                    own |= {"first_turn": None, "last_turn": None, "numbers": 0, "initial": "", "empty": True}
                initials = own["initial"] + row["initials"]
                own["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                own["initial"] = initials[-1]
                for fault in (BLANK, DUPLICATE, TRUNCATED):
                    own["faults"][fault] = own["faults"].get(fault, 0) + row["faults"].count(fault)
                if row["numbers"]:
                    own["numbers"] += row["numbers"] - (own["last_turn"] == row["first_turn"])
                    own["first_turn"] = row["first_turn"] if own["first_turn"] is None else own["first_turn"]
                    own["last_turn"] = row["last_turn"]
                own["cost"] += row["cost"]
                own["edits"].append(row["edits"])
                for turn in row["turns"]:
                    own["digest"].update(f"{'' if own['empty'] else chr(10)}{turn['role']}:{turn['text']}".encode())
                    own["empty"] = False
        if own:
            yield report(own)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "section").mapInArrow(fold, REPORT)
