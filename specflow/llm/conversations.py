"""Repair the structure of chat conversations: at most one system turn, then user and assistant in turn.

Turns that are blank, repeat an earlier one or break off are faults.  A repair
keeps a turn, gives it the role user or assistant, deletes it, or inserts an
empty turn.  The cheapest repair aligns the turns to the grammar
``(s?(ua)+)?`` of role initials.  The alignment is Wagner and Fischer's: one
matrix of turns against the alternating target string holds the distances to all
its feasible lengths, since each is a prefix of the longest.  Only the band that
a repair no dearer than a quickly found one can reach is filled (Ukkonen).  Of
equally cheap repairs the one with the least audit string is taken.

Long conversations are aligned in blocks, joined by the cost of what follows
from each state of the grammar, so the work grows in proportion to the turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from specflow.operators.positions import with_positions
from specflow.session import cut_lineage

KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5  # the last is added to a truncated turn that stays
FILLED = r"[^\x20\x09-\x0D]"
FAULTS = ("", "truncated", "blank", "duplicate")
ROLES = "sua"
NO_WAY = 1 << 40
BLOCK = 256  # turns aligned at once
CODED_TURNS = 1000  # turns whose codes are put together first

# States of the grammar: nothing yet, after the system turn, after a user turn, after a whole pair.
START, SYSTEM, ASKED, ANSWERED = range(4)
AT_END = (0, 2 * INSERT, INSERT, 0)  # cost of the turns still missing in each state
AFTER = {"s": SYSTEM, "u": ASKED, "a": ANSWERED}  # state after a turn with the given initial
NAMES = {"u": "user", "a": "assistant"}

# A turn is coded as one letter: four for each fault, by role initial (the last for any other role).
CODES = [(FAULTS[i // 4], "sua?"[i % 4]) for i in range(16)]
LETTERS = "abcdefghijklmnop"


def _place_costs() -> dict[str, dict[str, int]]:
    """Cost of putting each coded turn where the target has a given initial."""
    costs = {}
    for letter, (fault, role) in zip(LETTERS, CODES):
        own = {goal: KEEP if goal == role else REROLE if goal != "s" else NO_WAY for goal in ROLES}
        more = NO_WAY if fault in ("blank", "duplicate") else BROKEN_OFF if fault else 0
        costs[letter] = {goal: min(cost + more, NO_WAY) for goal, cost in own.items()}
    return costs


PLACE = _place_costs()


def _incumbent(turns: str, state: int, after: tuple[int, ...]) -> int:
    """Cost of a repair found in one pass: faulty turns go, the others take the role that is due."""
    cost, begun = 0, state
    for turn in turns:
        due = "s" if state == START and PLACE[turn]["s"] == 0 else "a" if state == ASKED else "u"
        if PLACE[turn][due] > REROLE:
            cost += DELETE
        else:
            cost, state = cost + PLACE[turn][due], AFTER[due]
    return min(cost + after[state], DELETE * len(turns) + after[begun])


def _align(turns: str, state: int, after: tuple[int, ...], opening: str) -> tuple[int, str, int]:
    """Least cost, audit and last state of turns aligned to a target that starts with ``opening`` in ``state``.

    ``after`` has the cost of all that follows in each state.
    """
    spare = _incumbent(turns, state, after) - min(after)
    down, up = spare // DELETE, spare // INSERT
    width = down + up + 1
    target = (opening + ("ua" if opening[-1:] != "u" else "au") * (len(turns) + up + 1))[: len(turns) + up + 1]
    states = [state, *(AFTER[initial] for initial in target)]
    # Cell d of row i holds the cost from turn i on, with i - down + d target turns behind it.
    first = len(turns) - down
    row = [after[states[first + d]] if first + d >= 0 else NO_WAY for d in range(width)] + [NO_WAY]
    rows = [row]
    for i in range(len(turns) - 1, -1, -1):
        below, row, costs = row, [NO_WAY] * (width + 1), PLACE[turns[i]]
        for d in range(width - 1, max(down - i, 0) - 1, -1):
            goal = target[i - down + d]
            best = min(below[d] + costs[goal], row[d + 1] + INSERT if goal != "s" else NO_WAY)
            row[d] = min(best, below[d - 1] + DELETE) if d else best
        rows.append(row)
    rows.reverse()
    audit, i, d = [], 0, down
    while i < len(turns):
        cost, at = rows[i][d], i - down + d
        goal = target[at]
        if d and rows[i + 1][d - 1] + DELETE == cost:
            audit.append("D")
            i, d = i + 1, d - 1
        elif goal != "s" and rows[i][d + 1] + INSERT == cost:
            audit.append("I")
            d += 1
        else:
            audit.append("K" if CODES[LETTERS.index(turns[i])][1] == goal else "R")
            i += 1
    return rows[0][down], "".join(audit), states[i - down + d]


def _align_block(turns: str, state: int, after: tuple[int, ...]) -> tuple[int, str, int]:
    """The cheapest alignment from a state of the grammar, the least audit among equals."""
    openings = ("u", "s") if state == START else ("a",) if state == ASKED else ("u",)
    return min(_align(turns, state, after, opening) for opening in openings)


@lru_cache(maxsize=20_000)
def align(turns: str) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of a conversation of coded turns."""
    blocks = [turns[i : i + BLOCK] for i in range(0, len(turns), BLOCK)]
    after = [AT_END]
    for block in reversed(blocks[1:]):
        after.append(tuple(_align_block(block, state, after[-1])[0] for state in range(4)))
    audits, state, cost = [], START, 0
    for i, (block, costs) in enumerate(zip(blocks, reversed(after))):
        total, audit, state = _align_block(block, state, costs)
        cost = cost if i else total
        audits.append(audit)
    return cost, "".join(audits) + "I" * (AT_END[state] // INSERT)


def ordered_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """``conv, turn, role, text, place, fault``: all turns, numbered through in the order of conversations and turns.

    Null roles and texts count as one space.  Turns without a number come
    first; turns with equal numbers stand in order of role and text.  ``fault``
    is the first that applies of blank, duplicate (an earlier turn has the same
    role and text) and truncated (no full stop, exclamation or question mark at the end), or empty.
    """
    rows = turns.select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit(" ")).alias("text"),
    )
    rows = rows.withColumn("print", F.md5("text"))
    placed = with_positions(rows, "conv", "turn", "role", F.left("text", F.lit(64)), "print", name="place")
    firsts = placed.groupBy("conv", "role", "print").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    placed = placed.drop("print").join(firsts, "place", "left")
    fault = (
        F.when(~F.col("text").rlike(FILLED), "blank").when(F.col("is_first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("")
    )
    return placed.select("conv", "turn", "role", "text", "place", fault.alias("fault"))


def repairs(ordered: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``ordered_turns``.

    ``conv, first_place, blank, duplicate, truncated, illegal, cost, audit``.
    ``illegal`` counts neighbouring turns whose roles can't follow each other.
    A conversation is held as one letter for each turn, like its audit.
    """
    role = F.position(F.left("role", F.lit(1)), F.lit(ROLES))
    role = F.when((F.col("role") == "") | (role == 0), 4).otherwise(role)
    fault = F.array_position(F.array(*map(F.lit, FAULTS)), F.col("fault")) - 1
    letter = F.substring(F.lit(LETTERS), (4 * fault + role).cast("int"), F.lit(1))
    in_order = lambda name, at: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(at, name))), lambda x: x[name]), "")
    coded = ordered.select("conv", "place", letter.alias("code"), F.floor(F.col("place") / CODED_TURNS).alias("part"))
    parts = coded.groupBy("conv", "part").agg(in_order("code", "place").alias("code"), F.min("place").alias("first_place"))
    whole = parts.groupBy("conv").agg(in_order("code", "part").alias("code"), F.min("first_place").alias("first_place"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], [], []]
            for code in batch.column("code").to_pylist():
                faults, roles = zip(*(CODES[LETTERS.index(letter)] for letter in code))
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
                for column, value in zip(columns, (*map(faults.count, ("blank", "duplicate", "truncated")), illegal, *align(code))):
                    column.append(value)
            counts = [pa.array(column, pa.int64()) for column in columns[:5]]
            yield pa.RecordBatch.from_arrays([batch.column("conv"), batch.column("first_place"), *counts, pa.array(columns[5], pa.string())], names)

    names = ["conv", "first_place", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kind = ordered.schema["conv"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv {kind}, first_place long, {', '.join(f'{name} long' for name in names[2:7])}, audit string")


def repaired_turns(ordered: DataFrame, found: DataFrame) -> DataFrame:
    """``first_place, step, role, text``: the turns of the repaired conversations, in order of ``step``.

    ``first_place`` tells conversations apart, as in ``repairs``.  Kept turns
    have their own role, inserted ones an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, audit in zip(batch.column("first_place").to_pylist(), batch.column("audit").to_pylist()):
                due = "au" if (len(audit) - audit.count("D")) % 2 else "ua"  # an odd number of turns opens with the system
                steps, places, roles, place = [], [], [], first
                for edit in audit:
                    if edit != "D":
                        roles.append(None if edit == "K" else NAMES[due[len(steps) % 2]])
                        places.append(None if edit == "I" else place)
                        steps.append(len(steps))
                    place += edit != "I"
                columns = [pa.array([first] * len(steps), pa.int64()), pa.array(steps, pa.int64()), pa.array(places, pa.int64()), pa.array(roles, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["first_place", "step", "place", "new_role"])

    edits = found.select("first_place", "audit").mapInArrow(run, "first_place long, step long, place long, new_role string")
    return edits.join(ordered.select("place", "role", "text"), "place", "left").select(
        "first_place", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``first_place, repaired_sha256``: digest of each repaired conversation's ``role:text`` lines, joined by line breaks.

    A digest takes the turns one after another, so each conversation streams through one task, batch by batch.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, digest = None, hashlib.sha256()
        for batch in batches:
            done: list[tuple[int, str]] = []
            for first, line in zip(batch.column("first_place").to_pylist(), batch.column("line").to_pylist()):
                if first != own:
                    if own is not None:
                        done.append((own, digest.hexdigest()))
                    own, digest = first, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.encode())
            if done:
                yield _digest_rows(done)
        if own is not None:
            yield _digest_rows([(own, digest.hexdigest())])

    lines = repaired.select("first_place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("first_place").sortWithinPartitions("first_place", "step").mapInArrow(run, "first_place long, repaired_sha256 string")


def _digest_rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
    places, digests = zip(*done)
    return pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(digests, pa.string())], ["first_place", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Faults, missing turns and cheapest repair of every conversation named in ``conversations``.

    One row per distinct ``conversation`` value, null included: ``gaps`` (turn
    numbers missing between the least and the greatest), ``blank``,
    ``duplicate``, ``truncated``, ``illegal``, ``cost``, ``audit`` and
    ``repaired_sha256``.  A conversation without turns has zeros, an empty audit
    and the digest of an empty text.  Other columns are ignored.
    """
    ordered = cut_lineage(ordered_turns(turns, conversation, turn, role, text))
    found = cut_lineage(repairs(ordered))
    numbers = ordered.where("turn is not null").select("conv", "turn").distinct().groupBy("conv")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps"))
    digests = conversation_digests(repaired_turns(ordered, found))
    report = found.join(digests, "first_place", "left")
    every = conversations.select(F.col(conversation).alias("conv_of")).distinct()
    for part in (report, gaps):
        part = part.withColumnRenamed("conv", "conv_of_part")
        every = every.join(part, F.col("conv_of").eqNullSafe(F.col("conv_of_part")), "left").drop("conv_of_part")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return every.select(
        F.col("conv_of").alias(conversation), *map(count, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
