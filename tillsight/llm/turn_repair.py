"""Repair of conversations whose turns are missing, repeated, cut off or mislabelled.

The rows of a conversation are edited at the least cost so that, after an
optional system turn, user and assistant take turns and the assistant has the
last word. Rows are dealt out by conversation and sorted by turn, and a dynamic
program runs over them as they stream by. It holds one path for each of four
states and carries them across Arrow batches, so a conversation of any length
needs little memory. What it must remember to name the edits in the end, four
compact entries a row, leaves the task as table rows after every ``BLOCK`` rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.tables import BATCH_BYTES, sent_if_small, stored

#: What is left so far: nothing, a system turn, or a sequence that ends with user or assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: Which state follows when a turn with this initial is added.
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Cost of each edit: keep, give another role, delete, insert an empty turn; and of keeping a cut-off text.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Rows after which the edits found so far leave the task.
BLOCK = 500_000
BLANK, FINAL = " \t\n\v\f\r", ".!?"


def _edits(initial: str, unusable: bool, cut_off: bool) -> list[list[tuple[int, int, str, bool]]]:
    """For each state after a row: (state before, cost, edits, whether the row keeps its role)."""
    found: list[list] = [[(state, DELETE, "D", False)] for state in range(4)]
    if unusable:
        return found
    extra = CUT_OFF if cut_off else 0
    for before in range(4):
        # A turn may be inserted before the row: user or assistant, whichever fits.
        inserted = next((after for (state, i), after in NEXT.items() if state == before and i in "ua"))
        for state, cost, edits in ((before, extra, ""), (inserted, extra + INSERT, "I")):
            if (state, initial) in NEXT:
                found[NEXT[state, initial]].append((before, cost + KEEP, f"{edits}K", True))
            found[next(NEXT[state, i] for i in "ua" if (state, i) in NEXT)].append((before, cost + REROLE, f"{edits}R", False))
    return found


EDITS = {kind: _edits(*kind) for kind in product(("s", "u", "a", ""), (False, True), (False, True))}
#: Steps as (state before, edits); a row is remembered as one byte for each state, its step's number.
STEPS = [(state, edits) for state in range(4) for edits in ("D", "K", "R", "IK", "IR")]
NUMBERS = {step: number for number, step in enumerate(STEPS)}
NO_STEP = 255
#: What may follow the last row: (state before, cost, edits), to end with nothing or with an assistant.
ENDINGS = ((EMPTY, 0, ""), (SYSTEM, 2 * INSERT, "II"), (USER, INSERT, "I"), (ASSISTANT, 0, ""))


class Conversation:
    """Counts and cheapest edits of one conversation, row by row."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "turns"), 0)
        self.first_turn = self.last_turn = self.before = None
        # Per state: cost, place of its edits in ASCII order, and digest of the text that is left.
        self.paths: list[tuple | None] = [(0, 0, hashlib.sha256()), None, None, None]
        self.steps = bytearray()
        self.block = 0

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        words = text.strip(BLANK)
        this = (turn, role, text)
        repeated = repeated or this == self.before
        fault = "blank" if not words else "duplicate" if repeated else "truncated" if words[-1] not in FINAL else None
        if fault:
            self.counts[fault] += 1
        if self.before is not None and self.before[1][:1] + role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        if turn is not None:
            self.counts["turns"] += self.last_turn != turn
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
        self.before = this

        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        found: list[tuple | None] = []
        for options in EDITS[initial, fault in ("blank", "duplicate"), fault == "truncated"]:
            possible = [
                (self.paths[before][0] + cost, self.paths[before][1], edits, before, keeps)
                for before, cost, edits, keeps in options
                if self.paths[before] is not None
            ]
            found.append(min(possible) if possible else None)
        # Edits up to a row are never the beginning of others up to it, so the order of the earlier ones decides.
        order = {edits: place for place, edits in enumerate(sorted(f[1:3] for f in found if f))}
        self.steps += bytes(NUMBERS[f[3], f[2]] if f else NO_STEP for f in found)
        self.paths = [
            f and (f[0], order[f[1:3]], self._digest(f[3], f[2], state, role if f[4] else None, text))
            for state, f in enumerate(found)
        ]

    def _digest(self, before: int, edits: str, after: int, role: str | None, text: str):
        """The digest of what is left, with the lines that the edits add."""
        digest = self.paths[before][2]
        for edit in edits:
            if edit == "D":
                continue
            digest = digest.copy()
            last = edit == edits[-1] and edit != "I"
            state = after if last else next(NEXT[before, i] for i in "ua" if (before, i) in NEXT)
            line = f"{role if last and role is not None else ROLES[state]}:{text if last else ''}"
            digest.update(line.encode() if before == EMPTY else b"\n" + line.encode())
            before = state
        return digest

    def _traced(self, state: int) -> dict:
        """The state before this block and the edits in it, for a path that ends in ``state``."""
        edits = []
        for row in range(len(self.steps) - 4, -1, -4):
            state, edit = STEPS[self.steps[row + state]]
            edits.append(edit)
        return {"before": state, "edits": "".join(reversed(edits))}

    def take_block(self) -> dict:
        """The edits since the last block, for each state that they may lead to."""
        ways = [self._traced(s) if self.paths[s] else {"before": -1, "edits": ""} for s in range(4)]
        self.steps, self.block = bytearray(), self.block + 1
        return {"block": self.block - 1, "ways": ways, **dict.fromkeys((*RESULTS, "repaired_sha256"))}

    def finish(self) -> dict:
        """The last block, with one way, and all results."""
        cost, _, edits, state = min((p[0] + c, p[1], e, s) for s, c, e in ENDINGS if (p := self.paths[s]))
        way, digest = self._traced(state), self.paths[state][2]
        for _ in edits:
            after = next(NEXT[state, i] for i in "ua" if (state, i) in NEXT)
            digest.update(f"{'' if state == EMPTY else chr(10)}{ROLES[after]}:".encode())
            state = after
        way["edits"] += edits
        span = self.last_turn - self.first_turn + 1 if self.first_turn is not None else 0
        results = {"gaps": span - self.counts.pop("turns"), **self.counts, "cost": cost, "repaired_sha256": digest.hexdigest()}
        return {"block": self.block, "ways": [way], **results}


RESULTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
SCHEMA = (
    "id string, block int, ways array<struct<before:int,edits:string>>, "
    + ", ".join(f"{name} long" for name in RESULTS)
    + ", repaired_sha256 string"
)


def repair_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted rows (id, known, turn, role, text, repeated) into blocks of edits."""
    columns = ["id", "block", "ways", *RESULTS, "repaired_sha256"]
    current, work = None, None
    for batch in batches:
        out = []
        for key, known, turn, role, text, repeated in batch.itertuples(index=False, name=None):
            key = key if isinstance(key, str) else None
            if work is None or key != current:
                if work:
                    out.append({"id": current, **work.finish()})
                current, work = key, Conversation()
            work.add(turn if known else None, role, text, repeated)
            if len(work.steps) >= 4 * BLOCK:
                out.append({"id": current, **work.take_block()})
        if out:
            yield pd.DataFrame(out, columns=columns, dtype=object)
    if work:
        yield pd.DataFrame([{"id": current, **work.finish()}], columns=columns, dtype=object)


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what is wrong with it and how to repair it at the least cost.

    ``rows`` has the id, turn, role and text. Rows are taken by turn (nulls
    first, equal turns by role and text); null roles and texts count as empty,
    and rows with a null id are one conversation.

    * ``gaps``: turn numbers missing between the first and the last;
    * ``blank``, ``duplicate`` (an earlier row has the role and text),
      ``truncated`` (the text ends without a full stop, exclamation or question
      mark): rows by their first fault;
    * ``illegal``: neighbours other than system-user, user-assistant and assistant-user;
    * ``cost`` and ``audit``: the cheapest edits, one letter each: K(eep), R(erole),
      D(elete), I(nsert an empty turn); of several the first in ASCII order;
    * ``repaired_sha256``: digest of the repaired ``role:text`` lines.

    ``conversations`` may name ids to list even when they have no rows. They get
    zeros, no edits and the digest of an empty text.
    """
    spark = rows.sparkSession
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    id_type = rows.schema[id_col].dataType
    named = rows.select(
        F.col(id_col).cast("string").alias("id"),
        F.col("turn").isNotNull().alias("known"),  # false first
        F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Only contents that stand at several turns are looked up; within one turn copies are neighbours.
    place = F.struct("known", "turn")
    content = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    repeats = (
        named.groupBy(F.col("id").alias("repeated_id"), content.alias("content"))
        .agg(F.min(place).alias("first_place"), F.max(place).alias("last_place"))
        .where("first_place != last_place")
        .drop("last_place")
    )
    same = F.col("id").eqNullSafe(F.col("repeated_id")) & (content == F.col("content"))
    marked = named.join(sent_if_small(stored(repeats, "repeated-turns")), same, "left").select(
        *named.columns, F.coalesce(place > F.col("first_place"), F.lit(False)).alias("repeated")
    )
    blocks = marked.repartition("id").sortWithinPartitions("id", "known", "turn", "role", "text").mapInPandas(repair_rows, SCHEMA)

    # From the last block back, each block's way is the one that leads to the next block's.
    step = lambda done, b: F.struct(
        F.get(b["ways"], done["state"])["before"].alias("state"),
        F.concat(F.array(F.get(b["ways"], done["state"])["edits"]), done["edits"]).alias("edits"),
    )
    begin = F.struct(F.lit(0).alias("state"), F.array().cast("array<string>").alias("edits"))
    listed = F.reverse(F.array_sort(F.collect_list(F.struct("block", "ways"))))
    found = blocks.groupBy("id").agg(
        listed.alias("blocks"), *[F.max(c).alias(c) for c in (*RESULTS, "repaired_sha256")]
    )
    found = found.withColumn("audit", F.aggregate("blocks", begin, step, lambda done: F.array_join(done["edits"], "")))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("string").alias("listed_id")).distinct()
        found = ids.join(found, F.col("listed_id").eqNullSafe(F.col("id")), "left").withColumn("id", F.col("listed_id"))
    return found.select(
        F.col("id").cast(id_type).alias(id_col),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in RESULTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"),
    )
