"""Conversation repair against a search of all edits, on made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from tillsight.llm import turn_repair


def cheapest(rows):
    """(cost, audit, repaired lines) by trying edits in order of cost, then of their letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    queue, done = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, lines = heapq.heappop(queue)
        initials = "".join(line[0] for line in lines)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return faults, cost, audit, lines
        if (at, lines) in done:
            continue
        done.add((at, lines))
        options = [(5, "I", at, f"{role}:") for role in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            options.append((2, "D", at + 1, None))
            if faults[at] not in ("blank", "duplicate"):
                extra = 5 if faults[at] == "truncated" else 0
                options.append((extra, "K", at + 1, f"{role}:{text}"))
                options += [(extra + 1, "R", at + 1, f"{new}:{text}") for new in ("user", "assistant")]
        for more, letter, after, line in options:
            grown = lines if line is None else (*lines, line)
            if re.fullmatch("s?(ua)*u?", "".join(x[:1] or "?" for x in grown)):
                heapq.heappush(queue, (cost + more, audit + letter, after, grown))


def described(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, cost, audit, lines = cheapest(rows)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def random_rows(rng, n):
    role = lambda: rng.choice(["user", "assistant", "user", "assistant", "system", "", "tool"])
    text = lambda: rng.choice(["Yes.", "No!", "and then", " ", "", "Why?", "é", f"{rng.random()}."])
    return [(rng.choice([None, *range(n)]), role(), text()) for _ in range(n)]


def as_frame(spark, conversations):
    rows = [(i, t, r or None, x, "other") for i, c in conversations.items() for t, r, x in c]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, content string").repartition(4)


def results(frame):
    return {r.conv_id: tuple(r[1:]) for r in frame.collect()}


@pytest.mark.parametrize("block", [turn_repair.BLOCK, 2])
def test_repairs_are_the_cheapest_of_all(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)  # rows after which edits leave the task
    rng = random.Random(9)
    conversations = {i: random_rows(rng, rng.randint(1, 7)) for i in range(300)} | {None: random_rows(rng, 5)}
    ids = spark.createDataFrame([(i,) for i in [*conversations, 900]], "conv_id long")
    found = results(turn_repair.repair_conversations(as_frame(spark, conversations), ids))
    assert found.pop(900) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {i: described(rows) for i, rows in conversations.items()}


def test_an_empty_table_gives_no_rows(spark):
    assert turn_repair.repair_conversations(as_frame(spark, {1: [(0, "user", "Hi.")]}).where("false")).count() == 0
