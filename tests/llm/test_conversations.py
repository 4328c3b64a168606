"""Conversation repair against a search through all edits. The chats are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from tributary.llm import conversation_repair

SOUND = re.compile("(s?(ua)+)?")
BLANK = re.compile(r"[\x20\x09-\x0D]*")


def cheapest(turns):
    """The least (cost, letters) over all edits, by best-first search, with the repaired turns."""
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, at, initials, out = heapq.heappop(heap)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, letters, out
        if (at, initials[-1:], len(initials) > 0) in done:
            continue
        done.add((at, initials[-1:], len(initials) > 0))
        steps = [("I", 3, 0, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append(("D", 4, 1, "", ""))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                steps += [("K", extra, 1, role, text), *(("R", 3 + extra, 1, new, text) for new in ("user", "assistant"))]
        for letter, price, step, role, text in steps:
            roles = initials + role[:1]
            if re.fullmatch("s?(ua)*u?", roles) and len(roles) <= 2 * len(turns) + 3 and (letter == "D" or role):
                heapq.heappush(heap, (cost + price, letters + letter, at + step, roles, out + ((role, text),) * (letter != "D")))


def report(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn, role or "", text or ""))
    for conv, talk in talks.items():
        talk.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
        seen, turns = set(), []
        for _, role, text in talk:
            fault = ("blank" if BLANK.fullmatch(text) else "duplicate" if (role, text) in seen
                     else "truncated" if text.rstrip(" \t\n\x0b\f\r")[-1] not in ".!?" else "")
            seen.add((role, text))
            turns.append((role, text, fault))
        numbers = {t[0] for t in talk} - {None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, audit, out = cheapest(turns)
        whole = "\n".join(f"{role}:{text}" for role, text in out)
        yield (conv, gaps, *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
               hashlib.sha256(whole.encode()).hexdigest())


def broken_talks():
    rng = random.Random(7)
    texts = ["Yes.", "No!", "Why?", "and then", " \t", "", None, "Fine. \n", "long " * 50]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]), rng.choice(texts))
            for conv in range(150) for _ in range(rng.randint(1, 9))]
    rows += [(None, 1, "assistant", "Hello."), (None, 2, "user", "Hello."), (200, 3, "user", " ")]
    return rows + [(201, i, ("user", "assistant")[i % 2], f"Turn {i}" + "." * (i % 10 > 0)) for i in range(300)]


SCHEMA = "conv_id int, turn int, role string, text string, cost string"


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_repairs_are_the_cheapest(spark, partitions):
    rows = broken_talks()
    frame = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    settings = {"spark.sql.shuffle.partitions": partitions, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        got = conversation_repair.repair_report(frame).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sorted(map(tuple, got), key=str) == sorted(report(rows), key=str)


def test_repaired_conversations_are_sound_and_in_order(spark):
    rows = [(1, 0, "assistant", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (2, 5, "user", "Sure."), (2, 6, "assistant", "Good.")]
    frame = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = sorted(map(tuple, conversation_repair.repair(frame).collect()))
    assert got == [(1, 1, "user", "", "I"), (1, 2, "assistant", "Hi.", "K"), (1, 3, "user", "Hello.", "K"), (1, 4, "assistant", "", "I"),
                   (2, 1, "user", "Sure.", "K"), (2, 2, "assistant", "Good.", "K")]
    assert conversation_repair.repair(frame.limit(0)).count() == 0
    assert conversation_repair.repair_report(frame.limit(0)).count() == 0
