"""The prefix trie against a plain Python trie over small made-up conversations."""

import hashlib
import random
import re

import pytest

from basketledger.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, a string"


def plain_trie(rows, ids=()):
    convs = {c: [] for c in ids}
    for c, turn, role, text, *_ in rows:
        if c is not None:
            convs.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(turns)] for c, turns in convs.items()}
    members = {}
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {node: [m for m in members if m and m[:-1] == node] for node in members}
    out = {}
    for node in sorted(members, key=len, reverse=True):
        here = members[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [out[child] for child in children[node]]
        ends = ",".join(str(c) for c in sorted(here) if len(convs[c]) == len(node))
        out[node] = (
            min(here), len(node), min(members[node[:-1]]) if node else None, len(here), len(below),
            sum(b[5] for b in below) or 1, (len(here) - 1) * words + sum(b[6] for b in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=lambda r: r[:2])


def found_trie(spark, rows, ids=None, **options):
    ids = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    df = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return sorted((tuple(r) for r in prefix_trie(df, ids, **options).collect()), key=lambda r: r[:2])


@pytest.mark.parametrize("seed", range(3))
def test_trie_matches_a_plain_one(spark, seed):
    draw = random.Random(seed)
    rows = []
    for c in draw.sample(range(-20, 500), 60):
        turns = [("user" if t % 2 == 0 else "assistant", draw.choice(["yes", "no  thanks", "why\nso"])) for t in range(draw.randrange(9))]
        rows += [(c, 3 * t, role, text) for t, (role, text) in enumerate(turns)]
    rows += [(7, None, None, "first of all"), (7, None, "user", None), (8, 0, None, None), (8, 0, None, None)]
    rows += [(None, 1, "user", "of no conversation")]
    draw.shuffle(rows)
    ids = [3, 600, 601]
    assert found_trie(spark, rows, ids, stretch=4) == plain_trie(rows, ids)


def test_long_copies_with_late_branches(spark):
    talk = [("user", f"turn {t} " * (t % 3)) for t in range(90)]
    rows = [(c, t, *turn) for c in range(12) for t, turn in enumerate(talk[: 90 - 5 * (c % 4)])]
    rows += [(c, 90 + t, "user", f"own {c}") for c in range(6) for t in range(2)]
    expected = plain_trie(rows)
    assert found_trie(spark, rows, stretch=8) == expected == found_trie(spark, rows)


def test_no_conversations_and_conversations_without_turns(spark):
    assert found_trie(spark, []) == []
    assert found_trie(spark, [], [5, 4]) == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())]
