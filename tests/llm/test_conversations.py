"""The prefix tree and the repair of conversations against brute force. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from mobilake.llm import prefixes, repair

TURNS = "conv_id bigint, turn bigint, role string, text string, label string, depth string, _turn string"  # the last clash


def frame(spark, conversations: dict, shuffle: int = 1):
    rows = [(c, n, role, text, "x", "y", "z") for c, told in conversations.items() for n, (role, text) in enumerate(told)]
    random.Random(shuffle).shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def tree(conversations: dict) -> Counter:
    """The nodes by comparing every beginning with every other."""
    members, children = defaultdict(list), defaultdict(list)
    for c, told in conversations.items():
        for depth in range(len(told) + 1):
            members[tuple(told[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        below, here = children[node], members[node]
        leaves[node] = sum(leaves[x] for x in below) or 1
        saved[node] = sum(saved[x] for x in below) + (len(here) - 1) * (len((node[-1][1] or "").encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(here) if len(conversations[c]) == len(node))
        out[min(here), len(node), min(members[node[:-1]]) if node else None, len(here), len(below), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def shapes() -> dict[str, dict]:
    r = random.Random(3)
    turn = lambda n: ("ua"[n % 2], "é" * n)
    return {
        "bushy": {c: [(r.choice("ua"), r.choice(["", "yes", "no"])) for _ in range(r.randint(0, 6))] for c in range(150)},
        "each goes on from the one before": {c: [turn(n) for n in range(c)] for c in range(40)},
        "each turns off a shared way": {c: [turn(n) for n in range(c)] + [("u", str(c))] for c in range(40)},
        "copies": {c: [turn(1), turn(2)] for c in range(50)},
        "one": {7: [(None, None)]},
    }


@pytest.mark.parametrize("shape", shapes())
def test_prefix_tree(spark, shape):
    conversations = shapes()[shape]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    nodes = prefixes.prefix_tree(frame(spark, conversations), ids, id_range=7)
    empty = {c: [(role or "", text or "") for role, text in told] for c, told in conversations.items()}
    assert Counter(map(tuple, nodes.collect())) == tree(empty)


def test_prefix_tree_of_nothing(spark):
    none = frame(spark, {None: [("user", "belongs to no conversation")]})
    assert prefixes.prefix_tree(none).count() == 0


def cheapest(told: list[tuple[str, str]]) -> tuple[list[str | None], int, str]:
    """Faults, least cost and first edits by trying every edit of every turn, from the last to the first."""
    seen, faults = set(), []
    for role, text in told:
        bare = text.strip()
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    reach = {s: (0, "") if s in ("", "a") else (10**6, "") for s in follows}
    insert = lambda reach: {s: min(reach[s], *[(reach[q][0] + 3, "I" + reach[q][1]) for q in follows[s] if q != "s"]) for s in follows}
    for place in range(len(told), -1, -1):
        if place < len(told):
            (role, _), fault, later = told[place], faults[place], reach
            extra = 3 * (fault == "truncated")
            reach = {}
            for s in follows:
                ways = [(later[s][0] + 4, "D" + later[s][1])]
                if fault not in ("blank", "duplicate"):
                    ways += [(later[q][0] + 3 + extra, "R" + later[q][1]) for q in follows[s] if q != "s"]
                    ways += [(later[q][0] + extra, "K" + later[q][1]) for q in follows[s] if role.startswith(q)]
                reach[s] = min(ways)
        for _ in range(4):
            reach = insert(reach)
    return faults, *reach[""]


def broken(seed: int) -> dict:
    r = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No?", "cut off", "", " \n", "Fine! "]
    out = {c: [(r.choice(roles), r.choice(texts) + str(r.randint(0, 9)) * r.randint(0, 1)) for _ in range(r.randint(1, 9))] for c in range(200)}
    return out | {900: [("user", f"{n}.") for n in range(700)], 901: [("user", "a."), ("assistant", "b.")] * 3}


@pytest.mark.parametrize("max_rules", [0, 3, repair.MAX_RULES])
def test_repair(spark, max_rules):
    """Edits are the same with however many rules, long conversations included."""
    conversations = broken(5)
    turns = frame(spark, conversations)
    edits = repair.find_edits(turns, max_rules)
    found = {r["conv_id"]: r for r in edits.collect()}
    assert found.keys() == conversations.keys()
    for c, told in conversations.items():
        faults, cost, audit = cheapest(told)
        row, count = found[c], Counter(faults)
        assert (row["cost"], row["audit"]) == (cost, audit), told
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [count[f] for f in ("blank", "duplicate", "truncated")]
        assert row["gaps"] == 0
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(told, told[1:]))
    if max_rules:
        return
    repaired, digests = defaultdict(list), dict(repair.repaired_digests(turns, edits).collect())
    for c, _, role, text in sorted(repair.repaired_turns(turns, edits).collect()):
        repaired[c].append((role, text))
    for c in conversations:
        sound = "".join(role[0] for role, _ in repaired[c])
        assert not sound.removeprefix("s").replace("ua", "") and sound != "s", sound
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired[c]).encode()).hexdigest()


def test_gaps_nulls_and_empty_tables(spark):
    rows = [(1, 2, "user", "Hi."), (1, 5, "assistant", "Hi."), (1, 5, None, None), (1, None, "system", "Be kind."), (2, None, None, None), (None, 1, "user", "Hi.")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["audit"]) for r in repair.find_edits(turns).collect()}
    assert found == {1: (2, 1, "KKDK"), 2: (0, 1, "D")}
    assert repair.find_edits(turns.where("false")).count() == 0
