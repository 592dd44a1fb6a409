"""Exact and near duplicates, repeated passages and benchmark leaks against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mobilake.llm import exact, leaks, repeats, simhash

DOCS = "doc_id bigint, text string, size string, row string"  # the last two clash with inner names


def prose(seed: int, words: int) -> str:
    """Made-up words."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(words))


def frame(spark, texts: dict):
    return spark.createDataFrame([(k, v, "x", "y") for k, v in texts.items()], DOCS)


@pytest.fixture(scope="module")
def texts() -> dict:
    base = prose(1, 300)
    out = {i: prose(100 + i, 40) for i in range(10, 40)}
    out |= {1: base, 2: base.upper(), 3: base, 4: None, 5: "", 6: " \n", 7: "É", 8: "é", 9: "one two"}
    words = base.split()
    for i in range(50, 90):  # near copies: one word differs
        out[i] = " ".join([*words[:i], "changed", *words[i + 1:]])
    out[95] = prose(3, 6000)  # many blocks
    out[96] = out[95][:-1] + "!"
    out[97] = out[95]
    return out


@pytest.mark.parametrize("route", [exact.two_hashes, lambda block: F.octet_length(block)])
def test_exact_duplicates(spark, texts, route):
    """Also where every block of one size shares its route, so that only the content tells them apart."""
    got = {r["doc_id"]: tuple(r)[1:] for r in exact.exact_duplicates(frame(spark, texts), block_bytes=64, route=route).collect()}
    groups = defaultdict(list)
    for i, t in texts.items():
        groups["".join(c.lower() if c.isascii() else c for c in t or "")].append(i)
    assert got == {i: (max(m), len(m), i == max(m), hashlib.sha256(t.encode()).hexdigest())
                   for t, m in groups.items() for i in m}


def test_repeated_rows_keep_one_copy(spark):
    rows = exact.exact_duplicates(spark.createDataFrame([(1, "a")] * 3 + [(None, "b")] * 2, "doc_id bigint, text string")).collect()
    assert Counter((r["doc_id"], r["group_size"], r["kept"]) for r in rows) == {
        (1, 3, True): 1, (1, 3, False): 2, (None, 2, True): 1, (None, 2, False): 1}


@pytest.mark.parametrize("max_bits, tile", [(4, 16384), (3, 5), (6, 2)])
def test_near_duplicates(spark, texts, max_bits, tile):
    """Also with tiles so small that groups are compared in pairs of tiles."""
    got = {r["doc_id"]: (r["bits"] % 2**64, r["component_id"])
           for r in simhash.near_duplicates(frame(spark, texts), 4, max_bits, tile=tile).collect()}
    prints = {}
    for i, t in texts.items():
        w = (t or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[k:k + 4]), 42) for k in range(max(1, len(w) - 3))] if w else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= max_bits) for i in prints}
    assert got == {i: (prints[i], group[i]) for i in prints}


def test_segments_leave_one_with_a_single_difference():
    for max_bits in range(1, 9):
        cuts = simhash.segments(max_bits)
        assert sum(w for _, w in cuts) == 64 and 2 * len(cuts) > max_bits


@pytest.mark.parametrize("batches", [1, 2, 5])
def test_repeated_passages(spark, batches):
    length, r = 30, random.Random(2)
    passage, line = prose(7, 20), "same line again\n" * 6
    texts = {i: prose(200 + i, 30) for i in range(12)}
    texts |= {i: prose(i, 8) + passage[r.randint(0, 9):r.randint(60, 90)] + prose(i + 50, 8) for i in range(20, 40)}
    texts |= {50: None, 51: "", 52: line, 53: "ß" * 40, 54: passage, 55: "x" * 29, 56: "x" * 29, 57: "y" * 31}
    docs = frame(spark, texts).unionAll(frame(spark, {60: prose(9, 20)})).unionAll(frame(spark, {60: prose(9, 20)}))
    rows = repeats.remove_repeats(docs, length=length, spread=12, batches=batches).collect()
    raw = [(r["doc_id"], (texts | {60: prose(9, 20)})[r["doc_id"]]) for r in rows]
    raw = [(i, (t or "").encode()) for i, t in raw]
    seen = Counter(t[k:k + length] for _, t in raw for k in range(len(t) - length + 1))
    for (i, t), row in zip(raw, rows):
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        assert (bytes(row["kept"]), row["n_bytes"], row["n_removed"]) == (kept, len(t), int(gone.sum())), i
        assert len(row["spans"]) == int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())


def test_a_task_sends_few_entries_for_a_frequent_passage():
    lead = np.array([7] * 1000 + [8] * 1000 + [9], np.uint64)
    whole = np.r_[np.zeros(1000), np.arange(1000), 5].astype(np.uint64)
    times, known = repeats.settle(lead, whole)
    assert times.sum() == 1003 and [int((times[lead == x] > 0).sum()) for x in (7, 8, 9)] == [1, 2, 1]
    assert Counter(known[lead == 7]) == {0: 1, repeats.REPEATED: 999}
    assert Counter(known[lead == 8]) == {0: 2, repeats.EDGE: 998}


def test_long_texts_are_cut_into_overlapping_parts(monkeypatch):
    text = prose(5, 900).encode()
    whole = {(int(a), int(n)) for _, first, count, *_ in repeats.suffixes([text], 60, 20) for a, n in zip(first, count)}
    monkeypatch.setattr(repeats, "PART", 512)
    parts = [(int(a), int(n)) for _, first, count, *_ in repeats.suffixes([text], 60, 20) for a, n in zip(first, count)]
    covered = lambda rows: sorted(a + k for a, n in rows for k in range(n))
    assert covered(parts) == covered(whole) == list(range(len(text) - 59))


def test_benchmark_leaks(spark):
    items = {i: prose(i, 15 + i) for i in range(12)} | {90: "too short", 91: None}
    near = items[10].split()
    near[12] = "changed"
    texts = {1: items[0], 2: prose(60, 50) + "\n" + items[5].upper() + " " + prose(61, 20), 3: prose(62, 70), 4: None, 5: "too short", 9: "Too short.", 10: "TOO\tshort", 11: "is too short",
             6: prose(63, 9) + " " + " ".join(items[11].split()[:13]), 7: prose(64, 900) + " " + items[3], 8: " ".join(near[:12] + near[13:])}
    bench = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    found = leaks.find_leaks(frame(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["first_word"]) for r in found if r["similarity"] == 1} == {
        (1, 0, 0), (2, 5, 50), (5, 90, 0), (7, 3, 900), (10, 90, 0)}
    assert {r["doc_id"] for r in found} == {1, 2, 5, 7, 10}
    assert leaks.find_leaks(frame(spark, texts), bench.where("false")).count() == 0


def test_leaks_equal_a_comparison_of_all_windows(spark):
    r = random.Random(8)
    items = {i: prose(500 + i, r.randint(12, 40)) for i in range(15)}
    items[20] = items[3] + " " + prose(520, 4)  # similar items share shingles
    texts = {}
    for d in range(120):
        words = items[r.choice([*items])].split()
        for _ in range(r.randint(0, 3)):
            words[r.randrange(len(words))] = r.choice(["changed", words[0]])
        texts[d] = " ".join([prose(600 + d, r.randint(1, 30)), *words, prose(800 + d, r.randint(1, 30))])

    def parts(words: list[str]) -> Counter:
        return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))

    expected = {}
    for d, text in texts.items():
        words = text.split()
        for i, item in items.items():
            own, size = parts(item.split()), len(item.split())
            windows = [parts(words[k:k + size]) for k in range(max(1, len(words) - size + 1))]
            best = max((own & w).total() / (own | w).total() for w in windows)
            if best >= 0.8:
                expected[d, i] = round(best, 9)
    bench = spark.createDataFrame([*items.items()], "item_id bigint, text string")
    found = {(x["doc_id"], x["item_id"]): round(x["similarity"], 9) for x in leaks.find_leaks(frame(spark, texts), bench).collect()}
    assert found == expected and len(found) > 30


def test_windows_near_the_threshold_are_found():
    """Windows of just enough similarity lie within the radius of the index."""
    r, hit = random.Random(4), 0
    for n in range(200):
        item = prose(1000 + n, 60)
        words = item.split()
        words[r.choice([0, 59])] = "changed"
        index = leaks.ItemIndex([(n, item)], 5, 0.8, leaks.RADIUS)
        hashes = leaks.shingle_hashes(leaks.word_hashes(" ".join([prose(n, 30), *words, prose(n + 1, 30)]).encode())[0], 5)
        hit += bool([*index.find(hashes)])
    assert hit == 200


def test_empty_tables(spark):
    none = frame(spark, {1: "a"}).where("false")
    assert exact.exact_duplicates(none).count() == simhash.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
