"""Removal of long repeated passages with a logarithmic family of suffix indexes.

Every byte that belongs to a string of ``length`` bytes which also starts elsewhere is
removed, in this or another document; overlaps count.

The index holds suffixes at content-chosen places instead of all: in every window of
``length`` bytes, the place whose next ``length - SPREAD + 1`` bytes have the lowest hash. Equal
windows choose the same place, so a repeated window always meets its partner. Suffixes are
ordered by the hash of their first bytes, which puts equal beginnings next to each other like
the order of the text itself would, at eight bytes a suffix.

Documents arrive in batches. A batch's sorted suffixes are merged with those of all existing
levels, and a scan of the merged order finds equal neighbours. Levels of equal size then
become one, so there are only as many levels as the logarithm of the number of batches.

An entry also has a hash of all bytes of the windows that chose its place. If two agree, all
these windows are repeated. Where only the beginnings agree, at the edges of repeated
passages, the single windows are compared in a second step.

Before anything is shuffled, each task settles what repeats among its own texts and sends only one
entry for it, so a passage that stands in a large part of all documents burdens no task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobilake.llm.words import both_powers, mix
from mobilake.operators.relational import maybe_broadcast
from mobilake.sources.scratch import Scratch

LENGTH = 200
#: Consecutive windows among whose starts a place is chosen; more give fewer suffixes and longer edges.
SPREAD = 80
BATCHES = 4
#: Bytes of text hashed at once.
PART = 1 << 19
#: Entries among which a task looks for repeats before the shuffle.
HELD = 1 << 20
#: What a task can tell of an entry by itself: its windows stand elsewhere, or have to be compared.
REPEATED, EDGE = 1, 2
POWERS, INVERSES = both_powers(1 << 21)
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``hashes`` takes the hash of any string within ``data``."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * POWERS[:len(data)], out=total[1:])
    return total


def hashes(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((total[end] - total[start]) * INVERSES[start])


def parts(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """(document, first byte in it, first byte in the part, bytes) of parts of bounded length.

    A long text is cut into pieces that overlap, so that each window lies in exactly one.
    """
    docs, offsets, at, held, size = [], [], [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - length + 1, PART):
            piece = text[start:start + PART + length - 1]
            docs.append(i)
            offsets.append(start)
            at.append(size)
            held.append(piece)
            size += len(piece)
            if size >= PART:
                yield np.array(docs), np.array(offsets), np.array(at), b"".join(held)
                docs, offsets, at, held, size = [], [], [], [], 0
    if docs:
        yield np.array(docs), np.array(offsets), np.array(at), b"".join(held)


def suffixes(texts: list[bytes], length: int, spread: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(document, first window, number of windows, hash of the suffix's beginning, hash of all its windows)."""
    for docs, offsets, at, text in parts(texts, length):
        total = prefix_hashes(np.frombuffer(text, np.uint8))
        n = len(text) - length + 1
        begin = np.arange(n + spread - 1)
        lead = hashes(total, begin, begin + (length - spread + 1))
        low = np.uint64((1 << len(text).bit_length()) - 1)
        chosen = (lead & ~low) | begin.astype(np.uint64)  # of equal hashes the first place
        span = 1
        while span < spread:
            step = min(span, spread - span)
            chosen = np.minimum(chosen[:len(chosen) - step], chosen[step:])
            span += step
        place = (chosen & low).astype(np.int64)
        piece = np.searchsorted(at, np.arange(n), "right") - 1
        inside = np.arange(n) + length <= np.r_[at[1:], len(text)][piece]
        starts = np.flatnonzero(inside)
        new = np.flatnonzero(np.r_[True, (np.diff(place[starts]) != 0) | (np.diff(piece[starts]) != 0)])
        first, last = starts[new], starts[np.r_[new[1:] - 1, len(starts) - 1]]
        shape = ((place[first] - first) * 65536 + last - first).astype(np.uint64)
        yield (docs[piece[first]], first - at[piece[first]] + offsets[piece[first]], last - first + 1,
               lead[place[first]], mix(hashes(total, first, last + length) + shape))


def window_hashes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the windows at ``starts``, which are sorted."""
    out = []
    for i in np.unique(starts // PART):
        own = starts[starts // PART == i] - i * PART
        total = prefix_hashes(np.frombuffer(text[i * PART:i * PART + own[-1] + length], np.uint8))
        out.append(hashes(total, own, own + length))
    return np.concatenate(out)


def settle(lead: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(times, known) of each entry: how many it stands for, and what is known of those that no one has to meet.

    Of equal entries the first stands for all; the others are repeated. Of entries that only begin
    alike, two are enough to show all others with that beginning that their windows must be compared.
    """
    order = np.lexsort((whole, lead))
    a, b = lead[order], whole[order]
    new_lead = np.r_[True, a[1:] != a[:-1]]
    first = new_lead | np.r_[True, b[1:] != b[:-1]]
    starts, group = np.flatnonzero(first), np.cumsum(first) - 1
    count = np.diff(np.r_[starts, len(a)])[group]
    leads = np.flatnonzero(new_lead[starts])
    nth = np.arange(len(starts)) - leads[np.cumsum(new_lead[starts]) - 1]  # among those that begin alike
    sent = first & (nth[group] < 2)
    times, known = np.empty(len(a), np.int64), np.empty(len(a), np.int8)
    times[order] = np.where(sent, count, 0)
    known[order] = np.where(sent, 0, REPEATED * (count > 1) + EDGE * first)
    return times, known


def scattered(keys: np.ndarray, times: np.ndarray, row: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The keys to shuffle by; settled entries, which count nothing there, are spread evenly."""
    return np.where(times > 0, keys, mix(mix(row.astype(np.uint64)) + place.astype(np.uint64)))


def _held(found: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    """Joins arrays until there are ``HELD`` entries."""
    held, size = [], 0
    for arrays in found:
        held.append(arrays)
        size += len(arrays[0])
        if size >= HELD:
            yield [np.concatenate(c) for c in zip(*held)]
            held, size = [], 0
    if held:
        yield [np.concatenate(c) for c in zip(*held)]


def _index(length: int, spread: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts = batch.column(0).to_numpy(), batch.column(1).cast(pa.binary()).to_pylist()
            for doc, first, windows, lead, whole in _held(suffixes([t or b"" for t in texts], length, spread)):
                row, place = rows[doc], first * 65536 + windows
                times, known = settle(lead, whole)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(scattered(lead, times, row, place).view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(row), pa.array(place), pa.array(times), pa.array(known)],
                    ["lead", "whole", "row", "place", "times", "known"])

    return run


class SuffixLevels:
    """Levels of sorted suffixes; sizes are counted in batches and all differ."""

    def __init__(self, scratch: Scratch):
        self.scratch, self.levels, self.batches = scratch, [], 0

    def add(self, batch: DataFrame, more: bool = True) -> DataFrame:
        """Merge-scans a batch against all levels and returns the suffixes with an equal neighbour.

        ``repeated``: all windows of the suffix stand elsewhere, too. ``edge``: others begin alike,
        so its windows have to be compared. Without ``more`` batches to come, nothing is stored.
        """
        merged = batch.withColumn("level", F.lit(0))
        for n, (_, level) in enumerate(self.levels, 1):
            merged = merged.unionByName(level.withColumns({"level": F.lit(n), "known": F.lit(0).cast("byte")}))
        alike, same = Window.partitionBy("lead"), Window.partitionBy("lead", "whole")
        scanned = merged.withColumns({
            "same": F.sum("times").over(same), "nth": F.row_number().over(same.orderBy("row", "place")),
        }).withColumn("alike", F.sum("times").over(alike))
        found = (F.col("alike") > 1) | (F.col("known") > 0)
        self.batches += 1
        scanned = self.scratch.keep(scanned if more else scanned.where(found), f"scan{self.batches}")
        if more:
            self._store(scanned)
        open_edge = (F.col("alike") > F.col("same")) & ((F.col("same") == 1) | (F.col("nth") == 1))
        settled = lambda what: F.col("known").bitwiseAND(F.lit(what).cast("byte")) > 0
        return scanned.where(found).select(
            "row", "place", F.when(F.col("known") > 0, settled(REPEATED)).otherwise(F.col("same") > 1).alias("repeated"),
            F.when(F.col("known") > 0, settled(EDGE)).otherwise(open_edge).alias("edge"))

    def _store(self, scanned: DataFrame) -> None:
        """Keeps the batch as a level and merges levels while the two newest have equal size."""
        scanned = scanned.where("known = 0")
        size, taken = 1, [0]
        while self.levels and self.levels[-1][0] == size:
            taken.append(len(self.levels))
            self.levels.pop()
            size *= 2
        # one entry stands for all with the same windows: the others are known to be repeated
        entries = scanned.where(F.col("level").isin(taken)).groupBy("lead", "whole").agg(
            F.min(F.struct("row", "place")).alias("first"), F.sum("times").alias("times"))
        self.levels.append((size, entries.select("lead", "whole", "first.row", "first.place", "times")
                            if len(taken) > 1 or self.levels else scanned.where("nth = 1").select(
                                "lead", "whole", "row", "place", F.col("same").alias("times"))))


def _ranges(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return places // 65536, places % 65536


def _edge_windows(length: int):
    """The windows of each text at its places; of equal ones in a task, one stands for all (``times``)."""

    def found(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        for row, text, places in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)):
            first, n = _ranges(np.unique(places.values.to_numpy()))
            starts = np.unique(np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()))
            yield window_hashes(text.as_py(), starts, length), np.full(len(starts), row.as_py(), np.int64), starts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for window, row, start in _held(found(batch)):
                times, _ = settle(window, np.zeros(len(window), np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(scattered(window, times, row, start).view(np.int64)), pa.array(row), pa.array(start),
                     pa.array(times)], ["window", "row", "start", "times"])

    return run


def _spans(length: int):
    """Joins the windows of each text into maximal runs of bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for places in batch.column(1):
                first, n = _ranges(np.sort(places.values.to_numpy()))
                end = np.maximum.accumulate(first + n - 1 + length)
                new = np.flatnonzero(np.r_[True, first[1:] > end[:-1]])
                found.append(np.c_[first[new], end[np.r_[new[1:] - 1, len(first) - 1]]].ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["row", "places"])

    return run


def _cut(texts: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2).to_pylist()):
                text, spans = text.as_py() or b"", spans or []
                edges = [0, *spans, len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc.as_py(), len(text), len(text) - len(kept),
                             [{"start": a, "end": b} for a, b in zip(spans[::2], spans[1::2])],
                             hashlib.sha256(kept).hexdigest(), kept if texts else None))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), OUT)], schema=OUT)

    return run


OUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                 ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 ("kept_sha256", pa.string()), ("kept", pa.binary())])
OUT_DDL = ("doc_id bigint, n_bytes bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, "
           "kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   spread: int = SPREAD, batches: int = BATCHES, texts: bool = True) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, spans, kept_sha256 and kept.

    Texts are taken as UTF-8 bytes, null as empty; ``spans`` are the maximal removed runs and
    ``kept`` the remaining bytes (null if ``texts`` is off), which may begin or end within a
    character. Strings are judged on the input: of several copies none stays. A repeated row is
    another copy. ``length`` must exceed ``spread``.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    if source.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        source = source.withColumn("row", F.col("doc_id"))
    else:
        source = scratch.keep(source.withColumn("row", F.monotonically_increasing_id()), "numbered")

    levels, found = SuffixLevels(scratch), []
    for n in range(batches):
        part = source.where(F.pmod(F.xxhash64("row"), F.lit(batches)) == n).select("row", "text")
        entries = part.mapInArrow(_index(length, spread), "lead bigint, whole bigint, row bigint, place bigint, times bigint, known tinyint")
        found.append(levels.add(entries, more=n + 1 < batches))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionAll(more)

    # the longest list belongs to the longest text: one place for several windows
    by_row = lambda df: df.groupBy("row").agg(F.collect_list("place").alias("places"))
    edges = scratch.keep(by_row(matches.where("edge")), "edges")
    near = source.select("row", "text").join(_sized(edges), "row")
    windows = near.mapInArrow(_edge_windows(length), "window bigint, row bigint, start bigint, times bigint")
    together = F.sum("times").over(Window.partitionBy("window"))
    single = windows.withColumn("together", together).where("times = 0 or together > 1").select(
        "row", (F.col("start") * 65536 + 1).alias("place"))
    covered = by_row(matches.where("repeated").select("row", "place").unionAll(single))
    covered = scratch.keep(covered.mapInArrow(_spans(length), "row bigint, places array<bigint>"), "covered")
    return source.join(_sized(covered), "row", "left").select("doc_id", "text", "places").mapInArrow(
        _cut(texts), OUT_DDL)


def _sized(lists: DataFrame) -> DataFrame:
    """The lists, to be broadcast if their measured size allows."""
    size = lists.agg(F.sum(F.size("places") * 8 + 64)).first()[0] or 0
    return maybe_broadcast(lists, -(-size // max(1, lists.count())))
