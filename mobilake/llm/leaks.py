"""Benchmark decontamination: documents that contain a benchmark item, or nearly so.

Every window of a document that is as long as an item is compared with it. Both have a
SimHash fingerprint over their word shingles. The item fingerprints are cut into
``RADIUS + 1`` blocks and indexed by each; an item within ``RADIUS`` bits of a window agrees
with it in one block at least, so the index misses none of them. Candidates are then verified
by exact weighted similarity: shared over joint shingles, each counted as often as it occurs.

A window without any shingle of a benchmark item has similarity zero, so windows are only
formed where such shingles occur, and compared only with the items that have one of them: the
cost of a window doesn't grow with the benchmark. At a radius this wide a block has three or
four bits and rules out little; the distance of the whole fingerprints, which one unrelated item
in 600 meets, selects.

Items of fewer words than a shingle match texts that consist of the same words alone. The documents are never shuffled. The items travel to the
tasks in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.words import joined, shingle_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
#: Differing bits of 64 up to which a window is verified; at the similarity above, about 10 differ.
RADIUS = 20
#: Characters of benchmark text that one pass over the documents looks for.
PASS_CHARS = 32 << 20
WINDOWS = 4096


def simhash(shingles: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the windows of ``length`` shingles at ``starts``."""
    low = int(starts.min())
    part = shingles[low:int(starts.max()) + length]
    bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    total = np.zeros((len(part) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=total[1:])
    votes = total[starts - low + length] - total[starts - low]
    return np.packbits(2 * votes > length, axis=1).view(">u8").ravel().astype(np.uint64)


class ItemIndex:
    """Benchmark items by shingle and by block of their fingerprint."""

    def __init__(self, items: list[tuple[int, str]], shingle: int, similarity: float, radius: int):
        self.shingle, self.similarity, self.radius = shingle, similarity, radius
        self.ids, self.shingles = [], []
        self.short: dict[bytes, list[int]] = {}
        for item, text in items:
            words = word_hashes((text or "").encode())[0]
            found = shingle_hashes(words, shingle)
            if 0 < len(words) < shingle:
                self.short.setdefault(words.tobytes(), []).append(item)
            if len(found):
                self.ids.append(item)
                self.shingles.append(found)
        self.lengths = np.array([len(s) for s in self.shingles], np.int64)
        every = np.concatenate([*self.shingles, np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(self.ids)), self.lengths)
        order = np.argsort(every, kind="stable")
        self.known, self.owner = every[order], owner[order]
        self.seen = np.zeros(1 << 20, bool)  # by the first bits: rules out almost every shingle at once
        self.seen[every >> np.uint64(44)] = True
        self.prints = np.array([simhash(s, np.zeros(1, np.int64), len(s))[0] for s in self.shingles], np.uint64)
        cuts = np.array([64 * i // (radius + 1) for i in range(radius + 2)], np.uint64)
        self.low, self.masks = cuts[:-1, None], (np.uint64(1) << np.diff(cuts)[:, None]) - np.uint64(1)
        self.blocks = self._blocks(self.prints)

    def _blocks(self, prints: np.ndarray) -> np.ndarray:
        """A row for each block, a column for each fingerprint."""
        return ((prints >> self.low) & self.masks).astype(np.uint64)

    def candidates(self, window: np.uint64, among: np.ndarray) -> np.ndarray:
        """Items of ``among`` within the radius of a window's fingerprint."""
        among = among[(self.blocks[:, among] == self._blocks(window)).any(axis=0)]
        return among[np.bitwise_count(self.prints[among] ^ window) <= self.radius]

    def similar(self, item: int, window: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item's shingles and a window's."""
        values, counts = np.unique(np.r_[self.shingles[item], window], return_counts=True)
        own = np.zeros(len(values), np.int64)
        np.add.at(own, np.searchsorted(values, self.shingles[item]), 1)
        other = counts - own
        return float(np.minimum(own, other).sum() / np.maximum(own, other).sum())

    def find(self, shingles: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of the best window for each item that a text contains."""
        hits = np.flatnonzero(self.seen[shingles >> np.uint64(44)])
        left, right = (np.searchsorted(self.known, shingles[hits], side) for side in ("left", "right"))
        hits, left, right = hits[right > left], left[right > left], right[right > left]
        if not len(hits):
            return
        at = np.repeat(hits, right - left)
        item = self.owner[np.repeat(left, right - left) + np.arange(len(at)) - np.repeat(np.cumsum(right - left) - (right - left), right - left)]
        best: dict[int, tuple[float, int, int]] = {}
        for length in np.unique(self.lengths[item]):
            of = self.lengths[item] == length
            size = min(int(length), len(shingles))
            starts = np.unique((at[of][:, None] - np.arange(size)).clip(0, len(shingles) - size))
            among = np.unique(item[of])
            for k in range(0, len(starts), WINDOWS):
                part = starts[k:k + WINDOWS]
                for start, window in zip(part, simhash(shingles, part, size)):
                    for i in self.candidates(window, among):
                        if (s := self.similar(i, shingles[start:start + size])) >= self.similarity:
                            best[int(i)] = max(best.get(int(i), (0.0, 0, 0)), (s, -int(start), size))
        for i, (s, start, size) in best.items():
            yield self.ids[i], -start, size + self.shingle - 1, s


def _scan(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        for batch in batches:
            rows = []
            for lo, words, bounds in joined(batch.column(1).cast(pa.binary()).to_pylist()):
                shingles = shingle_hashes(words, index.shingle)
                for t in np.flatnonzero(np.diff(bounds) < index.shingle) if index.short else ():
                    own = words[bounds[t]:bounds[t + 1]]
                    rows += [(batch.column(0)[lo + int(t)].as_py(), i, 0, len(own), 1.0) for i in index.short.get(own.tobytes(), ())]
                near = np.flatnonzero(index.seen[shingles >> np.uint64(44)])
                for t in np.unique(np.searchsorted(bounds, near, "right") - 1):  # texts that hold one, perhaps
                    own = shingles[bounds[t]:max(bounds[t], bounds[t + 1] - index.shingle + 1)]
                    rows += [(batch.column(0)[lo + int(t)].as_py(), *x) for x in index.find(own)]
            yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, r)) for r in rows], SCHEMA)

    return run


SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                    ("n_words", pa.int64()), ("similarity", pa.float64())])


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", shingle: int = SHINGLE,
               similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, similarity) for each item that a document contains.

    The row describes the most similar window, the first of equals. Documents without a
    benchmark item have no row. Words differ by more than A-Z against a-z. Documents shorter
    than an item are compared as a whole. Items of fewer than ``shingle`` words, which ordinary
    prose may repeat by chance, match only texts of exactly these words. Null texts and items
    without words match nothing. Repeated documents or
    items each have their own rows.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = chars // PASS_CHARS + 1
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = []
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).collect()
        index = ItemIndex([(r["item"], r["text"]) for r in part], shingle, similarity, radius)
        found.append(source.mapInArrow(_scan(spark.sparkContext.broadcast(index)),
                                       "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"))
    return reduce(DataFrame.unionAll, found)
