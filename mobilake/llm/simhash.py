"""Near-duplicate documents by SimHash fingerprints and deletion-variant signatures.

A document's fingerprint holds, bit by bit, the majority of the hashes of its word shingles.
Two fingerprints link when at most ``max_bits`` bits differ. Cut into ``max_bits // 2 + 1``
segments, at least one segment of a linked pair then differs by one bit at most. So each
fingerprint is indexed under every segment with one bit masked out: 64 signatures, whatever
``max_bits`` is. Equal signatures bring linked pairs together, and the full distance verifies
them. Groups are the connected components of the links.

Equal fingerprints are merged before the search. Among the fingerprints that share a
signature only a spanning forest of the links leaves the task, never all pairs, and a group
larger than ``TILE`` is compared in pairs of tiles by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mobilake.llm.words import bounded_parts
from mobilake.operators.graph import components
from mobilake.sources.scratch import Scratch

SEED = 42
TILE = 16384
#: Shingle hashes whose bits are summed at once.
SLICE = 1 << 16


def shingle_hashes(text: bytes | None, shingle: int) -> Iterator[list[int]]:
    """XXH64 of each run of ``shingle`` words, repeats included, or of all words if there are fewer, part by part."""
    digest, before = xxhash.xxh64_intdigest, []
    for part in bounded_parts(text or b""):
        words = before + part.lower().split()  # bytes: A-Z and ASCII white space only
        yield [digest(b" ".join(words[i:i + shingle]), SEED) for i in range(len(words) - shingle + 1)]
        before = words[-(shingle - 1):] if shingle > 1 else []
        if len(words) >= shingle:
            text = None  # there is a whole run
    if text and before:
        yield [digest(b" ".join(before), SEED)]


def majority_bits(parts: Iterable[list[int]]) -> int:
    """The number whose bits are set in more than half of the hashes in ``parts`` (as a signed 64-bit value)."""
    votes, n = np.zeros(64, np.int64), 0
    for hashes in parts:
        n += len(hashes)
        for i in range(0, len(hashes), SLICE):
            part = np.array(hashes[i:i + SLICE], ">u8").view(np.uint8).reshape(-1, 8)
            votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n).view(">i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [majority_bits(shingle_hashes(t.as_py(), shingle)) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "bits"])

    return run


def fingerprints(docs: DataFrame, shingle: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits) per row: the fingerprint of the whole text; zero without any word."""
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_fingerprints(shingle), "doc_id bigint, bits bigint")


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of the segments, of which one differs by at most one bit in any linked pair."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def signatures(points: DataFrame, max_bits: int) -> DataFrame:
    """(wild, rest, bits): each fingerprint under each of its 64 signatures."""
    keys = [
        F.struct(F.lit(wild).cast("byte").alias("wild"),
                 F.col("bits").bitwiseAND(F.lit(_signed(((1 << width) - 1 << low) & ~(1 << wild)))).alias("rest"))
        for low, width in segments(max_bits) for wild in range(low, low + width)
    ]
    return points.select(F.explode(F.array(*keys)).alias("k"), "bits").select("k.wild", "k.rest", "bits")


def _linked(a: np.ndarray, b: np.ndarray, wild: int | np.ndarray, max_bits: int) -> np.ndarray:
    """Whether the pairs link and ``wild`` is the first signature that they share."""
    differ = a ^ b
    first = np.full(differ.shape, -1, np.int16)
    for low, width in segments(max_bits):
        part = differ & np.uint64((1 << width) - 1 << low)
        one = (first < 0) & (np.bitwise_count(part) <= 1)
        at = np.where(part == 0, low, np.bitwise_count(part - np.uint64(1)))  # a single bit's position
        first = np.where(one, at, first)
    return (np.bitwise_count(differ) <= max_bits) & (first == wild)


def spanning_links(bits: np.ndarray, wild: int, max_bits: int, split: int = 0) -> list[tuple[int, int]]:
    """Links that connect whatever the pairs within ``bits`` connect; at most one less than its length.

    With ``split``, only pairs across that position count.
    """
    group, out = np.arange(len(bits)), []
    for i in range(max(1, split), len(bits)):
        n = split or i
        near = np.flatnonzero(_linked(bits[:n], bits[i], wild, max_bits))
        if len(near):
            groups, at = np.unique(group[near], return_index=True)
            new = groups != group[i]
            out += [(int(bits[j]), int(bits[i])) for j in near[at[new]]]
            if new.any():
                group[np.isin(group, groups)] = group[i]
    return out


def _edges(pairs) -> pa.RecordBatch:
    found = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
    none = pa.nulls(len(found), pa.int64())
    return pa.RecordBatch.from_arrays(
        [pa.array(found[:, 0]), pa.array(found[:, 1]), none, none], ["a", "b", "rest", "tile"])


def _link_sorted(max_bits: int, tile: int):
    """Finds links among sorted signatures; members of groups larger than a tile are passed on by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wild, rest, bits = np.empty(0, np.int8), np.empty(0, np.int64), np.empty(0, np.uint64)
        number = 0  # tiles already passed on from the group that is open

        def solve(wild, rest, bits) -> Iterator[pa.RecordBatch]:
            starts = np.flatnonzero(np.r_[True, (wild[1:] != wild[:-1]) | (rest[1:] != rest[:-1])])
            sizes = np.diff(np.r_[starts, len(bits)])
            two = starts[sizes == 2]
            two = two[_linked(bits[two], bits[two + 1], wild[two], max_bits)]
            found = [*zip(bits[two].tolist(), bits[two + 1].tolist())]
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                found += spanning_links(bits[s:s + n], wild[s], max_bits)
            yield _edges(found)

        def passed(wild, rest, bits) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(bits.view(np.int64)), pa.array(wild.astype(np.int64)), pa.array(rest),
                 pa.array(np.full(len(bits), number, np.int64))], ["a", "b", "rest", "tile"])

        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            wild, rest = np.concatenate([wild, new[0]]), np.concatenate([rest, new[1]])
            bits = np.concatenate([bits, new[2].view(np.uint64)])
            while len(bits):
                other = np.flatnonzero((wild != wild[-1]) | (rest != rest[-1]))
                done = other[-1] + 1 if len(other) else 0  # the last group may go on in the next batch
                if done:
                    first = int(np.flatnonzero((wild != wild[0]) | (rest != rest[0]))[0]) if number else 0
                    if first:  # the end of a group that was passed on before
                        yield from solve(wild[:first], rest[:first], bits[:first])
                        yield passed(wild[:first], rest[:first], bits[:first])
                        number = 0
                    if done > first:
                        yield from solve(wild[first:done], rest[first:done], bits[first:done])
                    wild, rest, bits = wild[done:], rest[done:], bits[done:]
                if len(bits) < tile:
                    break
                yield from solve(wild[:tile], rest[:tile], bits[:tile])
                yield passed(wild[:tile], rest[:tile], bits[:tile])
                number += 1
                wild, rest, bits = wild[tile:], rest[tile:], bits[tile:]
        if len(bits):
            yield from solve(wild, rest, bits)
            if number:
                yield passed(wild, rest, bits)

    return run


def _link_tiles(max_bits: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        tile, bits = (rows.column(c).to_numpy() for c in ("tile", "a"))
        split = int(np.searchsorted(tile, tile[-1]))
        return pa.Table.from_batches([_edges(
            spanning_links(bits.view(np.uint64), rows.column("b")[0].as_py(), max_bits, split))]).select(["a", "b"])

    return run


def links(points: DataFrame, max_bits: int, scratch: Scratch, tile: int = TILE) -> DataFrame:
    """(a, b): links between distinct fingerprints, enough to connect every linked pair."""
    ordered = signatures(points, max_bits).repartition("wild", "rest").sortWithinPartitions("wild", "rest", "bits")
    found = scratch.keep(ordered.mapInArrow(
        _link_sorted(max_bits, tile), "a bigint, b bigint, rest bigint, tile bigint"), "links", 64 * points.count())
    edges, members = found.where("tile is null").select("a", "b"), found.where("tile is not null")
    if members.isEmpty():
        return edges
    tiles = members.groupBy("b", "rest").agg(F.max("tile").alias("last"))
    other = F.explode(F.filter(F.sequence(F.lit(0), "last"), lambda x: x != F.col("tile")))
    paired = members.join(tiles, ["b", "rest"]).select("*", other.alias("other"))
    across = paired.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
    return edges.unionAll(across.groupBy("b", "rest", "low", "high").applyInArrow(
        _link_tiles(max_bits), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 5, max_bits: int = 4, id_col: str = "doc_id",
                    text_col: str = "text", tile: int = TILE) -> DataFrame:
    """One row per row of ``docs``: doc_id, bits (fingerprint, signed) and component_id.

    component_id is the smallest doc_id reachable over links, itself included. Texts without
    words (null, empty, white space) have fingerprint zero and link like any other. Repeated
    rows stay; rows with a null id take part but never name a component, unless it has no
    other id.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    marked = scratch.keep(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    points = scratch.keep(marked.groupBy("bits").agg(F.min("doc_id").alias("least")), "points", marked.count())
    roots = components(links(points.select("bits"), max_bits, scratch, tile), scratch)
    rooted = points.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return marked.join(named.select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")
