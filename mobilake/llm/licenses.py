"""License scan: where texts carry the notice of a known license.

Notices and texts become hashes of five-word shingles. Windows as long as a template slide
over each text in steps of a quarter of that length, and every window has a MinHash signature
of ``BANDS`` values. A window that shares a value of a template's signature retrieves the
template. For a text that contains 80% of a template, some window has a Jaccard similarity of
0.55 at least, so all bands miss it with a probability below 1e-5. The exact share of the
template's shingles found around the window then verifies the match.

Notices of related licenses share most of their words. Of templates that match at the same place,
only the one that accounts for the most of the text there counts (``_beaten``).

A band's value is the hash of one of the window's own shingles. Windows without any shingle
that stands in a template's signature can thus retrieve nothing, and are never formed.
Everything runs as DataFrame expressions.

References of fewer than five words, such as ``License: MIT``, have no shingle. They are found
exactly: a phrase that announces licenses, followed by one or several of their names.
"""

from __future__ import annotations

import json
import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mobilake.llm.notices import NOTICES, SHORT_NAMES
from mobilake.operators.relational import maybe_broadcast
from mobilake.sources.scratch import Scratch

SHINGLE = 5
CONTAINMENT = 0.8
BANDS = 16
ROW_BYTES = 128
#: What announces the names of licenses, and what may stand between these.
ANNOUNCED = (r"spdx-license-identifier\s*:|licen[cs]es?[\"']?\s*[:=]|terms of|"
             r"(?:licen[cs]ed|released|distributed|available|published|provided|offered) under")
BETWEEN = r"(?:[\s\"'(\[),/|&*`]|(?:the|either|both|of|a|an|and|or|any|later|at|your|option|terms|gnu|licen[cs]es?)\b){0,40}+"


def notices(spark: SparkSession, rows: list[tuple[str, str]] | None = None) -> DataFrame:
    """The templates (license, text)."""
    found = json.dumps([{"license": a, "text": b} for a, b in rows or NOTICES])
    return spark.range(1).select(F.inline(F.from_json(F.lit(found), "array<struct<license: string, text: string>>")))


def shingles(text: str, shingle: int = SHINGLE) -> Column:
    """Hashes of each run of words; case and punctuation don't count. Fewer words have none."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # a lambda variable keeps the words from being split again for every position
    return F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= shingle,
        F.transform(F.sequence(F.lit(0), F.size(w) - shingle), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)])),
    ).otherwise(F.array().cast("array<bigint>"))))


def signature(hashes: Column, bands: int = BANDS) -> Column:
    """For each band the hash that comes first in the band's own order (by the hash xor a fixed mask)."""
    masks = random.Random(7)
    order = [F.lit(masks.getrandbits(64) - (1 << 63)) for _ in range(bands)]
    return F.array(*[F.array_min(F.transform(hashes, lambda x: x.bitwiseXOR(m))).bitwiseXOR(m) for m in order])


def _with_rivals(known: DataFrame, containment: float) -> DataFrame:
    """Adds to each template those of other licenses that a text matching it may be meant for.

    These share at least ``containment`` of its shingles. ``reach`` is how far around a window of
    this length the longest of them can extend.
    """
    known = known.withColumn("id", F.xxhash64("license", "known"))
    own = known.select("id", "license", "length", F.explode("known").alias("value"))
    other = known.select(F.col("id").alias("rival"), F.col("license").alias("other"), F.explode("known").alias("value"))
    shared = own.join(other, "value").where("license <> other").groupBy("id", "length", "rival").count()
    rivals = shared.where(F.col("count") >= containment * F.col("length")).select("id", "rival").join(
        known.select(F.col("id").alias("rival"), F.struct("license", "known", "length").alias("template")), "rival")
    rivals = rivals.groupBy("id").agg(F.collect_list("template").alias("rivals"), F.max("template.length").alias("longest"))
    reach = F.max(F.coalesce("longest", F.lit(0))).over(Window.partitionBy("length"))
    return known.join(rivals, "id", "left").withColumn("reach", reach).drop("id", "longest")


def _beaten(containment: float) -> Column:
    """Whether a rival accounts for all that the template matches here, and for more of the text.

    If both match the same words, the higher containment decides, then the name.
    """
    own = F.array_intersect("known", "around")

    def better(rival: Column) -> Column:
        found = F.size(F.array_intersect(rival["known"], F.col("wide")))
        return (F.size(F.array_except(own, rival["known"])) == 0) & (found >= containment * rival["length"]) & (
            F.struct(found, -rival["length"], rival["license"]) > F.struct(F.size(own), -F.col("length"), F.col("license")))

    return F.coalesce(F.exists("rivals", better), F.lit(False))


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  containment: float = CONTAINMENT, bands: int = BANDS) -> DataFrame:
    """(doc_id, license, first_word, containment): the best place of each license in a text.

    containment is the share of the template's shingles found there; of equal places the first
    counts. Where templates of several licenses match, only the closest has a row. Texts without a notice, null texts and templates of fewer than five words have no
    rows. Repeated rows of ``docs`` give one row per license.
    """
    known = templates.select("license", F.array_distinct(shingles("text")).alias("known")).where(F.size("known") > 0)
    known = _with_rivals(known.distinct().withColumn("length", F.size("known")), containment)
    known = Scratch(docs.sparkSession, "licenses").keep(
        known.withColumn("signature", signature(F.col("known"), bands)), "templates")
    keys = known.select("license", "known", "length", "rivals", F.posexplode("signature").alias("band", "value"))
    lengths = known.select("length", "reach", F.explode("signature").alias("value")).groupBy("value").agg(
        F.collect_set(F.struct("length", "reach")).alias("lengths"))
    marks = [r["value"] for r in lengths.select("value").collect()]  # at most one per template and band
    if not marks:
        return docs.select(F.col(id_col).alias("doc_id"), F.lit("").alias("license"), F.lit(0).alias("first_word"),
                           F.lit(0.0).alias("containment")).where("false")

    texts = docs.select(F.col(id_col).alias("doc_id"), shingles(text_col).alias("hashes"))
    texts = texts.where(F.arrays_overlap("hashes", F.lit(marks)))
    near = texts.select("doc_id", "hashes", F.posexplode("hashes").alias("at", "value")).join(
        maybe_broadcast(lengths, ROW_BYTES), "value").select("doc_id", "hashes", "at", F.inline("lengths"))
    step = F.greatest(F.lit(1), F.floor(F.col("length") / 4)).cast("int")
    lowest = F.greatest(F.lit(0), F.ceil((F.col("at") - F.col("length") + 1) / step)).cast("int")
    windows = near.select("doc_id", "hashes", "length", "reach", step.alias("step"), F.explode(
        F.sequence(lowest, F.floor(F.col("at") / step).cast("int"))).alias("number"))
    start = F.col("number") * F.col("step")
    windows = windows.select(
        "doc_id", "length", F.greatest(F.lit(0), start - F.col("step")).alias("from"),
        F.slice("hashes", start + 1, F.col("length")).alias("window"),
        F.slice("hashes", F.greatest(F.lit(0), start - F.col("step")) + 1, F.col("length") + 2 * F.col("step")).alias("around"),
        F.slice("hashes", F.greatest(F.lit(0), start - F.col("reach")) + 1, F.col("length") + 2 * F.col("reach")).alias("wide"),
    ).distinct()
    banded = windows.select("doc_id", "length", "from", "around", "wide",
                            F.posexplode(signature(F.col("window"), bands)).alias("band", "value"))
    met = banded.join(maybe_broadcast(keys, 16 * ROW_BYTES), ["length", "band", "value"])
    share = F.size(F.array_intersect("known", "around")) / F.col("length")
    first = F.col("from") + F.array_position(F.transform("around", lambda x: F.array_contains("known", x)), True) - 1
    verified = met.where((share >= containment) & ~_beaten(containment)).select(
        "doc_id", "license", share.alias("share"), first.cast("int").alias("first"))
    best = verified.groupBy("doc_id", "license").agg(F.max(F.struct("share", (-F.col("first")).alias("back"))).alias("best"))
    return best.select("doc_id", "license", (-F.col("best.back")).alias("first_word"), F.col("best.share").alias("containment"))


def find_references(docs: DataFrame, names: dict[str, str] | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, license, first_word, containment) of licenses that a text announces by their exact names.

    ``names`` gives the license of each name in lower-case words. Case and punctuation don't count,
    but a name that goes on ("MIT-style") is another one. first_word is where the announcement
    begins, the first if a license has several; containment is 1. Null texts have no rows.
    """
    names = names or SHORT_NAMES
    gap = r"[^\p{L}\p{N}]{1,3}"
    longest_first = "|".join(gap.join(n.split()) for n in sorted(names, key=len, reverse=True))
    name = rf"(?<![\p{{L}}\p{{N}}])(?:{longest_first})(?![-.]?[\p{{L}}\p{{N}}])"
    found = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.explode(F.array_distinct(F.regexp_extract_all(
        text_col, F.lit(rf"(?i)\b(?:{ANNOUNCED})(?:{BETWEEN}{name})+"), F.lit(0)))).alias("found"))
    before = F.expr("left(text, instr(text, found) - 1)")
    named = found.select("doc_id", F.regexp_count(before, F.lit(r"[\p{L}\p{N}]+")).alias("first_word"),
                         F.explode(F.regexp_extract_all("found", F.lit(f"(?i){name}"), F.lit(0))).alias("name"))
    known = notices(docs.sparkSession, [(license, n) for n, license in names.items()]).withColumnRenamed("text", "name")
    spaced = named.withColumn("name", F.regexp_replace(F.lower("name"), r"[^\p{L}\p{N}]+", " "))
    return spaced.join(F.broadcast(known), "name").groupBy("doc_id", "license").agg(
        F.min("first_word").alias("first_word"), F.lit(1.0).alias("containment"))


def scan_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, license, first_word, containment) of all notices and references, one row per license and text.

    The place with the highest containment counts, the first of equals.
    """
    every = find_licenses(docs, templates).unionByName(find_references(docs))
    best = F.min(F.struct((-F.col("containment")).alias("share"), "first_word")).alias("best")
    return every.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", "best.first_word", (-F.col("best.share")).alias("containment"))
