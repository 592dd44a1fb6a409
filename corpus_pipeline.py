"""From raw documents to a training mix: five stages, each working on all that the one before kept.

1. Documents whose language cannot be told go.
2. Of equal texts one row stays.
3. Of near duplicates one document stays.
4. Documents that contain an item of the benchmark go.
5. Sources are mixed to their target weights; documents are left out or repeated as the mix asks.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last return the
columns of the documents. ``run`` writes every result to the cluster's shared folder and reads
it again for the next stage, so a lost executor never repeats earlier stages.

The column doc_id names a document. Rows that share one, or have none, are judged by their own
texts where a stage compares texts exactly, and otherwise stay or go together.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.llm import exact, language, leaks, mixing, simhash
from mobilake.operators.relational import maybe_broadcast
from mobilake.sources.scratch import Scratch

CHOSEN_BYTES = 128


def _join(docs: DataFrame, keys: dict[str, Column], chosen: DataFrame, how: str) -> DataFrame:
    """Documents, whole in the column ``row``, joined to ``chosen`` by ``keys``; null equals null.

    Packed like this, no column of the documents can clash with one of the join.
    """
    packed = docs.select(F.struct("*").alias("row"), *[value.alias(name) for name, value in keys.items()])
    chosen = maybe_broadcast(chosen.withColumnsRenamed({name: f"chosen_{name}" for name in keys}), CHOSEN_BYTES)
    same = [F.equal_null(name, f"chosen_{name}") for name in keys]
    return packed.join(chosen, reduce(Column.__and__, same), how)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops null texts and texts without a letter; without any labelled text, everything stays."""
    model = language.train(docs)
    if not model.languages:
        return docs
    found = language.predictor(spark, model)(F.col("text"))
    return docs.where(found["lang_pred"] != language.UNDETERMINED)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each text, case aside: that with the largest doc_id."""
    groups = Scratch(spark, "distinct-texts").keep(exact.exact_duplicates(docs), "groups", docs.count())
    digest = F.sha2(F.translate(F.coalesce("text", F.lit("")), exact.UPPER, exact.LOWER), 256)
    rows = _join(docs, {"doc_id": F.col("doc_id"), "text_sha256": digest}, groups.where("kept").select("doc_id", "text_sha256"), "left_semi")
    if not groups.groupBy("doc_id", "text_sha256").count().where("count > 1").isEmpty():
        rows = rows.dropDuplicates(["doc_id", "text_sha256"])
    return rows.select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    kept = groups.where(F.equal_null("doc_id", "component_id")).select("doc_id").distinct()
    return _join(docs, {"doc_id": F.col("doc_id")}, kept, "left_semi").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    found = leaks.find_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    found = Scratch(spark, "leaks").keep(found, "found").select("doc_id").distinct()
    return _join(docs, {"doc_id": F.col("doc_id")}, found, "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats each document as often as the mix takes it.

    The last column numbers the repeats from 1. It is named copy, or copy_2 and so on if documents have such a column.
    """
    taken = Scratch(spark, "mixed").keep(mixing.mix(docs).groupBy("doc_id", "source", "size").agg(
        F.max("copies").cast("int").alias("copies")).where("copies > 0"), "taken", docs.count())
    keys = {"doc_id": F.col("doc_id"), "source": F.col("source"), "size": F.coalesce(F.regexp_count("text", F.lit(mixing.WORD)), F.lit(0))}
    names = {name.lower() for name in docs.columns}
    copy = next(name for name in chain(["copy"], (f"copy_{n}" for n in count(2))) if name not in names)
    return _join(docs, keys, taken, "inner").select("row.*", F.explode(F.sequence(F.lit(1), "copies")).alias(copy))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_documents),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the folder's documents."""
    scratch, docs = Scratch(spark, "pipeline"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
