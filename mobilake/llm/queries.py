"""Corpus jobs over a folder of tables; each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobilake.llm import exact, language, leaks, licenses, mixing, pieces, repeats, simhash, tokens, urls


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    rules = spark.createDataFrame(urls.DEFAULT_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_read(spark, data_dir, "pages"), rules)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near duplicates."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json", limit: int = 1024) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    counted = tokens.count_tokens(_read(spark, data_dir, "documents"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the row that stays for its text."""
    return exact.exact_duplicates(_read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the place."""
    return leaks.find_leaks(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    return mixing.mix(_read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, with every fifth held out of training by its id's checksum."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses whose notice a document carries."""
    return licenses.scan_licenses(_read(spark, data_dir, "documents"), licenses.notices(spark))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the passages of 200 bytes or more that stand elsewhere, too."""
    found = repeats.remove_repeats(_read(spark, data_dir, "documents"), texts=False)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def piece_ids(spark: SparkSession, data_dir: str, tokenizer: str = "piece_bpe_32k.model") -> DataFrame:
    """Number and digests of the SentencePiece ids of each document and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer)
    found = pieces.decode_ids(pieces.encode_texts(_read(spark, data_dir, "documents"), path), path)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
