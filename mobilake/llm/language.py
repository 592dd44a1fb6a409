"""Language identification by prediction by partial matching (PPM).

Training counts, per language, which symbol follows each context of up to ``ORDER`` bytes.
Once frozen, the counts form a tree of contexts that assigns every symbol an exact code
length: a symbol seen after the longest context costs its share there; for an unseen symbol
the escape probability (method C: distinct symbols over all) is paid and the next shorter
context decides. The language whose tree gives the shortest code for the whole text wins.

Symbols are bytes: letters a-z without case, one symbol for all other ASCII, the most
frequent remaining bytes of the training texts, and one for the rest. That keeps the compiled
table of code lengths small (``SYMBOLS ** (ORDER + 1)`` values per language) at any corpus size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER = 3
SYMBOLS = 40
#: About how many documents of each language are counted in training, chosen by hash of the id.
TRAINING_DOCS = 4000
#: Bytes of text worked on at once; code lengths take many times the room.
CHUNK_BYTES = 1 << 17
#: Texts taken from a batch at once.
TEXTS = 256
OTHER, FIRST_FREE = 0, 27
UNDETERMINED = "und"


def base_symbols() -> np.ndarray:
    """The symbol of each byte before training: 1 to 26 for letters, 0 for other ASCII, 255 if open."""
    table = np.full(256, 255, np.uint8)
    table[:128] = OTHER
    for i in range(26):
        table[ord("a") + i] = table[ord("A") + i] = i + 1
    return table


def with_frequent_bytes(counts: np.ndarray) -> np.ndarray:
    """Gives the most frequent open bytes symbols of their own; the others share the last one."""
    table = base_symbols()
    open_bytes = [b for b in np.argsort(-counts, kind="stable") if table[b] == 255]
    for i, b in enumerate(open_bytes):
        table[b] = min(FIRST_FREE + i, SYMBOLS - 1)
    return table


def contexts(texts: list[bytes], symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of (context, symbol) at each byte of the joined texts, and where each text starts."""
    pad = b" " * ORDER  # every text stands between white space
    joined = symbols[np.frombuffer(pad + b"".join(t + pad for t in texts), np.uint8)].astype(np.int32)
    code = np.zeros(len(joined) - ORDER, np.int32)
    for i in range(ORDER + 1):
        code = code * SYMBOLS + joined[i:len(joined) - ORDER + i]
    lengths = np.array([len(t) for t in texts], np.int64)
    return code, np.cumsum(np.r_[0, lengths[:-1] + ORDER])


def chunks(texts: list[bytes], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``limit`` bytes together, at least one each."""
    start = held = 0
    for i, t in enumerate(texts):
        held += len(t) + ORDER
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits that each (context, symbol) costs under the frozen counts of one language."""
    bits = np.full(SYMBOLS, np.log2(SYMBOLS))
    for order in range(ORDER + 1):
        seen = counts.reshape(SYMBOLS ** (ORDER - order), -1, SYMBOLS).sum(axis=0, dtype=np.float64)
        total, kinds = seen.sum(axis=1, keepdims=True), (seen > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(bits.reshape(-1, SYMBOLS), (SYMBOLS, 1)) if order else bits.reshape(1, SYMBOLS)
        with np.errstate(divide="ignore", invalid="ignore"):
            known = -np.log2(seen / (total + kinds))
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
        bits = np.where(seen > 0, known, escape + shorter).ravel()
    return bits


class Model:
    """Languages, the symbol of each byte, and code lengths by (context, symbol) and language."""

    def __init__(self, languages: list[str], symbols: np.ndarray, bits: np.ndarray):
        self.languages, self.symbols, self.bits = languages, symbols, bits

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its share of probability among the languages learned."""
        raw = [(t or "").encode() for t in texts]
        names, scores = [], []
        for lo, hi in chunks(raw):
            part = raw[lo:hi]
            total = np.zeros((len(part), len(self.languages)))
            code, starts = contexts(part, self.symbols)
            for k in range(0, len(code), CHUNK_BYTES):  # a single long text stays within bounds
                cost = self.bits[code[k:k + CHUNK_BYTES]].astype(np.float32)
                first, last = np.searchsorted(starts, [k, k + len(cost)])
                inner = starts[first:last] - k
                cuts = np.r_[0, inner] if not len(inner) or inner[0] else inner
                owner = np.arange(last - len(cuts), last)
                total[owner] += np.add.reduceat(cost, cuts, axis=0, dtype=np.float64)
            best = total.argmin(axis=1)
            share = 1 / np.exp2(np.clip(total.min(axis=1, keepdims=True) - total, -1000, 0)).sum(axis=1)
            for text, b, s in zip(texts[lo:hi], best, share):
                known = text is not None and any(map(str.isalpha, text))
                names.append(self.languages[b] if known else UNDETERMINED)
                scores.append(float(s) if known else 0.0)
        return names, scores


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(256, np.int64)
    for batch in batches:
        for t in batch.column(0).cast(pa.binary()):
            counts += np.bincount(np.frombuffer(t.as_py() or b"", np.uint8), minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256)), pa.array(counts)], ["byte", "n"])


def _count_contexts(symbols: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            by_language: dict[str, list[bytes]] = {}
            for language, t in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                by_language.setdefault(language, []).append(t)
            for language, texts in by_language.items():
                total = counts.setdefault(language, np.zeros(SYMBOLS ** (ORDER + 1), np.int32))
                for lo, hi in chunks(texts):
                    code, n = np.unique(contexts(texts[lo:hi], symbols)[0], return_counts=True)
                    total[code] += n
        for language, total in counts.items():
            code = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(code)), pa.array(code), pa.array(total[code].astype(np.int64))],
                ["language", "code", "n"])

    return run


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          per_language: int = TRAINING_DOCS) -> Model:
    """Learns a model from the rows with text and language.

    Of each language about ``per_language`` documents count, chosen by a hash of the id; of
    rarer languages all of them. The counts that reach the driver are bounded by the number of
    contexts, not by the corpus. Without any labelled text the model knows no language.
    """
    labelled = docs.select(F.col(lang_col).alias("language"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = labelled.where("language is not null and text is not null")
    share = {r["language"]: per_language / r["count"] for r in labelled.groupBy("language").count().collect()}
    languages = sorted(share)
    if not languages:
        return Model([], base_symbols(), np.zeros((1, 0), np.float16))
    part = F.create_map(*[x for name in languages for x in (F.lit(name), F.lit(float(share[name])))])
    lot = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
    sample = labelled.where(lot < F.element_at(part, F.col("language"))).select("language", "text")
    by_byte = sample.select("text").mapInArrow(_count_bytes, "byte bigint, n bigint").groupBy("byte").agg(F.sum("n").alias("n"))
    frequent = np.zeros(256, np.int64)
    for r in by_byte.collect():
        frequent[r["byte"]] = r["n"]
    symbols = with_frequent_bytes(frequent)
    found = sample.mapInArrow(_count_contexts(symbols), "language string, code bigint, n bigint")
    rows = found.groupBy("language", "code").agg(F.sum("n").alias("n")).toArrow()
    bits = np.empty((SYMBOLS ** (ORDER + 1), len(languages)), np.float16)
    names = np.array(rows.column("language").to_pylist(), object)
    code, n = (rows.column(c).to_numpy() for c in ("code", "n"))
    for i, language in enumerate(languages):
        counts = np.zeros(SYMBOLS ** (ORDER + 1))
        counts[code[names == language]] = n[names == language]
        bits[:, i] = code_lengths(counts)
    return Model(languages, symbols, bits)


def predictor(spark: SparkSession, model: Model) -> Callable[[Column | str], Column]:
    """A column function: text to (lang_pred, score). Null texts and texts without any letter are
    ``und`` with score 0, as is everything if the model knows no language."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = [], []
            for i in range(0, len(batch), TEXTS):
                rows = batch.slice(i, TEXTS).to_pylist()
                found = shared.value.predict(rows) if shared.value.languages else (
                    [UNDETERMINED] * len(rows), [0.0] * len(rows))
                names += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return predict


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score (0 to 1) for the whole text.

    Texts without a letter are ``und``. Equal code lengths go to the language that sorts first.
    """
    predict = predictor(docs.sparkSession, model)
    found = docs.select(F.col(id_col).alias("doc_id"), predict(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
