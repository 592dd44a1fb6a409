"""Token counts of whole texts for byte-level BPE tokenizers, without building any token ids.

BPE never merges across the pieces into which a tokenizer first cuts a text, so a piece has
the same number of tokens wherever it stands. Each task therefore tokenizes a distinct piece
once, joins these counts to the piece frequencies of its documents and sums the products.
Documents share most of their pieces with others of the same task; nothing is shuffled.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct pieces whose token counts a task remembers; beyond that it starts afresh.
REMEMBERED = 400_000
#: Characters beyond which the pieces of one text are taken one by one, not as a list.
LONG = 1 << 20

# Letters, digits and white space up to U+024F, for the usual split pattern of byte-level BPE.
LETTER, DIGIT, SPACE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾", "\\t-\\r \x85\xa0"
PIECE = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
BEYOND = re.compile("[^\x00-ɏ]")


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TokenCounter:
    """Counts the tokens of texts as the tokenizer's own encoder would, piece by piece."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        cut = json.loads(spec).get("pre_tokenizer") or {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        if cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or (
                self.tokenizer.normalizer is not None or any(t.single_word or t.lstrip or t.rstrip for t in added)):
            raise ValueError("only byte-level BPE without normalisation is supported")
        self.added = re.compile("|".join(re.escape(t.content) for t in sorted(added, key=lambda t: -len(t.content)))
                                or r"(?!)")
        self.letters, self.known = _byte_letters(), {}

    def pieces(self, text: str) -> Counter:
        """How often each piece occurs."""
        if BEYOND.search(text):  # other scripts: the library's own tables
            spelled = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return Counter(text[a:b] for _, (a, b) in spelled)
        return Counter(PIECE.findall(text) if len(text) < LONG else (m[0] for m in PIECE.finditer(text)))

    def tokens(self, piece: str) -> int:
        spelled = piece.encode().decode("latin-1").translate(self.letters)
        return len(self.tokenizer.model.tokenize(spelled))

    def count(self, text: str) -> int:
        parts = self.added.split(text)
        total = len(parts) - 1  # an added token's string counts as one token
        for part in parts:
            found = self.pieces(part)
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for piece in found:
                if piece not in self.known:
                    self.known[piece] = self.tokens(piece)
            total += sum(n * self.known[piece] for piece, n in found.items())
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8) and n_tokens of the whole text.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the ``tokenizers``
    library, read on the driver. Counts equal those of encoding without begin, end or other
    extra tokens; an added token's string inside a text counts as that one token. Null texts
    count as empty. Repeated rows and null ids each keep a row of their own.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(spec.value)
        for batch in batches:
            counts = [counter.count(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                         F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"))
    return source.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
