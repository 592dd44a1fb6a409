"""Encoding and decoding whole texts with a SentencePiece BPE model, piece by piece.

Merge-type encoding starts from single characters and joins the best neighbours until nothing
joins. Its outcome can be recognised without repeating it: a row of pieces is the encoding of a
text exactly if every two neighbours, merged anew from their characters, come out as the same two
pieces. So the encoder walks through a word, always tries the longest piece that starts there (all
of them are found by one Aho-Corasick pass), checks it against the piece before, and steps back
when nothing fits. The encoding of a beginning is unique, so a position that failed once never
helps again; one bit each remembers them and keeps the walk linear.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words, and pairs of pieces, whose outcome a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_000_000
NONE = float("-inf")  # score of what is no piece
SPACE = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def _packed(*ids: int) -> bytes:
    return np.array(ids, np.int32).tobytes()


class PieceEncoder:
    """Encodes normalised text; ``scores`` and ``ids`` are those of the model's pieces, ``byte_ids`` of its 256 bytes."""

    def __init__(self, scores: dict[str, float], ids: dict[str, int], byte_ids: list[int]):
        self.scores, self.byte_ids = scores, byte_ids
        self.ids = {piece: _packed(number) for piece, number in ids.items()}
        self.ids |= {c: self._bytes(c) for c in set("".join(scores)) - ids.keys()}  # only ever parts of pieces
        #: Pieces that merging can produce, each with the next shorter one it begins with.
        self.shorter: dict[str, str | None] = {}
        for piece in sorted((p for p in self.ids if self.merge(p) == [p]), key=len):
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[piece] = next((s for s in starts if s in self.shorter), None)
        self.cut_words = not any(SPACE in p.lstrip(SPACE) for p in self.shorter)
        self._start()

    def _start(self) -> None:
        self.finder = ahocorasick.Automaton()
        for piece in self.shorter:
            if len(piece) > 1:
                self.finder.add_word(piece, (1 - len(piece), piece))
        self.finder.make_automaton()
        self.fitting: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.checked = 0
        self.words: dict[str, bytes] = {}  # ids as 32-bit numbers

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("finder", "fitting", "words")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._start()

    def _bytes(self, char: str) -> bytes:
        return _packed(*[self.byte_ids[b] for b in char.encode()])

    def merge(self, text: str) -> list[str]:
        """The pieces left after joining the neighbours of the best score, the leftmost of equals, until none join."""
        parts, scores = list(text), self.scores
        beside = [scores.get(a + b, NONE) for a, b in pairwise(parts)]
        while beside and (best := max(beside)) != NONE:
            i = beside.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del beside[i]
            if i:
                beside[i - 1] = scores.get(parts[i - 1] + parts[i], NONE)
            if i < len(beside):
                beside[i] = scores.get(parts[i] + parts[i + 1], NONE)
        return parts

    def fits(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are when they stand side by side."""
        if self.checked >= REMEMBERED:
            self.checked = 0
            self.fitting.clear()
        self.checked += 1
        self.fitting[left][right] = known = self.merge(left + right) == [left, right]
        return known

    def walk(self, word: str) -> list[str]:
        """The pieces of a word; a character that no piece holds stands alone."""
        if word in self.shorter:
            return [word]
        longest = list(word)
        for end, (back, piece) in self.finder.iter(word):  # ends grow, so the longest of a start comes last
            longest[end + back] = piece
        shorter, fitting, size = self.shorter, self.fitting, len(word)
        failed, pieces, at = bytearray(size // 8 + 1), [], 0
        piece, beside = longest[0], None  # beside: what is known to fit to the piece before
        while True:
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1:
                    fits = beside is None or beside.get(piece)
                    if fits or fits is None and self.fits(pieces[-1], piece):
                        break
                piece = shorter.get(piece)
            if piece is not None:
                pieces.append(piece)
                if end == size:
                    return pieces
                at, beside, piece = end, fitting[piece], longest[end]
            else:  # step back and go on with a shorter piece there
                failed[at >> 3] |= 1 << (at & 7)
                piece = pieces.pop()
                at -= len(piece)
                piece, beside = shorter.get(piece), fitting[pieces[-1]] if pieces else None

    def encode(self, text: str) -> np.ndarray:
        """The ids of a normalised text."""
        words, known = WORD.findall(text) if self.cut_words else [text] if text else [], self.words
        if len(known) >= REMEMBERED:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = b"".join([self.ids.get(p) or self._bytes(p) for p in self.walk(word)])
        return np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)


def load_encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model in SentencePiece's format: BPE with byte fallback, without pieces of the user's own."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    every = range(library.get_piece_size())
    byte_ids = [i for i in every if library.is_byte(i)]
    if len(byte_ids) != 256 or any(library.is_unused(i) for i in every):
        raise ValueError("only BPE models with byte fallback and without unused pieces are supported")
    ids = {library.id_to_piece(i): i for i in every
           if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
    return PieceEncoder({p: library.get_score(i) for p, i in ids.items()}, ids, byte_ids)


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id and ``ids``, those of the whole text without begin or end.

    ``model_file`` is read on the driver. The model's own normalisation comes first. Null texts
    count as empty and have no ids. Repeated rows and null doc_ids each keep a row of their own.
    """
    from sentencepiece import SentencePieceProcessor

    model = Path(model_file).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((model, load_encoder(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proto, encoder = shared.value
        normalize = SentencePieceProcessor(model_proto=proto).normalize
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):  # ids take several times the room of their texts
                part = batch.slice(lo, 256)
                found = [encoder.encode(normalize(t.as_py() or "")) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``, to the rows of :func:`encode_texts`; null ids give an empty text."""
    from sentencepiece import SentencePieceProcessor

    shared = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=shared.value)
        for batch in batches:
            ids, bounds = batch.column(1).values.to_numpy(), batch.column(1).offsets.to_numpy()
            texts = [library.decode(ids[a:b].tolist()) if b > a else "" for a, b in pairwise(bounds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")
