"""SentencePiece encoding and decoding by a table of last tokens.

A merge-type vocabulary joins neighbouring pieces, best score first. In such an
encoding every prefix of a string ends in exactly one token, whatever follows
it. So one pass over the string fills a table of last tokens: an automaton
lists the pieces that end at a position, and the right one is that which can
stand after the last token of what precedes it. The ids are then read from the
table backwards. No piece reaches from a word into a following space, so words
are encoded once and their ids kept.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame

SPACE = "▁"
#: Words whose ids a worker keeps; the table starts anew beyond that.
KEPT_WORDS = 300_000
KEPT_LENGTH = 64
#: Pairs of pieces whose compatibility a worker keeps.
KEPT_PAIRS = 1 << 16
NEVER = float("-inf")
BYTES_AT_ONCE = 1 << 20


class PieceCodec:
    """Encodes and decodes with a SentencePiece model of merge type with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.piece, self.id, self.score = [model.id_to_piece(i) for i in range(size)], {}, {}
        self.raw, byte_ids = [b""] * size, [0] * 256
        for i, piece in enumerate(self.piece):
            if model.is_byte(i):
                byte_ids[int(piece[3:-1], 16)] = i
                self.raw[i] = bytes([int(piece[3:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.id[piece], self.score[piece] = i, model.get_score(i)
                self.raw[i] = piece.replace(SPACE, " ").encode()
        if any(SPACE in p.lstrip(SPACE) for p in self.id):
            raise ValueError("the vocabulary has pieces that reach from a word into the next space")
        self.byte_ids = byte_ids
        self.segment = self._segments()
        self.packed = {p: i.to_bytes(4, "little") for p, i in self.id.items()}
        self.left_edge: dict[str, tuple] = {}
        self.right_edge: dict[str, tuple] = {}
        self.follows = lru_cache(KEPT_PAIRS)(self._follows)
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.id, key=len):
            if self._keep_edges(piece):
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.words: dict[str, bytes] = {}

    def _segments(self) -> re.Pattern:
        """Cuts a text where no piece can reach across: before spaces, and between letters and ASCII punctuation."""
        joined = {a for p in self.id for a, b in zip(p, p[1:]) if b in string.punctuation}
        letters = "".join(c for c in self.id if len(c) == 1 and c.isalpha() and c not in joined)
        marks = re.escape(string.punctuation)
        return re.compile(f"{SPACE}*[{letters}]+(?=[{marks}{SPACE}]|\\Z)|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def _keep_edges(self, piece: str) -> bool:
        """Notes which smaller pieces stand at both edges while the piece is built, and the score that ends each.

        False for a piece that merging never builds.
        """
        halves = self.merged(piece, 2)
        if len(piece) > 1 and (len(halves) != 2 or not all(h in self.right_edge or len(h) == 1 for h in halves)):
            return False
        for edge, half in ((self.left_edge, halves[0]), (self.right_edge, halves[-1])):
            inner = edge.get(half, ((half, NEVER),)) if len(piece) > 1 else ()
            edge[piece] = (*inner[:-1], *[(h, self.score[piece]) for h, _ in inner[-1:]], (piece, NEVER))
        return True

    def merged(self, text: str, least: int = 1) -> list[str]:
        """Parts of a short string after merging neighbours, best score first, leftmost of equals, down to ``least``."""
        parts = list(text)
        while True:
            if len(parts) <= least:
                return parts
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _follows(self, left: str, right: str) -> bool:
        """Whether the two pieces stay as they are side by side.

        They don't if, at some point while both are built, the parts that meet
        form a piece with a better score than the merges that await them.
        """
        ends, starts, i, j = self.right_edge[left], self.left_edge[right], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = ends[i], starts[j]
            score = self.score.get(x + y)
            if score is not None and score > x_ends and score >= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends >= y_ends:
                i += 1
            else:
                j += 1

    def split(self, text: str) -> list[str]:
        """Pieces of a string; a character without a piece of its own stands alone."""
        last = [""] * (len(text) + 1)
        follows, known = self.follows, self.left_edge
        for end, piece in self.automaton.iter(text):
            end += 1
            if last[end]:
                continue
            start = end - len(piece)
            if start:
                before = last[start]
                if not before:  # the character before has no piece
                    last[start] = before = text[start - 1]
                if before in known and not follows(before, piece):
                    continue
            last[end] = piece
        at, found = len(text), []
        while at:
            piece = last[at] or text[at - 1]
            found.append(piece)
            at -= len(piece)
        found.reverse()
        return found

    def _word(self, word: str) -> bytes:
        packed = b"".join([self.packed.get(p) or self._by_bytes(p) for p in self.split(word)])
        if len(word) <= KEPT_LENGTH:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            self.words[word] = packed
        return packed

    def _by_bytes(self, character: str) -> bytes:
        return np.array([self.byte_ids[b] for b in character.encode()], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of the text with begin and end, as little-endian unsigned 32-bit integers."""
        known, add = self.words.get, self._word
        words = self.segment.findall(SPACE + text.replace(" ", SPACE)) if text else []
        body = b"".join([known(w) or add(w) for w in words])
        return np.array([self.begin], "<u4").tobytes() + body + np.array([self.end], "<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; begin, end and the leading space of an encoded text are left out."""
        raw = b"".join(map(self.raw.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "replace").removeprefix(" ")


@lru_cache(1)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def shared_model(docs: DataFrame, model_file: str) -> str:
    """Ships the model file to all executors and returns the name they find it by."""
    docs.sparkSession.sparkContext.addFile(model_file)
    return model_file.rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text, one row per input row: the id and ``ids`` (packed unsigned 32-bit integers).

    A null text counts as empty: its ids are begin and end alone.
    """
    return _mapped(docs, model_file, id_column, text_column, "ids binary", _encoded)


def _encoded(c: PieceCodec, texts: list[str]) -> list[pa.Array]:
    return [pa.array([c.encode(t) for t in texts], pa.binary())]


def _mapped(docs: DataFrame, model_file: str, id_column: str, text_column: str, schema: str, build) -> DataFrame:
    """Applies ``build(codec, texts)``, which returns the schema's columns, to all texts."""
    name = shared_model(docs, model_file)
    docs = docs.select(id_column, text_column)
    kind = docs.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(SparkFiles.get(name))
        for batch in batches:
            step = max(1, int(len(batch) * BYTES_AT_ONCE / max(batch.nbytes, 1)))
            for row in range(0, len(batch), step):
                part = batch.slice(row, step)
                columns = build(c, [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names)

    names = [id_column, *[x.split()[0] for x in schema.split(", ")]]
    return docs.mapInArrow(run, f"`{id_column}` {kind}, {schema}")


def round_trip(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every text and decodes the ids again.

    Returns one row per input row: the id, the number of ids, and the SHA-256
    of the packed ids and of the decoded text. A null text counts as empty.
    """
    schema = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _mapped(docs, model_file, id_column, text_column, schema, _digests)


def _digests(c: PieceCodec, texts: list[str]) -> list[pa.Array]:
    ids = [c.encode(t) for t in texts]
    digest = lambda x: hashlib.sha256(x).hexdigest()
    return [
        pa.array([len(x) // 4 for x in ids], pa.int64()),
        pa.array([digest(x) for x in ids], pa.string()),
        pa.array([digest(c.decode(x).encode()) for x in ids], pa.string()),
    ]
