"""SentencePiece encoding of merge-type (BPE) models by backtracking, and decoding.

The library merges neighbouring symbols, best piece first.  The same result is found here
from left to right: take the longest piece that matches (Aho-Corasick), and keep it if it
is compatible with the piece before it, that is, if merging the text of both again gives
these two.  Otherwise take a shorter one; if none is left, drop the previous piece and mark
its end as failed, so that no position is tried twice.  A sequence in which all neighbours
are compatible is the one that merging gives.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

#: Distinct words, and pairs of pieces, that a worker remembers; beyond it starts anew.
REMEMBERED = 1_000_000
_BLANK = "▁"
_WORDS = re.compile(f"{_BLANK}+[^{_BLANK}]*|[^{_BLANK}]+")


class PieceEncoder:
    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        every = range(lib.get_piece_size())
        self.ids = {lib.id_to_piece(i): i for i in every if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.ranks = {piece: -lib.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{_BLANK}]{_BLANK}", piece) for piece in self.ids):
            raise ValueError("pieces that span words are not supported")
        self.halves = {piece: self._last_merge(piece) for piece in self.ranks}
        self.pieces = ahocorasick.Automaton()
        for piece, halves in self.halves.items():
            if halves:
                self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two symbols last merged to give ``piece``; None if merging never gives it."""
        parts, last = list(piece), None
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                return None
            last = parts[at], parts[at + 1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return last

    def _compatible(self, left: str, right: str) -> bool:
        """Whether merging ``left + right`` ends with these two pieces.

        Goes back through the merges next to their border, the latest first: the two symbols
        at the border must never have been the next ones to merge."""
        until, first_wins = np.inf, False
        while True:
            joined = self.ranks.get(left + right)
            if joined is not None and (joined < until or first_wins and joined == until):
                return False
            made_left, made_right = (self.ranks[x] if self.halves.get(x) else -np.inf for x in (left, right))
            if made_left == made_right == -np.inf:
                return True
            first_wins = made_right >= made_left  # of equal ranks, the one further left merges first
            if first_wins:
                until, right = made_right, self.halves[right][0]
            else:
                until, left = made_left, self.halves[left][1]

    def split(self, word: str) -> list[str]:
        """The pieces of a word; a character outside the vocabulary stands alone."""
        starting: list[list[str]] = [[c] for c in word]
        for end, piece in self.pieces.iter(word):
            starting[end + 1 - len(piece)].append(piece)  # in order of length
        found, choices, at, pairs = [], [len(starting[0])], 0, self.pairs
        failed = bytearray(len(word) + 1)  # ends that lead nowhere
        while at < len(word):
            left = found[-1] if found else ""
            while choices[-1]:
                choices[-1] -= 1
                piece = starting[at][choices[-1]]
                if failed[at + len(piece)]:
                    continue
                fits = not left or pairs.get((left, piece))
                if fits is None:
                    fits = pairs[left, piece] = self._compatible(left, piece)
                if fits:
                    found.append(piece)
                    at += len(piece)
                    choices.append(len(starting[at]) if at < len(word) else 0)
                    break
            else:
                failed[at] = 1
                choices.pop()
                at -= len(found.pop())
        return found

    def _encode_word(self, word: str) -> bytes:
        ids: list[int] = []
        for piece in self.split(word):
            known = self.ids.get(piece)
            if known is not None:
                ids.append(known)
            else:
                ids.extend(self.byte_ids[b] for b in piece.encode())
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end ids, as packed 32-bit integers."""
        words = _WORDS.findall(self.library.normalize(text))
        try:
            body = b"".join(map(self.words.__getitem__, words))
        except KeyError:
            if len(self.words) > REMEMBERED:
                self.words.clear()
            if len(self.pairs) > REMEMBERED:
                self.pairs.clear()
            self.words.update((w, self._encode_word(w)) for w in set(words).difference(self.words))
            body = b"".join(map(self.words.__getitem__, words))
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.library.bos_id(), self.library.eos_id()))
        return begin + body + end


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encode(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(model)
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, len(batch), 500)):
            ids = [encoder.encode(t or "") for t in part.column(1).to_pylist()]
            decoded = [encoder.library.decode(np.frombuffer(x, dtype="<u4").tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"])


def encode_pieces(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts as the library does, with begin and end ids, and decode them again.

    Returns ``doc_id``, ``ids`` (packed little-endian 32-bit integers) and ``decoded``, one
    row per input row.  Null and empty texts give the begin and end ids alone.
    """
    model = Path(model_path).read_bytes()
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        lambda b: _encode(b, model), "doc_id long, ids binary, decoded string")
