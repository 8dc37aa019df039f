"""Harmonic packing of tokenized texts into training sequences.

A sequence of ``capacity`` tokens is divided into k equal slots, k = 1, 2, 3, ...; class k
holds the pieces that fit a slot of ``capacity // k`` tokens, and each of its sequences
takes exactly k pieces.  Texts are cut so that every piece nearly fills its slot.  Workers
number their pieces in each class on their own; the start of a worker's numbers is the
count of pieces before it, so no piece waits for another one to find its sequence.  Only
the last, unfilled sequence of each class is packed again, together with the others.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
import json
import os
from pathlib import Path
import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
import tiktoken
from tokenizers import Tokenizer

from shopstage.session import stored

#: Distinct words whose tokens a worker remembers; beyond it starts anew.
REMEMBERED_WORDS = 200_000
#: Texts that are cut together.
TEXTS_AT_ONCE = 500


#: How byte-level tokenizers split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in a byte-level vocabulary."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordEncoder:
    """Token ids of whole texts as packed 32-bit integers, little-endian.

    A byte-level tokenizer starts a new word at a single blank between other characters and
    gives each such word the same tokens everywhere.  New words are encoded by a faster
    encoder with the same vocabulary and then looked up.  Texts with runs of blanks or with
    special tokens, and all texts of other tokenizers, are encoded whole.
    """

    def __init__(self, description: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(description)
        parts = json.loads(description)
        split, model = parts["pre_tokenizer"] or {}, parts["model"]
        self.special = re.compile("|".join(re.escape(t["content"]) for t in parts["added_tokens"]) + "|  " if parts["added_tokens"] else "  ")
        self.words: dict[str, bytes] | None = None
        if split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not parts["normalizer"] and model["type"] == "BPE":
            special, of = {t["content"] for t in parts["added_tokens"]}, _byte_characters()
            ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
            self.fast = tiktoken.Encoding("words", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
            self.words = {}

    def encode(self, text: str) -> bytes:
        if self.words is None or self.special.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        first, *rest = text.split(" ")
        try:
            body = b"".join(map(self.words.__getitem__, rest))
        except KeyError:
            if len(self.words) > REMEMBERED_WORDS:
                self.words.clear()
            for word in set(rest).difference(self.words):
                self.words[word] = array("I", self.fast.encode_ordinary(f" {word}")).tobytes()
            body = b"".join(map(self.words.__getitem__, rest))
        return array("I", self.fast.encode_ordinary(first)).tobytes() + body


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordEncoder:
    return WordEncoder(description)


def piece_slots(length: int, capacity: int) -> list[tuple[int, int]]:
    """Cut ``length`` tokens into (piece length, class) that nearly fill their slots."""
    pieces = [(capacity, 1)] * (length // capacity)
    rest = length % capacity
    while rest:
        slots = capacity // rest
        if capacity // slots - rest > capacity // 64:
            slots += 1  # too much padding: cut a piece that fills the next smaller slot
        pieces.append((min(rest, capacity // slots), slots))
        rest -= pieces[-1][0]
    return pieces


def _cut(batches: Iterator[pa.RecordBatch], description: str, end_id: int, capacity: int) -> Iterator[pa.RecordBatch]:
    encoder, seen, worker = _encoder(description), Counter(), TaskContext.get().partitionId()
    end = np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            docs, texts = (c.slice(at, TEXTS_AT_ONCE).to_pylist() for c in batch.columns)
            rows = []
            for doc, ids in zip(docs, (encoder.encode(t or "") for t in texts)):
                ids, start = ids + end, 0
                for length, slots in piece_slots(len(ids) // 4, capacity):
                    rows.append((doc, start, length, ids[4 * start:4 * (start + length)], len(ids) // 4, slots, worker, seen[slots]))
                    seen[slots] += 1
                    start += length
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["doc_id", "start", "length", "ids", "doc_tokens", "slots", "worker", "number"])


def _fit_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """First fit by falling length of the few pieces in unfilled sequences."""
    pieces, room, place = pieces.sort_values(["length", "doc_id", "start"], ascending=[False, True, True]), [], []
    for length in pieces["length"]:
        at = next((k for k, free in enumerate(room) if free >= length), len(room))
        room[at:at + 1] = [(room[at] if at < len(room) else capacity) - length]
        place.append(at)
    return pieces.assign(sequence_id=place, number=range(len(place)))


def pack_texts(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 1024, keep_ids: bool = True,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize ``docs``, end each text with ``end_id`` and pack all into sequences.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the text before it),
    ``length``, ``ids_crc32``, ``doc_tokens`` (of the whole text), ``sequence_id``,
    ``offset`` in the sequence, where pieces follow each other without gaps, and with
    ``keep_ids`` the piece's ``ids`` as packed little-endian 32-bit integers.  Null and
    empty texts are the one token ``end_id``.  Other columns are not used.
    """
    description = Path(tokenizer_path).read_text(encoding="utf-8")
    pieces = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        lambda b: _cut(b, description, end_id, capacity),
        "doc_id long, start long, length long, ids binary, doc_tokens long, slots long, worker long, number long",
    ).withColumn("ids_crc32", F.crc32("ids"))
    pieces = stored(pieces if keep_ids else pieces.drop("ids"), "pieces")
    counts = pieces.groupBy("worker", "slots").agg(F.count("*").alias("count"))
    by_class = Window.partitionBy("slots")
    starts = counts.select("worker", "slots", (F.sum("count").over(by_class.orderBy("worker")) - F.col("count")).alias("before"),
                           F.sum("count").over(by_class).alias("total"))
    # a few rows per worker: told so, Spark need not shuffle the pieces before it sees their size
    placed = pieces.join(F.broadcast(starts), ["worker", "slots"]).withColumn("number", F.col("before") + F.col("number"))
    full = F.expr("number < total - total % slots")
    columns = [*pieces.columns, "sequence_id"]
    filled = placed.where(full).withColumn("sequence_id", F.expr(f"(slots << 40) + number div slots")).select(columns)
    rest = placed.where(~full).withColumn("sequence_id", F.lit(0).cast("long")).select(columns)
    rest = rest.groupBy("sequence_id").applyInPandas(lambda p: _fit_rest(p, capacity), rest.schema)
    before = Window.partitionBy("sequence_id").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return (filled.union(rest).withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *(["ids"] if keep_ids else [])))
