"""Find and remove passages of test items in training texts.

The words of all items go into one suffix automaton: each of its states stands for the word
sequences that end at the same places of the items.  A training text is read word by word,
following the automaton and keeping the length of the longest match that ends at each word;
where it reaches the window, the matched words are leaked.  Texts don't move for this.

A task holds the automaton of one block of items, whose words are bounded by ``BLOCK_WORDS``;
a larger set of items is read in several passes over the texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
import re

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstage.session import stored

#: Runs of digits, letters a-z and all characters beyond ASCII.
_WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
#: Words of items in one automaton, about 100 MB.
BLOCK_WORDS = 200_000
#: Longer items are cut into passages of this many words, which overlap by a window.
PASSAGE_WORDS = 10_000
TEXTS_AT_ONCE = 200


def words_of(text: str | None) -> list[str]:
    """The words of ``text`` with A-Z in lower case."""
    return _WORD.findall(text.encode().lower().decode()) if text else []


class ItemAutomaton:
    """Suffix automaton of word sequences, with the items in which each window occurs.

    An item with fewer words than ``window`` is a window of its own."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window, self.ids = window, {}
        self.moves: list[dict[int, int]] = [{}]
        self.shorter, self.length = array("i", [-1]), array("i", [0])
        sequences = [(item, [self.ids.setdefault(w, len(self.ids)) for w in text.split(" ")]) for item, text in items]
        ends = []
        for _, sequence in sequences:
            last = 0
            for word in sequence:
                last = self._grown(last, word)
            ends.append(last)
        self.items: dict[int, set[str]] = {}
        short = array("b", bytes(len(self.moves)))
        for (item, sequence), end in zip(sequences, ends):
            if len(sequence) < window:
                self.items.setdefault(end, set()).add(item)
                short[end] = 1
        # For each state: the one on its way to the start that holds its last ``window``
        # words, and the next one that is a whole short item.
        self.windows, self.short = array("i", [-1]) * len(self.moves), array("i", [-1]) * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.length.__getitem__):
            before = self.shorter[state]
            if self.length[state] >= window:
                self.windows[state] = state if self.length[before] < window else self.windows[before]
            self.short[state] = state if short[state] else self.short[before]
        self.has_short = any(short)
        for item, sequence in sequences:
            state = 0
            for at, word in enumerate(sequence):
                state = self.moves[state][word]
                if at + 1 >= window:
                    self.items.setdefault(self.windows[state], set()).add(item)

    def _state(self, length: int, moves: dict[int, int], shorter: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.shorter.append(shorter)
        return len(self.moves) - 1

    def _split(self, state: int, word: int, to: int) -> int:
        """Part the sequences of ``to`` that continue ``state`` from its longer ones."""
        part = self._state(self.length[state] + 1, dict(self.moves[to]), self.shorter[to])
        self.shorter[to] = part
        while state >= 0 and self.moves[state].get(word) == to:
            self.moves[state][word] = part
            state = self.shorter[state]
        return part

    def _grown(self, last: int, word: int) -> int:
        """The state of the sequence of ``last`` followed by ``word``."""
        known = self.moves[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._state(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            to = self.moves[state][word]
            self.shorter[new] = to if self.length[to] == self.length[state] + 1 else self._split(state, word, to)
        return new

    def leaks(self, words: list[str]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans (first word, word behind) of ``words`` that windows cover, and the items they are from."""
        moves, shorter, length, window = self.moves, self.shorter, self.length, self.window
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        state = matched = 0

        def cover(start: int, end: int) -> None:
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))

        for at, word in enumerate(map(self.ids.get, words), 1):
            if word is None:
                state = matched = 0
                continue
            to = moves[state].get(word)
            while to is None and state:
                state = shorter[state]
                matched = length[state]
                to = moves[state].get(word)
            state, matched = to, matched + 1  # every known word continues the empty sequence
            if matched >= window:
                found.add(self.windows[state])
                cover(at - matched, at)
            if self.has_short:
                end = self.short[state if matched == length[state] else shorter[state]]
                while end > 0:
                    found.add(end)
                    cover(at - length[end], at)
                    end = self.short[shorter[end]]
        return spans, set().union(*map(self.items.__getitem__, found))


@lru_cache(maxsize=1)
def _automaton(block: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton(block.value, window)


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for item, text in zip(*(c.to_pylist() for c in batch.columns)):
            words = words_of(text)
            for at in range(0, max(len(words) - window + 1, min(len(words), 1)), PASSAGE_WORDS):
                part = words[at:at + PASSAGE_WORDS + window - 1]
                rows.append((item, " ".join(part), len(part)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["item", "words", "n"])


def _read(batches: Iterator[pa.RecordBatch], block: Broadcast, window: int) -> Iterator[pa.RecordBatch]:
    automaton = _automaton(block, window)
    kinds = (pa.binary(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.list_(pa.string()))
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            part, rows = batch.slice(at, TEXTS_AT_ONCE), []
            for text in part.column("text").to_pylist():
                words = words_of(text)
                spans, items = automaton.leaks(words)
                rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(items)))
            columns = [part.column("doc_id"), part.column("text_key"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds[1:]))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_key", "n_words", "spans", "items"])


def _text_key(column: str) -> Column:
    return F.md5(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of ``items`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A window is ``window`` words in a row of an item, or all words of a shorter item.
    Returns one row per document: ``doc_id``, ``text_key`` (MD5 of the text), ``n_words``,
    ``n_hit`` (words within any occurrence of a window), ``spans`` of such words (``start``,
    ``end`` behind the last; they may overlap) and the sorted ``items`` they are from.  Null
    and empty texts have no words; repeated documents are repeated in the result, repeated
    items count once; without items nothing is hit.  Other columns are not used.
    """
    spark = docs.sparkSession
    passages = stored(items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        lambda b: _passages(b, window), "item string, words string, n long"), "items")
    blocks = max(1, -(-(passages.agg(F.sum("n")).first()[0] or 0) // block_words))
    texts = docs.select("doc_id", _text_key("text").alias("text_key"), F.col("text").cast("string").alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    found = None
    for k in range(blocks):
        chosen = passages.where(F.expr(f"pmod(xxhash64(item, words), {blocks}) = {k}")).select("item", "words")
        block = spark.sparkContext.broadcast([tuple(r) for r in chosen.collect()])
        one = texts.mapInArrow(lambda b, block=block: _read(b, block, window),
                               f"doc_id {kind}, text_key string, n_words long, spans array<struct<start: long, end: long>>, items array<string>")
        found = one if found is None else found.union(one)
    if blocks > 1:
        found = (found.groupBy("doc_id", "text_key", "n_words")
                 .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.count("*").alias("rows"))
                 .withColumn("copy", F.explode(F.expr(f"sequence(1, rows div {blocks})"))))
    hit = F.expr("aggregate(spans, struct(0L AS n, 0L AS end), (a, s) -> struct(a.n + greatest(0L, s.end - greatest(s.start, a.end)) AS n, greatest(a.end, s.end) AS end), a -> a.n)")
    return found.select("doc_id", "text_key", "n_words", hit.alias("n_hit"), "spans", "items")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and what stands between them."""
    places, kept, at = [m.span() for m in _WORD.finditer(text.encode().lower().decode())], [], 0
    for start, end in spans:
        if places[end - 1][1] > at:
            kept.append(text[at:places[start][0]])
            at = places[end - 1][1]
    return "".join([*kept, text[at:]])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = [t if not s else cut_words(t, [(x["start"], x["end"]) for x in s])
                 for t, s in zip(batch.column(at).to_pylist(), batch.column("__spans").to_pylist())]
        yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["__spans"])


def remove_leaks(docs: DataFrame, leaks: DataFrame, most_covered: float = 0.5, least_words: int = 10) -> DataFrame:
    """``docs`` without the passages that ``find_leaks`` found in them.

    Spans of fewer than ``least_words`` words stay.  A document goes whole if more than the
    share ``most_covered`` of its words is leaked.  All columns of ``docs`` are returned.
    """
    hit = leaks.where("n_hit > 0").dropDuplicates(["doc_id", "text_key"]).select(
        F.col("doc_id").alias("__doc"), F.col("text_key").alias("__key"), (F.col("n_hit") > most_covered * F.col("n_words")).alias("__whole"),
        F.filter("spans", lambda s: s["end"] - s["start"] >= least_words).alias("__spans"))
    joined = docs.join(hit, F.col("doc_id").eqNullSafe(F.col("__doc")) & (_text_key("text") == F.col("__key")), "left")
    kept = joined.where(~F.coalesce("__whole", F.lit(False))).select(*(docs[c] for c in docs.columns), "__spans")
    return kept.mapInArrow(_cut, docs.schema)
