"""Group the spelling variants of a corpus: words that are one edit apart.

Cut a word into two disjoint chunks: one edit damages one of them and leaves the other whole.
The damaged half is cut in two again, and again one chunk is left, until the damage lies in
a stretch of about three letters.  So a word gives one key for each such stretch, made of the
chunks around it.  A partner that is one letter longer gives the grams at the same places,
shifted by one behind the stretch.  Words that share a key are verified by their edit distance.
Keys hold nearly the whole word, so few words share one, however common their halves are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstage.session import stored

#: Different words that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 200_000
#: Texts that are taken out of a batch together.
TEXTS_AT_ONCE = 200


def _count_words(batches: Iterator[pa.RecordBatch], least_length: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    long_runs = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_length)  # a match takes the whole run

    def passed_on() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])
        counts.clear()
        return rows

    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            for text in batch.column(0).slice(at, TEXTS_AT_ONCE).to_pylist():
                if text:  # lower() of bytes changes A-Z only
                    counts.update(long_runs.findall(text.encode().lower().decode()))
            if len(counts) > COUNTED_AT_ONCE:
                yield passed_on()
    yield passed_on()


def word_counts(docs: DataFrame, least_length: int = 7, least_count: int = 2, text_column: str = "text") -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all texts.

    Words are whole runs of Latin letters with A-Z in lower case.  Null texts have none."""
    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(lambda b: _count_words(b, least_length), "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _keyed(words: DataFrame, longer: bool) -> DataFrame:
    """A row for each stretch of each word, with the key of what lies around it.

    With ``longer`` the stretches are those of words that are one letter shorter."""
    return (words.withColumn("size", F.char_length("word") - int(longer))
            .withColumn("parts", F.expr("CASE WHEN size <= 12 THEN 4 WHEN size <= 24 THEN 8 ELSE 16 END"))
            .withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
            .withColumn("start", F.expr("size * part div parts").cast("int"))
            .withColumn("rest", F.expr(f"size * (part + 1) div parts + {int(longer)}").cast("int"))
            .select(F.expr("xxhash64(size, start, left(word, start), substr(word, rest + 1))").alias("key"), "word", "n", "start", F.lit(longer).alias("longer")))


def near_words(words: DataFrame, least_length: int = 7) -> DataFrame:
    """Each pair of ``words`` (``word``, ``n``) that one inserted, deleted or replaced letter
    turns into each other, once: ``a``, ``a_n``, ``b``, ``b_n``."""
    a = _keyed(words, False)
    b = a.union(_keyed(words.where(F.char_length("word") > least_length), True))
    a = a.select("key", F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("start"))
    b = b.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"), "longer")
    # A letter inserted next to its equal fits several stretches; only the first of them counts.
    first = F.expr("CASE WHEN longer THEN start = 0 OR substr(a, start + 1) <> substr(b, start + 2) ELSE a < b END")
    return a.join(b, (a["key"] == b["key"]) & first & (F.expr("levenshtein(a, b, 1)") == 1)).select("a", "a_n", "b", "b_n")


def spelling_variants(docs: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10, text_column: str = "text") -> DataFrame:
    """The words of all texts with the more common form that each is a variant of.

    Returns one row per ``word`` of at least ``least_length`` letters and ``least_count``
    occurrences ``n``: ``n_near`` words are one edit away; ``form`` is the most common of
    them (of equals the first in code-point order) if it occurs at least ``times`` as often,
    with its count ``form_n``, else null; ``root`` is where following the forms ends, the
    word itself if it has none.  Repeated texts count again, null and empty ones have no
    words, an empty table gives no rows.  Other columns are not used.
    """
    words = stored(word_counts(docs, least_length, least_count, text_column), "words")
    pairs = near_words(words, least_length)
    sides = F.array(F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("order"), F.col("b").alias("near")).alias("near")),
                    F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("order"), F.col("a").alias("near")).alias("near")))
    near = (pairs.select(F.inline(sides)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best")))
    common = -F.col("best.order") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.order")).alias("form_n")), "variants")
    # Every form is ``times`` as common as its variant, which bounds the number of steps to the root.
    most = found.agg(F.max("n")).first()[0] or 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, max(times, 2)) + 1)))):
        step = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(step, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
