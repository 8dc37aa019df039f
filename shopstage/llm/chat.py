"""Chat formatting of conversations whose turns hold text, images, audio and documents.

A turn is written as ``<|turn|>role``, a line break, its content and ``<|end|>``.  A visitor
flattens the typed parts of the content in order: text is escaped, any other part becomes a
placeholder such as ``<|image|>`` and is recorded with its reference and the number of tokens
it expands to.  Texts and roles can't forge control strings: a backslash is doubled and ``<|``
gets one inside, which reading back undoes.  Turns are formatted one by one and read back as
a sorted stream, so a very long conversation never has to fit into memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>"
#: Content of a turn; ``tokens`` is what an attachment expands to, 0 if unknown.
PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"
_TURN_TEXT = re.compile(r"<\|turn\|>([^\n]*)\n(.*)<\|end\|>", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\n" if m[1] == "n" else m[1], text) if "\\" in text else text


class ContentVisitor:
    """Flattens the parts of one turn; ``attachments`` lists what the placeholders stand for."""

    def __init__(self) -> None:
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> str:
        return getattr(self, f"visit_{part['type'] or 'text'}", self.visit_unknown)(part)

    def visit_text(self, part: dict) -> str:
        return escape(part["text"] or "")

    def _attach(self, part: dict) -> str:
        self.attachments.append({"type": part["type"], "ref": part["ref"], "tokens": part["tokens"] or 0})
        return f"<|{part['type']}|>"

    visit_image = visit_audio = visit_document = _attach

    def visit_unknown(self, part: dict) -> str:
        raise ValueError(f"unknown kind of content: {part['type']}")


_FORMATTED = ("conv_id long, turn long, role string, formatted string, loss_start long, loss_length long, "
              "attachments array<struct<type: string, ref: string, tokens: long>>, attachment_tokens long")


def _format(batches: Iterator[pa.RecordBatch], learned: frozenset[str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            role, visitor = row["role"] or "", ContentVisitor()
            content = "".join(visitor.visit(part) for part in row["parts"] or () if part)
            head = f"{TURN}{escape(role).replace('\n', '\\n')}\n"
            learn = role in learned
            rows.append({"conv_id": row["conv_id"], "turn": row["turn"], "role": role, "formatted": f"{head}{content}{END}",
                         "loss_start": len(head) if learn else None, "loss_length": len(content) if learn else 0,
                         "attachments": visitor.attachments, "attachment_tokens": sum(a["tokens"] for a in visitor.attachments)})
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def format_turns(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Format ``turns(conv_id, turn, role, parts)``, one row per turn as given.

    ``formatted`` holds the text; in order of ``turn`` the rows of a conversation give its
    whole text.  ``loss_start`` and ``loss_length`` mark the characters to learn from, the
    content of turns of ``learned_roles``.  ``attachments`` lists the parts behind the
    placeholders in order.  A null role or text counts as empty; an unknown part type fails.
    """
    attachment = pa.struct([("type", pa.string()), ("ref", pa.string()), ("tokens", pa.int64())])
    schema = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("formatted", pa.string()), ("loss_start", pa.int64()),
                        ("loss_length", pa.int64()), ("attachments", pa.list_(attachment)), ("attachment_tokens", pa.int64())])
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", F.col("parts").cast(PARTS).alias("parts"))
            .mapInArrow(lambda b: _format(b, frozenset(learned_roles), schema), _FORMATTED))


class _Reading:
    """What has been read of one conversation."""

    def __init__(self) -> None:
        self.turns = self.loss_chars = self.chars = 0
        self.all, self.loss = sha256(), sha256()

    def add(self, text: str, start: int | None, length: int) -> None:
        role, content = map(unescape, _TURN_TEXT.fullmatch(text).groups())
        self.turns += 1
        self.chars += len(text)
        self.all.update(f"{role}\n{content}\n".encode())
        if start is not None:
            learned = unescape(text[start:start + length])
            self.loss_chars += len(learned)
            self.loss.update(learned.encode())


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def done(found: list[tuple[int, _Reading]]) -> pa.RecordBatch:
        rows = [(conv, r.turns, r.all.hexdigest(), r.loss_chars, r.loss.hexdigest(), r.chars) for conv, r in found]
        types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    open_: list[tuple[int, _Reading]] = []
    for batch in batches:
        for conv, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if not open_ or open_[-1][0] != conv:
                open_.append((conv, _Reading()))
            open_[-1][1].add(*turn)
        if len(open_) > 1:
            yield done(open_[:-1])
            open_ = open_[-1:]
    if open_:
        yield done(open_)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and digest each conversation.

    Turns are taken in order of ``turn``, null first, then by role and text.  Returns
    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, content, line break per
    turn), ``loss_chars`` and ``loss_sha256`` of the unescaped text to learn from, and
    ``formatted_chars``.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "formatted")
            .select("conv_id", "formatted", "loss_start", "loss_length")
            .mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def text_parts(turns: DataFrame) -> DataFrame:
    """Turns with plain ``text`` as turns with one text part each."""
    part = F.struct(F.lit("text").alias("type"), F.col("text").alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens"))
    return turns.select("conv_id", "turn", "role", F.array(part).alias("parts"))
