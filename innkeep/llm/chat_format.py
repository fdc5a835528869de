"""Writes conversations in a chat template, with attachments and a loss mask, and reads them back.

The content of a turn is a list of typed parts.  A visitor flattens them in order: text
stays text, and an image, a sound or a document leaves a placeholder.  For each placeholder it
notes what it refers to and how many tokens a model puts in its place.

Control strings inside texts are escaped, so a text can neither end its turn nor start one.
The escape is reversible: behind the first character of a control string it adds a
backslash, also to one that has backslashes there already.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.operators.admission import ship_package

PARTS = "array<struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>>"
_ATTACHMENT = pa.struct([
    ("turn", pa.int64()), ("type", pa.string()), ("ref", pa.string()), ("start", pa.int64()), ("tokens", pa.int64()),
])
_SPAN = pa.struct([("start", pa.int64()), ("length", pa.int64())])
_FORMATTED = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("formatted", pa.string()), ("loss", pa.list_(_SPAN)),
    ("attachments", pa.list_(_ATTACHMENT)), ("expanded_tokens", pa.int64()),
])
_FORMATTED_SQL = (
    "conv_id long, n_turns long, formatted string, loss array<struct<start: long, length: long>>, "
    "attachments array<struct<turn: long, type: string, ref: string, start: long, tokens: long>>, expanded_tokens long"
)
_READ = pa.schema([
    ("conv_id", pa.int64()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
    ("loss_text", pa.string()), ("formatted_chars", pa.int64()),
])
_READ_SQL = "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"


class ChatTemplate(NamedTuple):
    """The marks around a turn, the placeholders, and other strings that some model takes for controls."""

    start: str = "<|im_start|>"
    after_role: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|startoftext|>")
    learnt_role: str = "assistant"


class TokenCosts(NamedTuple):
    """How many tokens take the place of an attachment."""

    image_patch: int = 28          # side of the square that becomes one token
    audio_per_second: float = 25.0
    document_per_page: int = 1024


class Escape:
    """Marks control strings inside texts, and takes the marks away again."""

    def __init__(self, template: ChatTemplate):
        controls = [*template[:6], *template.others]
        for one in controls:
            inside = (two for two in controls for i in range(1, len(one)) if one[i:].startswith(two) or two.startswith(one[i:]))
            if len(one) < 2 or "\\" in one or any(inside):
                raise ValueError(f"{one!r} is too short, holds a backslash or overlaps with another control string")
        # Each pattern begins with a plain character, which lets the search skip to the next one.
        inner = [(re.escape(c[0]), re.escape(c[1:])) for c in controls]
        self._plain = re.compile("|".join(rf"{first}(?=\\*{rest})" for first, rest in inner))
        self._marked = re.compile("|".join(rf"{first}\\(?=\\*{rest})" for first, rest in inner))

    def add(self, text: str) -> str:
        return self._plain.sub(lambda found: found[0] + "\\", text)

    def remove(self, text: str) -> str:
        return self._marked.sub(lambda found: found[0][:-1], text)


class PartVisitor:
    """Flattens the parts of one conversation; `pieces` is its text so far.

    Neighbouring text parts are escaped together, as a control string may lie across them.
    """

    def __init__(self, template: ChatTemplate, costs: TokenCosts, escape: Escape):
        self.template, self.costs, self.escape = template, costs, escape
        self.pieces, self.length, self.turns, self.loss, self.attachments = [], 0, 0, [], []
        self.open_text = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit_turn(self, role: str, parts: list[dict]) -> None:
        self.write(self.template.start + self.escape.add(role) + self.template.after_role)
        start = self.length
        for part in parts:
            self.visitors.get(part["type"], PartVisitor.visit_text)(self, part)
        self._close_text()
        if role == self.template.learnt_role:
            self.loss.append({"start": start, "length": self.length - start})
        self.write(self.template.end)
        self.turns += 1

    def visit_text(self, part: dict) -> None:
        self.open_text.append(part["text"] or "")

    def _close_text(self) -> None:
        self.write(self.escape.add("".join(self.open_text)))
        self.open_text = []

    def visit_image(self, part: dict) -> None:
        side = self.costs.image_patch
        self._attach(part, self.template.image, -(-(part["width"] or 0) // side) * -(-(part["height"] or 0) // side))

    def visit_audio(self, part: dict) -> None:
        self._attach(part, self.template.audio, round((part["seconds"] or 0) * self.costs.audio_per_second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, self.template.document, (part["pages"] or 0) * self.costs.document_per_page)

    visitors = {"text": visit_text, "image": visit_image, "audio": visit_audio, "document": visit_document}

    def _attach(self, part: dict, placeholder: str, tokens: int) -> None:
        self._close_text()
        self.attachments.append({"turn": self.turns, "type": part["type"], "ref": part["ref"], "start": self.length, "tokens": tokens})
        self.write(placeholder)

    def row(self, conv_id: int | None) -> dict:
        return {
            "conv_id": conv_id, "n_turns": self.turns, "formatted": "".join(self.pieces), "loss": self.loss,
            "attachments": self.attachments, "expanded_tokens": sum(a["tokens"] for a in self.attachments),
        }


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate(), costs: TokenCosts = TokenCosts()) -> DataFrame:
    """One row per conversation: its text in the template, the spans to learn from, and its attachments.

    `turns` has conv_id, turn, role and either text or `parts` (see PARTS); where both are
    there, the text comes first.  Other columns are ignored.  Turns are ordered by `turn`, null
    first, then by role and text; repeated rows all count.  A null role or text is empty, a part
    of unknown type counts as text, and unknown sizes as 0 tokens.  Rows without a conv_id are
    conversations of one turn each.  An empty table gives an empty result.

    `loss` covers what the assistant wrote, without the marks.  Starts and lengths count
    characters.  One conversation must fit in a row.
    """
    ship_package()
    with_parts = "parts" in turns.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape = Escape(template)
        current, visitor = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if visitor is None or row["conv_id"] != current or current is None:
                    if visitor is not None:
                        done.append(visitor.row(current))
                    current, visitor = row["conv_id"], PartVisitor(template, costs, escape)
                written = [{"type": "text", "text": row["text"]}] if row["text"] else []
                visitor.visit_turn(row["role"] or "", written + (row.get("parts") or []))
            yield pa.RecordBatch.from_pylist(done, schema=_FORMATTED)
        if visitor is not None:
            yield pa.RecordBatch.from_pylist([visitor.row(current)], schema=_FORMATTED)

    text = F.col("text") if "text" in turns.columns else F.lit(None)
    columns = [F.col("conv_id").cast("long").alias("conv_id"), "turn", F.col("role").cast("string").alias("role"), text.cast("string").alias("text")]
    rows = turns.select(*columns, *([F.col("parts").cast(PARTS).alias("parts")] if with_parts else []))
    place = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text")).otherwise(F.xxhash64("conv_id"))
    ordered = rows.repartition(place).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.drop("turn").mapInArrow(run, _FORMATTED_SQL)


def read_conversations(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Takes formatted conversations apart again: their turns, and all text under the loss mask."""
    ship_package()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escape = Escape(template)
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = [t.removeprefix(template.start).split(template.after_role, 1) for t in text.split(template.end)[:-1]]
                rows.append({
                    "conv_id": row["conv_id"], "turns": [{"role": escape.remove(r), "text": escape.remove(t)} for r, t in turns],
                    "loss_text": "".join(escape.remove(text[s["start"] : s["start"] + s["length"]]) for s in row["loss"]),
                    "formatted_chars": len(text),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=_READ)

    return formatted.select("conv_id", "formatted", "loss").mapInArrow(run, _READ_SQL)


def conversation_digests(read: DataFrame) -> DataFrame:
    """Digests of the turns and of the learnt text of conversations that were read back."""
    turn = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turn, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
