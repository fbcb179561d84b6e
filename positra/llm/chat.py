"""Formats conversations as training text that can be read back without loss.

A turn is written ``<s>[role]\\n text </s>\\n`` (without the spaces), the turns of a
conversation one after another. Control strings inside a text are quoted by a backslash
after their first character, one more if they have some already. Every turn is
read again right after it is written; as long as the reader doesn't get the source back,
or a control string shows, one more kind of control string is quoted.

The loss mask covers the texts of assistants. Conversations pass through the tasks turn by turn,
so memory is bounded for any length: a very long one comes out in several parts, cut between turns.

Defined results: a null role or text counts as empty; turns are ordered by turn number (null
first), then role and text, and repeated rows stay; rows without a conversation id form one
conversation; an empty table gives an empty result; other columns are not used.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, ROLE_END, END = "<s>[", "]\n", "</s>"
PART_CHARS = 4_000_000
FORMATTED = "conv_id long, part int, text string, loss array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Turn:
    """A turn as read from formatted text; its text lies, still quoted, from ``start`` to ``end``."""

    role: str
    text: str
    start: int
    end: int


class Template:
    """Writes turns and reads them back. ``reserved`` has further strings that texts must not show."""

    def __init__(self, reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")):
        self.controls = (END, ROLE_END, *reserved)
        self._quotable = {c: re.compile(f"{re.escape(c[0])}(\\\\*){re.escape(c[1:])}") for c in self.controls}
        self._quoted = re.compile("|".join(f"{re.escape(c[0])}\\\\+{re.escape(c[1:])}" for c in self.controls))

    def unquote(self, text: str) -> str:
        return self._quoted.sub(lambda m: m[0].replace("\\", "", 1), text) if "\\" in text else text

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """The formatted turn and where its text lies in it."""
        head, body = role, text
        for control in (None, *self.controls):
            if control:
                quote = self._quotable[control]
                head, body = (quote.sub(lambda m: m[0][0] + "\\" + m[0][1:], part) for part in (head, body))
            start = len(START) + len(head) + len(ROLE_END)
            out = f"{START}{head}{ROLE_END}{body}{END}\n"
            if not any(c in head or c in body for c in self.controls):
                if self.read(out) == [Turn(role, text, start, start + len(body))]:
                    return out, start, start + len(body)
        raise ValueError("a turn can't be written so that it reads back the same")

    def read(self, text: str) -> list[Turn]:
        """The turns of a formatted text; anything else between them is an error."""
        turns, at = [], 0
        while at < len(text):
            head, end = text.find(ROLE_END, at), text.find(END + "\n", at)
            if not text.startswith(START, at) or head < 0 or end < head + len(ROLE_END):
                raise ValueError(f"no turn at character {at}")
            start = head + len(ROLE_END)
            turns.append(Turn(self.unquote(text[at + len(START) : head]), self.unquote(text[start:end]), start, end))
            at = end + len(END) + 1
        return turns


def formatted(turns: DataFrame, template: Template | None = None, part_chars: int = PART_CHARS) -> DataFrame:
    """Conversations of ``turns`` (conv_id, turn, role, text) as text, with the spans of the
    loss mask in characters. The parts of a conversation follow one another in one partition."""
    template = template or Template()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, part, size, texts, loss = None, 0, 0, [], []
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if texts and (conv_id != conversation or size >= part_chars):
                    done.append((conversation, part, "".join(texts), loss))
                    part, size, texts, loss = (part + 1 if conv_id == conversation else 0), 0, [], []
                conversation = conv_id
                out, start, end = template.write(role, text)
                if role == "assistant":
                    loss.append({"start": size + start, "end": size + end})
                texts.append(out)
                size += len(out)
            yield _frame(done, ["conv_id", "part", "text", "loss"])
        if texts:
            yield _frame([(conversation, part, "".join(texts), loss)], ["conv_id", "part", "text", "loss"])

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")],
    )
    return (
        rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(write, FORMATTED)
    )


def _frame(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=names)
    return frame.astype({"conv_id": "Int64"})


def summaries(texts: DataFrame, template: Template | None = None) -> DataFrame:
    """What reading the result of :func:`formatted` gives back, one row for each conversation:
    the turns and the text under the loss mask as digests, with their counts."""
    template = template or Template()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, counts, turns, loss = None, None, None, None

        def row() -> tuple:
            return conversation, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]

        for batch in batches:
            done = []
            for conv_id, part, text, spans in zip(batch["conv_id"], batch["part"], batch["text"], batch["loss"]):
                if part == 0:
                    if counts:
                        done.append(row())
                    conversation = None if pd.isna(conv_id) else int(conv_id)
                    counts, turns, loss = [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                for turn in template.read(text):
                    turns.update(f"{turn.role}\n{turn.text}\n".encode())
                    counts[0] += 1
                for span in spans:
                    masked = template.unquote(text[span["start"] : span["end"]])
                    loss.update(masked.encode())
                    counts[1] += len(masked)
                counts[2] += len(text)
            yield _frame(done, names)
        if counts:
            yield _frame([row()], names)

    return texts.mapInPandas(
        read,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def conversation_summaries(turns: DataFrame) -> DataFrame:
    """Formats all conversations and sums up what reads back from the formatted text."""
    return summaries(formatted(turns))
