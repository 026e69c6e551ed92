"""Chat formatting: conversations rebuilt from their event log and rendered with a loss mask.

An event concerns one turn of one conversation:

* ``message``     opens a message with a role and a text,
* ``delta``       appends streamed text to the turn's latest message,
* ``edit``        replaces that message's text,
* ``regenerate``  empties that message for a new answer and drops every later
  turn written so far, because it answered the old one.

Events are dealt out by conversation, sorted by turn and sequence number and
folded one by one.  The fold holds one message at a time, so the length of a
conversation doesn't matter.

A rendered turn is ``<|im_start|>role``, a line end, the text, ``<|im_end|>``
and a line end.  ``<|`` inside a text or role becomes ``<\\|``, with one more
backslash where there are some already, so no text can forge a turn and the
step can be undone.  Each rendered turn comes with the span of the assistant's
text, which the loss covers.

Null texts and roles are empty; null events count as ``message``.  Repeated
``message`` events of one turn stay separate messages in the order of role and
text.  A ``delta``, ``edit`` or ``regenerate`` without a message opens one.
Rows without a conversation id form one conversation with a null id.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LINE, LINE_MARK = "\n", "<|n|>"  # a line end inside a role
RENDERED = "conv_id long, position long, role string, formatted string, loss_start int, loss_end int"


def escaped(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and the span of its text in it, empty unless the assistant wrote it."""
    head = f"{START}{escaped(role).replace(LINE, LINE_MARK)}\n"
    body = escaped(text)
    end = len(head) + (len(body) if role == "assistant" else 0)
    return f"{head}{body}{END}\n", len(head), end


def parse(formatted: str) -> tuple[str, str]:
    """Role and text of one formatted turn."""
    head, _, body = formatted.removeprefix(START).partition("\n")
    return unescaped(head.replace(LINE_MARK, LINE)), unescaped(body.removesuffix(f"{END}\n"))


@dataclass
class _Fold:
    """Folds the events of sorted conversations into messages."""

    conversation: object = None
    begun: bool = False
    position: int = 0
    cut: int | None = None  # latest regeneration at an earlier turn, by sequence number
    later: int | None = None  # latest regeneration at this turn
    turn: int | None = None
    role: str = ""
    text: list[str] = field(default_factory=list)
    opened: int | None = None  # sequence number of the open message's last opening

    def close(self) -> Iterator[tuple]:
        if self.opened is not None:
            formatted, start, end = render(self.role, "".join(self.text))
            yield self.conversation, self.position, self.role, formatted, start, end
            self.position += 1
        self.opened, self.role, self.text = None, "", []

    def add(self, conversation, turn, sequence, event, role, text) -> Iterator[tuple]:
        if not self.begun or conversation != self.conversation:
            yield from self.close()
            self.conversation, self.begun, self.position = conversation, True, 0
            self.cut, self.turn, self.later = None, None, None
        if turn != self.turn:
            yield from self.close()
            self.cut = max((x for x in (self.cut, self.later) if x is not None), default=None)
            self.turn, self.later = turn, None
        if self.cut is not None and (sequence or 0) < self.cut:
            return  # written before an earlier turn was generated anew
        if event == "message" or self.opened is None:
            yield from self.close()
            self.opened, self.role, self.text = sequence or 0, role or "", []
        if event in ("edit", "regenerate"):
            self.text = []
        if event == "regenerate":
            self.later = max(self.later or 0, sequence or 0)
        self.text.append(text or "")


def formatted_turns(events: DataFrame) -> DataFrame:
    """One row per final turn of ``events(conv_id, turn, seq, event, role, text)``, numbered from 0.

    Joined by ``position``, the rows' ``formatted`` texts are the conversation;
    ``loss_start`` and ``loss_end`` are code points within the row's text.
    """
    fields = ["conv_id", "turn", "seq", "event", "role", "text"]
    events = events.select(*fields).fillna({"event": "message"})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold, rows = _Fold(), []
        for batch in batches:
            for event in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += fold.add(*event)
            yield _batch(rows)
            rows = []
        yield _batch([*fold.close()])

    return (events.repartition("conv_id").sortWithinPartitions(*fields)
            .mapInArrow(run, RENDERED))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32()]
    columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                      names=["conv_id", "position", "role", "formatted", "loss_start", "loss_end"])


def read_back(turns: DataFrame) -> DataFrame:
    """Digests of each conversation, parsed from its formatted turns and loss spans.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def row() -> list[tuple]:
            return [(now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])] if state else []

        for batch in batches:
            rows = []
            for conversation, formatted, start, end in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conversation != now:
                    rows += row()
                    now, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text = parse(formatted)
                learned = unescaped(formatted[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += len(formatted)
            yield digest_batch(rows)
        yield digest_batch(row())

    def digest_batch(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
            names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "formatted", "loss_start", "loss_end")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))


def message_events(conversations: DataFrame) -> DataFrame:
    """The rows of a ``conversations`` table as complete messages in the order of their turns."""
    return conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("event"),
                                "role", "text")
