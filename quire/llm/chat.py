r"""Rebuild conversations from event logs and format them for training.

A chat service logs what happens to each message: pieces of text as they stream
in, edits, and regenerated answers. `final_messages` folds these events into
the messages as last seen; `formatted` renders them with a template that marks
every turn. Control strings inside a text get a backslash after their first
character (`<|end|>` becomes `<\|end|>`; one that already has backslashes gets
one more), so no text can forge a turn, and `read_back` restores it exactly.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the first character of a control string: this template's own
#: marks and those of other common templates.
_REST = r"\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
_ESCAPE = rf"([<\[])(\\*)(?={_REST})"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_REST})")
_MESSAGE = re.compile(r"<\|start\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def final_messages(events: DataFrame) -> DataFrame:
    """`(conv_id, turn, message, role, text)`: every message after its last event.

    `events` holds `(conv_id, turn, message, seq, role, kind, text)`, in any order.
    `message` tells messages of one turn apart. Events of a message apply in order of
    `seq`: `delta` appends its text, `edit` replaces the text so far, and
    `regenerate` starts over with its text. An event that was logged twice
    counts once. Null texts and roles count as empty; the role is that of the
    message's first event. Events are spread by message, so a conversation of
    any length is folded by many tasks.
    """
    clean = events.select(
        "conv_id", "turn", "message",
        F.struct("seq", (F.col("kind") != "delta").alias("resets"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role")).alias("e"),
    )
    log = F.array_sort(F.collect_set("e"))
    folded = clean.groupBy("conv_id", "turn", "message").agg(log.alias("log"))
    last = F.coalesce(F.array_max(F.transform(F.filter("log", lambda e: e.resets), lambda e: e.seq)), F.col("log")[0].seq)
    kept = F.filter("log", lambda e: e.seq >= last)
    return folded.select("conv_id", "turn", "message", F.col("log")[0].role.alias("role"), F.array_join(F.transform(kept, lambda e: e.text), "").alias("text"))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def formatted(messages: DataFrame) -> DataFrame:
    """Add `formatted`, the message in the template, and `loss`, whether to train on its text.

    A conversation's training text is its formatted messages by turn and
    message, joined with nothing between. The loss covers what assistants say,
    without the marks around it.
    """
    shown = F.concat(F.lit("<|start|>"), _escaped(F.col("role")), F.lit("<|text|>"), _escaped(F.col("text")), F.lit("<|end|>"))
    return messages.select("conv_id", "turn", "message", shown.alias("formatted"), (F.col("role") == "assistant").alias("loss"))


def read_back(formatted_text: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(_UNESCAPE.sub(r"\1\2", r), _UNESCAPE.sub(r"\1\2", t)) for r, t in _MESSAGE.findall(formatted_text)]


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Per conversation, digests of what its formatted messages say when read back.

    Returns `(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)`. A conversation's rows are sorted and streamed through
    one running digest, so a task holds one batch, however long the
    conversation. A null `turn` sorts first.
    """

    def run(batches):
        current, state = None, None
        for batch in batches:
            done = []
            for conv, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv != current:
                    if state:
                        done.append(_digest(current, state))
                    current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[4] += len(text)
                for role, said in read_back(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                    if loss:
                        state[2] += len(said)
                        state[3].update(said.encode())
            if done:
                yield _batch(done)
        if state:
            yield _batch([_digest(current, state)])

    ordered = messages.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "message")
    return ordered.select("conv_id", "formatted", "loss").mapInArrow(run, _DIGESTS)


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digest(conv: int, state: list) -> tuple:
    return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [f.split()[0] for f in _DIGESTS.split(", ")])
