r"""Conversations rebuilt from their event logs and formatted as training text with a loss mask.

A log holds rows ``(conv_id, seq, kind, turn, role, text)``. Sorted by ``seq``, its events are:

* ``message``: a whole message, behind any that already stand at this turn;
* ``delta``: more text for the last message at this turn, which it begins if there is none;
* ``edit``: a new text for that message;
* ``regenerate``: this turn and all later ones are dropped, to be written anew.

Formatted text marks turns by control strings::

    [INST]a user's text[/INST]<s>an assistant's text</s>[ROLE]another role[INST]its text[/INST]

A control string inside a role or text gets a backslash behind its first character, and one more if
it already has some, so the text can be read back exactly. The loss mask covers assistants' texts.

Logs are folded, and text is formatted, in parts of 256 turns, so that a very long conversation is
spread over tasks. Rows without a turn come last. Null roles and texts count as empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_TURNS = 256
NO_TURN = 2 ** 63 - 1

_CONTROL = re.compile(r"([\[<])(\\*)(/?INST\]|ROLE\]|/?s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|ROLE\]|/?s>)")
_TURN = re.compile(r"(?:\[ROLE\](?P<role>.*?))?\[INST\](?P<text>.*?)\[/INST\]|<s>(?P<said>.*?)</s>", re.DOTALL)

FORMATTED = "conv_id long, part long, formatted string, loss array<struct<start: int, length: int>>"
SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """``text`` without control strings."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def fold(events: Iterator[tuple[str, int, str, str]]) -> list[tuple[str, str]]:
    """The final ``(role, text)`` of each message, from ``(kind, turn, role, text)`` in order of their sequence."""
    turns: dict[int, list[list]] = {}
    for kind, turn, role, text in events:
        if kind == "regenerate":
            turns = {each: messages for each, messages in turns.items() if each < turn}
            continue
        messages = turns.setdefault(turn, [])
        if kind == "message" or not messages:
            messages.append([role, [text]])
        elif kind == "edit":
            messages[-1][1] = [text]
        else:
            messages[-1][1].append(text)
    return [(role, "".join(texts)) for turn in sorted(turns) for role, texts in turns[turn]]


def render(messages: list[tuple[str, str]]) -> tuple[str, list[dict[str, int]]]:
    """Formatted text, and where in it the assistants' texts lie."""
    written, loss, at = [], [], 0
    for role, text in messages:
        text = escape(text)
        if role == "assistant":
            loss.append({"start": at + len("<s>"), "length": len(text)})
            turn = f"<s>{text}</s>"
        else:
            turn = f"[INST]{text}[/INST]" if role == "user" else f"[ROLE]{escape(role)}[INST]{text}[/INST]"
        written.append(turn)
        at += len(turn)
    return "".join(written), loss


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` of each turn of a formatted text."""
    found = []
    for turn in _TURN.finditer(formatted):
        if turn["said"] is not None:
            found.append(("assistant", unescape(turn["said"])))
        else:
            found.append(("user" if turn["role"] is None else unescape(turn["role"]), unescape(turn["text"])))
    return found


def _by_key(batches: Iterator[pa.RecordBatch], *key: str) -> Iterator[tuple[tuple, Iterator[dict]]]:
    """The rows of each key, from batches sorted by key; at most one batch is held."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)
    while row is not None:
        own = tuple(row[name] for name in key)

        def same_key():
            nonlocal row
            while row is not None and tuple(row[name] for name in key) == own:
                yield row
                row = next(rows, None)

        yield own, same_key()


def format_conversations(log: DataFrame) -> DataFrame:
    """``FORMATTED``: the final messages of each conversation as text, with its loss mask, in parts."""
    events = log.select("conv_id", "seq", "kind", F.coalesce("turn", F.lit(NO_TURN)).alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    events = events.withColumn("part", F.floor(F.col("turn") / PART_TURNS))
    # A regeneration also drops what earlier events wrote in all later parts.
    restarts = (events.groupBy("conv_id", "part").agg(F.max(F.when(F.col("kind") == "regenerate", F.col("seq"))).alias("last")))
    earlier_parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    restarts = (restarts.withColumn("dropped", F.max("last").over(earlier_parts)).where("dropped is not null")
                .select(F.col("conv_id").alias("_conv"), F.col("part").alias("_part"), "dropped"))
    live = events.join(restarts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("part") == F.col("_part"))
                       & (F.col("seq") <= F.col("dropped")), "left_anti")

    def run(batches):
        for (conv_id, part), rows in _by_key(batches, "conv_id", "part"):
            text, loss = render(fold((row["kind"], row["turn"], row["role"], row["text"]) for row in rows))
            yield pa.RecordBatch.from_pydict(
                {"conv_id": [conv_id], "part": [part], "formatted": [text], "loss": [loss]},
                pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("formatted", pa.string()),
                           ("loss", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))]))

    return (live.repartition("conv_id", "part")
            .sortWithinPartitions("conv_id", "part", F.asc_nulls_last("seq"), "turn", "role", "text").mapInArrow(run, FORMATTED))


def whole_messages(rows: DataFrame) -> DataFrame:
    """The log of finished conversations ``(conv_id, turn, role, text)``: one ``message`` per row, in order of turn."""
    return rows.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text")


def summarise(formatted: DataFrame) -> DataFrame:
    """``SUMMARY`` of each conversation, read back from its formatted text and loss mask.

    ``turns_sha256`` is the digest of each turn's role and text, a line break behind both, and
    ``loss_sha256`` that of the text under the mask. A digest needs a conversation's turns in order,
    so one task reads all its parts, one after another.
    """
    def run(batches):
        for (conv_id,), parts in _by_key(batches, "conv_id"):
            turns, loss, n_turns, loss_chars, chars = sha256(), sha256(), 0, 0, 0
            for part in parts:
                text = part["formatted"]
                for role, said in parse(text):
                    turns.update(f"{role}\n{said}\n".encode())
                    n_turns += 1
                for span in part["loss"]:
                    learnt = unescape(text[span["start"]:span["start"] + span["length"]])
                    loss.update(learnt.encode())
                    loss_chars += len(learnt)
                chars += len(text)
            yield pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conv_id], pa.int64()), "n_turns": [n_turns], "turns_sha256": [turns.hexdigest()],
                "loss_chars": [loss_chars], "loss_sha256": [loss.hexdigest()], "formatted_chars": [chars]})

    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, SUMMARY)
