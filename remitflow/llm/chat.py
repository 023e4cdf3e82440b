"""Rebuild conversations from event logs and format them for training.

A log holds what happened in a conversation in the order of ``seq``:

``message``     a whole message (also if ``event`` is null)
``delta``       more text of the streamed message; opens one if the role changes
``edit``        a new text for message number ``target``; what followed it is gone
``regenerate``  the last message is discarded and its role starts again, empty

The final messages are rendered as ``<turn ROLE>TEXT</turn>`` lines. A backslash
in a text is doubled, and one is put before any ``<`` that would read as a turn
mark, so every text can be read back exactly. ``loss`` lists the places of the
assistant's texts, the only ones that a model is trained to write.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = re.compile(r"\\|<(?=/?turn)")
ROLE_MARK = re.compile(r"[\\<>]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*)>((?:[^\\<]|\\.|<(?!/?turn))*)</turn>\n", re.DOTALL)
LEARNED_ROLE = "assistant"

CHAT_SCHEMA = "conv_id bigint, text string, loss array<struct<start:bigint,end:bigint>>"
CHAT_TYPES = [pa.int64(), pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]


class Message(NamedTuple):
    """One final message; null role and text are empty."""

    role: str
    text: str


def fold(messages: list[list], event: str | None, role: str | None, text: str | None,
         target: int | None) -> None:
    """Apply one event to the ``[role, text parts]`` pairs so far."""
    role, text = role or "", text or ""
    if event == "delta" and messages and messages[-1][0] == role:
        messages[-1][1].append(text)
    elif event == "edit" and target is not None and 0 <= target < len(messages):
        del messages[target + 1:]
        messages[target][1] = [text]
    elif event == "regenerate" and messages:
        messages[-1][1] = []
    elif event not in ("edit", "regenerate"):
        messages.append([role, [text]])


def escape(text: str) -> str:
    """Make a text safe between turn marks."""
    return MARK.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return ESCAPED.sub(r"\1", text)


def render(messages: Iterable[Message]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the places of the assistant's texts."""
    parts, loss, size = [], [], 0
    for role, text in messages:
        head, body = f"<turn {ROLE_MARK.sub(r'\\\g<0>', role)}>", escape(text)
        if role == LEARNED_ROLE:
            loss.append((size + len(head), size + len(head) + len(body)))
        parts += head, body, "</turn>\n"
        size += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), loss


def read_messages(formatted: str) -> list[Message]:
    """The messages of a formatted conversation."""
    return [Message(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def format_conversations(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``loss``.

    ``events`` has ``conv_id``, ``seq``, ``role`` and ``text``, and may have
    ``event`` and ``target`` (counted from 0). Events without ``seq`` come last;
    equal places are ordered by role and text, and repeated messages stay
    repeated. Events that name no existing message change nothing. Rows with a
    null ``conv_id`` form one conversation.

    Rows are sorted on their way in and folded as they pass, so a task holds the
    one conversation that it writes next.
    """
    def fold_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, messages, begun = None, [], False
        for batch in batches:
            done = []
            for conversation, event, role, text, target in zip(*(
                    batch.column(x).to_pylist() for x in ("conv_id", "event", "role", "text", "target"))):
                if begun and conversation != current:
                    done.append((current, messages))
                    messages = []
                current, begun = conversation, True
                fold(messages, event, role, text, target)
            yield _formatted(done)
        if begun:
            yield _formatted([(current, messages)])

    have = set(events.columns)
    return (events.select(
        F.col("conv_id").cast("bigint"), "seq", "role", "text",
        (F.col("event") if "event" in have else F.lit(None)).cast("string").alias("event"),
        (F.col("target") if "target" in have else F.lit(None)).cast("int").alias("target"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("seq").asc_nulls_last(), "event", "role", "text")
        .mapInArrow(fold_all, CHAT_SCHEMA))


def _formatted(conversations: list[tuple[int | None, list[list]]]) -> pa.RecordBatch:
    rows = [(name, *render(Message(role, "".join(parts)) for role, parts in messages))
            for name, messages in conversations]
    names, texts, loss = zip(*rows) if rows else ([], [], [])
    spans = [[{"start": a, "end": b} for a, b in x] for x in loss]
    return pa.RecordBatch.from_arrays(
        [pa.array(list(x), t) for x, t in zip((names, texts, spans), CHAT_TYPES)], ["conv_id", "text", "loss"])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Returns ``conv_id``, ``messages`` (role and text) and ``learned``, all text
    under the loss mask joined and unescaped, beside ``text``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            messages = [[x._asdict() for x in read_messages(text)] for text in texts]
            learned = ["".join(unescape(text[x["start"]:x["end"]]) for x in spans)
                       for text, spans in zip(texts, batch.column("loss").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), batch.column("text"), pa.array(messages, pa.list_(
                    pa.struct([("role", pa.string()), ("text", pa.string())]))), pa.array(learned, pa.string())],
                ["conv_id", "text", "messages", "learned"])

    return formatted.mapInArrow(read, "conv_id bigint, text string, "
                                      "messages array<struct<role:string,text:string>>, learned string")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Sizes and checksums of conversations that were read back."""
    turns = F.array_join(F.transform("messages", lambda x: F.concat(
        x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    return conversations.select(
        "conv_id", F.size("messages").cast("bigint").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("text").cast("bigint").alias("formatted_chars"))
