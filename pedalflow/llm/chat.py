"""Rebuild conversations from event logs and format them for training.

A log streams each message as events: ``message`` starts it, ``delta`` adds text,
``edit`` and ``regenerate`` replace what it said so far.  Events are folded message
by message, messages are put in order within their conversation, and each is
rendered between control strings.  Control strings inside texts are escaped so that
they can be restored.  The loss mask covers what the assistant says, nothing else.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
_ESCAPED = re.compile(r"<\\(\\*)\|")


def fold(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message_id, seq, role, text) of ``events`` (conv_id,
    message_id, seq, kind, role, text).

    Null texts are empty; other kinds count as ``message``.  A message's place is
    that of its first event, its role the first one named.  Events of a conversation
    needn't fit into one task, only those of a message.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit("message")).alias("kind"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conv_id", "message_id").agg(
        F.min("seq").alias("seq"), F.min_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
        F.sort_array(F.collect_list(event)).alias("events"))
    text = F.aggregate("events", F.lit(""), lambda said, e: F.when(
        e["kind"] == "delta", F.concat(said, e["text"])).otherwise(e["text"]))
    return folded.select("conv_id", "message_id", "seq", "role", text.alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """Add to ``messages`` their ``formatted`` text, and the part of it that the loss
    counts (``loss_start``, ``loss_end``; null if not the assistant's).  A
    conversation is its messages' formatted texts one after another.  A null role
    is empty; line ends in a role become spaces."""
    # Every "<|", however often escaped before, gets one more backslash.
    escape = lambda text: F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")
    head = F.concat(F.lit(START), F.translate(escape(F.col("role")), "\n", " "), F.lit("\n"))
    spoken = F.col("role") == "assistant"
    return (messages.withColumn("_head", head).withColumn("_body", escape(F.col("text")))
            .withColumn("formatted", F.concat("_head", "_body", F.lit(END + "\n")))
            .withColumn("loss_start", F.when(spoken, F.length("_head")))
            .withColumn("loss_end", F.when(spoken, F.length("_head") + F.length("_body"))).drop("_head", "_body"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def read_back(rendered: DataFrame) -> DataFrame:
    """Per conversation what its formatted text says: number and digest of its turns,
    length and digest of the text under the loss mask, and its own length.

    Rows stream through in order, so a conversation of any length takes constant
    memory.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = schema.replace(" long", "").replace(" string", "").split(", ")
        types = pa.schema([(n, pa.string() if "sha256" in n else pa.int64()) for n in names])
        current, turns, loss, sums = None, None, None, None
        done = lambda: (current, sums[0], turns.hexdigest(), sums[1], loss.hexdigest(), sums[2])
        for batch in batches:
            rows = []
            for conv, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if turns is None or conv != current:
                    if turns is not None:
                        rows.append(done())
                    current, turns, loss, sums = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                for role, said in _TURN.findall(text):
                    turns.update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                    sums[0] += 1
                if start is not None:
                    masked = unescape(text[start:end])
                    loss.update(masked.encode())
                    sums[1] += len(masked)
                sums[2] += len(text)
            if rows:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=types)
        if turns is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(names, done()))], schema=types)

    return (rendered.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "message_id")
            .select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(parse, schema))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Fold and format a log, and summarise each conversation as read back."""
    return read_back(render(fold(events)))
