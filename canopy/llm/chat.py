"""Turn trees of chat messages into formatted training conversations.

Replies form trees: a message may have several.  Each path from a first message
to a last reply is a possible conversation.  Paths are found by joining the
table of ancestors with itself, which doubles the distance it spans each time,
so a thread of a thousand turns takes ten joins.  Paths are ranked by the mean
score of their messages and the best of each tree are formatted.

The template marks every turn by its role.  A mark inside a text is broken by
a backslash, which reading takes out again, so a text can't pose as a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopy.config import run_dir
from canopy.llm.tables import keep

#: Marks around a turn's text; other roles are named in their mark.
MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
_CONTROL = r"/?INST\]|/?s>|</?SYS>>|/?ROLE\b"
_TURN = re.compile(r"<<SYS>>(?P<system>.*?)<</SYS>>|\[INST\](?P<user>.*?)\[/INST\]|<s>(?P<assistant>.*?)</s>"
                   r"|\[ROLE (?P<name>[^\n]*)\n(?P<other>.*?)\[/ROLE\]", re.S)
PART = 1 << 20


def escape(text: str) -> str:
    return re.sub(rf"([<\[])(\\*)(?={_CONTROL})", r"\1\2\\", text)


def unescape(text: str) -> str:
    return re.sub(rf"([<\[]\\*)\\(?={_CONTROL})", r"\1", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, int, int]:
    """The marked turn, and where its text stands in it."""
    role, body = role or "", escape(text or "")
    before, after = MARKS.get(role) or (f"[ROLE {role.encode('unicode_escape').decode()}\n", "[/ROLE]")
    return before + body + after, len(before), len(before) + len(body)


def parse_turns(text: str) -> Iterator[tuple[str, str]]:
    """Roles and texts of formatted turns."""
    for m in _TURN.finditer(text):
        if m["name"] is not None:
            yield m["name"].encode("latin-1").decode("unicode_escape"), unescape(m["other"])
        else:
            yield m.lastgroup, unescape(m[m.lastgroup])


def ranked_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """``(root, path, node, turn)``: the messages on the ``best`` paths of each tree, from ``(node, parent, score)``.

    A parent that isn't in the table counts as none.  Paths with equal scores
    rank by their last message's id.  ``path`` is that id; ``turn`` starts at 0.
    """
    known = messages.select(F.col("node").alias("up")).distinct()
    nodes = messages.select("node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.join(known, "up", "left_semi").select("node", "up")
    # up is the ancestor 2 ** k steps above; root, depth and total belong to the steps so far
    start = keep(nodes.select("node", "score").join(parents, "node", "left")
                 .select("node", "up", F.col("node").alias("root"), F.lit(1).cast("long").alias("depth"), F.col("score").alias("total")), "chat-ancestors")
    spans, climbing, arrived = [], start.where(F.col("up").isNotNull()), start.where(F.col("up").isNull())
    while climbing.limit(1).count():  # only messages that aren't at their root yet go on
        spans.append(climbing.select("node", "up"))
        above = arrived.union(climbing).select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("root").alias("top"),
                                               F.col("depth").alias("more"), F.col("total").alias("sum"))
        moved = keep(climbing.join(above, "up").select(
            "node", F.col("next").alias("up"), F.col("top").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("sum")).alias("total")), "chat-ancestors")
        climbing, arrived = moved.where(F.col("up").isNotNull()), arrived.union(moved.where(F.col("up").isNull()))
    ends = arrived.join(parents.select(F.col("up").alias("node")).distinct(), "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("root").orderBy(F.desc(F.col("total") / F.col("depth")), "node"))
    paths = ends.withColumn("rank", rank).where(F.col("rank") <= best).select(
        "root", F.col("node").alias("path"), "node", (F.col("depth") - 1).alias("turn"))
    for k, span in enumerate(spans):  # the ancestors up to 2 ** (k + 1) steps above
        paths = keep(paths.union(paths.join(span, "node").select("root", "path", F.col("up").alias("node"), F.col("turn") - 2 ** k)), "chat-paths")
    return paths


def format_conversations(turns: DataFrame, path: str) -> DataFrame:
    """Write ``(conversation, turn, role, text)`` rows as formatted conversations and return what was written.

    A conversation is one text; one of more than a million characters
    continues in further rows, cut between turns (``part`` counts them), so no
    row or task has to hold it whole.  ``learn`` has the places, in the row's
    text, of what a model should learn to say: the assistant's texts.
    """
    kind = turns.schema["conversation"].dataType.simpleString()
    schema = f"conversation {kind}, part bigint, text string, learn array<struct<start:bigint,end:bigint>>"
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, texts, learn, size = None, 0, [], [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([now, pa.array([part]), pa.array(["".join(texts)]), pa.array([learn], spans)],
                                              names=["conversation", "part", "text", "learn"])

        for batch in batches:
            for i, (role, text) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                conversation = batch.column(0)[i:i + 1]
                changed = now is not None and not conversation.equals(now)
                if changed or size > PART:
                    yield row()
                    part, texts, learn, size = 0 if changed else part + 1, [], [], 0
                now = conversation
                turn, start, end = format_turn(role, text)
                if role == "assistant":
                    learn.append({"start": size + start, "end": size + end})
                texts.append(turn)
                size += len(turn)
        if now is not None:
            yield row()

    (turns.repartition("conversation").sortWithinPartitions("conversation", "turn").select("conversation", "role", "text")
     .mapInArrow(mark, schema).write.parquet(path))
    return turns.sparkSession.read.schema(schema).parquet(path)


def read_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, from its formatted text alone: turns, text to learn and length, with checksums."""
    kind = formatted.schema["conversation"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None

        def row() -> pa.RecordBatch:
            values = [state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
            return pa.RecordBatch.from_arrays([now, *(pa.array([v]) for v in values)], names=names)

        for batch in batches:
            for i, (text, learn) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                conversation = batch.column(0)[i:i + 1]
                if now is None or not conversation.equals(now):
                    if now is not None:
                        yield row()
                    now, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for span in learn:
                    said = unescape(text[span["start"]:span["end"]])
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
        if now is not None:
            yield row()

    return (formatted.repartition("conversation").sortWithinPartitions("conversation", "part").select("conversation", "text", "learn")
            .mapInArrow(digest, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format linear conversations (``conv_id, turn, role, text``) and describe each as read back from the output.

    Every row replies to the one before it.  Rows of one turn keep an order of
    their own, by role and text; rows without a turn come first.
    """
    # two narrow columns name a message: its conversation and its place
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = keep(conversations.select("conv_id", "role", "text", place.alias("place")), "chat-messages")
    node = lambda at: F.struct(F.col("conv_id").isNull().alias("none"), F.coalesce("conv_id", F.lit(0)).alias("conv"), at.alias("place"))
    messages = rows.select(node(F.col("place")).alias("node"), F.when(F.col("place") > 1, node(F.col("place") - 1)).alias("parent"), F.lit(0.0).alias("score"))
    paths = ranked_paths(messages)
    turns = (rows.withColumn("node", node(F.col("place"))).join(paths.select("node", "turn"), "node")
             .select(F.col("conv_id").alias("conversation"), "turn", "role", "text"))
    return read_digests(format_conversations(turns, run_dir(conversations.sparkSession, "chat")))
