"""Chat formatting with a prefix tree.

A conversation is a row of turns. Conversations that begin with the same turns share them: every
distinct beginning is one node, written once, and the nodes follow each other depth-first. A
node's position ids go on from its parent's, and it may attend to the intervals of its ancestors,
so that one packed stream trains like the separate conversations.

In the format a turn is ``<turn ROLE>TEXT</turn>``; backslashes and angle brackets in roles and
texts are escaped by a backslash, so no text can end its turn or start another. Tokens are counted
in code points of the formatted text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caligus.session import cut_lineage

TURN = re.compile(r"<turn ((?:[^\\<>]|\\.)*)>((?:[^\\<>]|\\.)*)</turn>", re.DOTALL)
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"[\\<>]", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> str:
    return f"<turn {escape(role)}>{escape(text)}</turn>"


def parse(formatted: str) -> list[tuple[str, str, int, int]]:
    """(role, text, start, end) of each turn; start and end enclose the text as formatted."""
    return [(unescape(m[1]), unescape(m[2]), *m.span(2)) for m in TURN.finditer(formatted)]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Rows (conv_id, path): for each conversation the nodes from its first turn on.

    ``turns`` has conv_id, turn, role and text; null roles and texts are empty. Turns are put in
    the order of turn, then role and text.
    """
    rows = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    kind = pa.list_(pa.struct([("node", pa.string()), ("piece", pa.string()), ("trained", pa.bool_())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for turns in batch.column("turns").to_pylist():
                path, chain = [], hashlib.sha256()
                for turn in turns:
                    piece = format_turn(turn["role"], turn["text"])
                    chain.update(piece.encode("utf-8"))
                    path.append({"node": chain.hexdigest()[:32], "piece": piece, "trained": turn["role"] == TRAINED_ROLE})
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, kind)], ["conv_id", "path"])

    return grouped.mapInArrow(run, "conv_id long, path array<struct<node:string,piece:string,trained:boolean>>")


def prefix_tree(paths: DataFrame) -> DataFrame:
    """The packed stream, one row for each distinct beginning of a conversation.

    Columns: node, parent (null for a first turn), piece (formatted turn), trained (whether its
    text counts for the loss), depth, start and length in the stream, position (of its first token
    in any of its conversations), and attends: intervals (start, end) of its ancestors in order.
    ``start`` follows the depth-first order over all trees.
    """
    steps = paths.select("path", F.posexplode("path").alias("depth", "turn"))
    above = F.expr("transform(slice(path, 1, depth), t -> t.node)")
    position = F.expr("aggregate(slice(path, 1, depth), 0L, (n, t) -> n + length(t.piece))")
    nodes = steps.select("turn.node", "turn.piece", "turn.trained", "depth", above.alias("above"), position.alias("position"))
    nodes = nodes.dropDuplicates(["node"])
    nodes = nodes.withColumn("branch", F.concat(F.array_join("above", ""), "node")).withColumn("length", F.length("piece").cast("long"))
    ordered = nodes.repartitionByRange("branch").sortWithinPartitions("branch").withColumn("part", F.spark_partition_id())
    ordered = cut_lineage(ordered, "prefix-tree")
    parts = ordered.groupBy("part").agg(F.sum("length").alias("size"))  # one row for each partition
    before = F.coalesce(F.expr("sum(size) over (order by part rows between unbounded preceding and 1 preceding)"), F.lit(0))
    within = F.expr("sum(length) over (partition by part order by branch rows between unbounded preceding and current row) - length")
    placed = ordered.withColumn("within", within).join(parts.select("part", before.alias("before")), "part")
    placed = cut_lineage(placed.withColumn("start", F.col("before") + F.col("within")).drop("part", "before", "within", "branch"), "stream")
    ancestors = placed.select(F.col("node").alias("below"), F.posexplode("above").alias("level", "node"))
    spans = placed.select("node", F.struct("start", (F.col("start") + F.col("length")).alias("end")).alias("span"))
    attends = ancestors.join(spans, "node").groupBy(F.col("below").alias("node")).agg(
        F.expr("transform(sort_array(collect_list(struct(level, span))), x -> x.span)").alias("attends"))
    return placed.join(attends, "node", "left").select(
        "node", F.expr("try_element_at(above, -1)").alias("parent"), "piece", "trained", "depth", "start", "length", "position",
        F.coalesce("attends", F.expr("cast(array() as array<struct<start:bigint,end:bigint>>)")).alias("attends"))


def read_back(paths: DataFrame, tree: DataFrame) -> DataFrame:
    """Each conversation as the packed stream has it, with digests of what it says.

    Rows (conv_id, formatted, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars):
    the pieces are those a conversation's last turn may attend to, and its own. ``turns_sha256`` is
    over role, newline, text, newline of each turn, ``loss_sha256`` over the trained texts, with
    ``loss_chars`` code points.
    """
    steps = paths.select("conv_id", F.posexplode("path.node").alias("depth", "node"))
    pieces = steps.join(tree.select("node", "piece", "trained"), "node")
    whole = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", "piece", "trained"))).alias("pieces"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda text: hashlib.sha256(text.encode("utf-8")).hexdigest()
        for batch in batches:
            out = []
            for conv, pieces in zip(batch.column("conv_id").to_pylist(), batch.column("pieces").to_pylist()):
                formatted = "".join(p["piece"] for p in pieces)
                turns = parse(formatted)
                loss = "".join(unescape(formatted[a:b]) for p, (_, _, a, b) in zip(pieces, turns) if p["trained"])
                out.append((conv, formatted, len(turns), digest("".join(f"{role}\n{text}\n" for role, text, _, _ in turns)),
                            len(loss), digest(loss), len(formatted)))
            columns = [list(x) for x in zip(*out)] or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return whole.mapInArrow(run, "conv_id long, formatted string, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")


def pack_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The conversations' paths and the packed stream of ``turns`` (conv_id, turn, role, text)."""
    paths = cut_lineage(conversation_paths(turns), "conversation-paths")
    return paths, prefix_tree(paths)
