"""The tree of shared conversation beginnings, built by peeling turns off the ends.

A node stands for all conversations that begin with the same turns.  Work starts at the
longest conversations and goes up one turn at a time: nodes of one depth are
the conversations that end there merged with the nodes left over from the depth below.
What a node gathered, such as its conversations and leaves, is complete by then.
Stripping the last turn and merging again gives the depth above.

Conversations that share their first ``SHALLOW`` turns are peeled together in one task down to that
depth, unless they have more turns than ``CROWDED``.  Those, and the shallow depths
that nearly all conversations share, are merged by Spark, one depth at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ablift.llm.lookups import look_up
from ablift.llm.storage import stored

SHALLOW = 8
CROWDED = 1_000_000  # turns
STEP = 24  # bytes of a turn in a path: 16 that stand for all turns so far, 8 for the length of its text
ID_BLOCK = 4096

STATS = "n_convs long, conv_id long, n_children long, n_leaves long, saved_tokens long"
NODES = f"depth int, node binary, parent binary, path binary, {STATS}"


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations from rows of turns: ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    Turns come in ascending order of ``turn``, null first, then by role and text.  A null role
    or text is empty.  Rows without a ``conv_id`` are left out.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def spell_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``path`` of every conversation: a step for each turn."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            seen, steps = hashlib.blake2b(digest_size=16), []
            for turn in turns or []:
                role, text = (turn[x] or "" for x in ("role", "text"))
                for part in (role.encode(), text.encode()):
                    seen.update(len(part).to_bytes(8) + part)
                steps.append(seen.digest() + len(text).to_bytes(8))
            paths.append(b"".join(steps))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.binary())], names=["conv_id", "path"])


def peel_together(ended: pd.DataFrame) -> pd.DataFrame:
    """All nodes deeper than ``SHALLOW`` of conversations that share so many turns."""
    by_depth: dict[int, list] = {}
    for path, n_convs, conv_id in zip(ended["path"], ended["n_convs"], ended["conv_id"], strict=True):
        by_depth.setdefault(len(path) // STEP, []).append((path, n_convs, conv_id, 0, 0, 0))
    out, left = [], []
    for depth in range(max(by_depth), SHALLOW, -1):
        nodes: dict[bytes, list] = {}
        for path, n_convs, conv_id, *below in [*by_depth.get(depth, []), *left]:
            node = nodes.setdefault(path[(depth - 1) * STEP:depth * STEP], [path, 0, conv_id, 0, 0, 0])
            node[1] += n_convs
            node[2] = min(node[2], conv_id)
            for i, more in enumerate(below, 3):
                node[i] += more
        left = []
        for step, (path, n_convs, conv_id, children, leaves, saved) in nodes.items():
            leaves, saved = max(leaves, 1), saved + (n_convs - 1) * int.from_bytes(step[16:])
            kept = path[:depth * STEP] if depth == SHALLOW + 1 else None
            out.append((depth, step, path[(depth - 2) * STEP:(depth - 1) * STEP], kept, n_convs, conv_id, children, leaves, saved))
            left.append((path, n_convs, conv_id, 1, leaves, saved))
    return pd.DataFrame(out, columns=[c.split()[0] for c in NODES.split(", ")])


def step_at(path: Column, depth: int | Column) -> Column:
    """The last of the first ``depth`` steps, empty for none."""
    return F.when(F.lit(depth) > 0, F.substring(path, F.lit((depth - 1) * STEP + 1), F.lit(STEP))).otherwise(F.lit(b""))


def peel_once(ended: DataFrame, below: DataFrame | None, depth: int) -> DataFrame:
    """The nodes at ``depth``, from the conversations that end there and the nodes one deeper."""
    path, none = F.substring("path", F.lit(1), F.lit(depth * STEP)).alias("path"), F.lit(0).cast("long")
    rows = ended.where(F.length("path") == depth * STEP).select("path", "n_convs", "conv_id", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved_tokens"))
    if below is not None:
        rows = rows.union(below.select(path, "n_convs", "conv_id", F.lit(1).cast("long"), "n_leaves", "saved_tokens"))
    merged = rows.groupBy(step_at(F.col("path"), depth).alias("node")).agg(
        F.first("path").alias("path"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")], F.min("conv_id").alias("conv_id"))
    length = F.conv(F.hex(F.substring("node", 17, 8)), 16, 10).cast("long") if depth else F.lit(0)
    nodes = merged.select(
        F.lit(depth).alias("depth"), "node", step_at(F.col("path"), depth - 1).alias("parent") if depth else F.lit(None).cast("binary").alias("parent"), "path",
        "n_convs", "conv_id", "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), (F.col("saved_tokens") + (F.col("n_convs") - 1) * length).alias("saved_tokens"))
    return stored(nodes, f"turns-{depth}")


def hash_ends(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` of every ``node``: of its conversations' ids in ascending order, joined by commas.

    Ids are first joined in blocks by many tasks.  One task then reads a node's blocks in order and
    holds one at a time, however many conversations end there.
    """
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    blocks = ends.groupBy("node", block.alias("block")).agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, seen = None, None
        for batch in batches:
            done = []
            for following, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if following == node:
                    seen.update(b"," + ids.encode())
                    continue
                if seen:
                    done.append({"node": node, "ends_sha256": seen.hexdigest()})
                node, seen = following, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if seen:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": seen.hexdigest()}], schema=schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def build_turn_tree(conversations: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Every node of the tree of shared beginnings.

    ``conversations`` has ``conv_id`` and ``turns`` (see ``gather_turns``); one without turns belongs to
    the root only, a null id to nothing.  A repeated id counts as often as it occurs.  Columns, one row per distinct beginning:
    ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (characters that sharing saves in the whole subtree) and ``ends_sha256`` (see ``hash_ends``).
    """
    spelled = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(spell_paths, "conv_id long, path binary")
    paths = stored(spelled, "paths")
    turns = (F.length("path") / STEP).cast("int")
    ended = stored(paths.groupBy("path").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")), "ended")
    deep = ended.where(turns > SHALLOW).withColumn("begin", step_at(F.col("path"), SHALLOW))
    sizes = deep.groupBy("begin").agg(F.sum(turns).alias("turns"), F.max(turns).alias("depth"))
    busy = stored(sizes.where(F.col("turns") > crowded), "crowded")
    together = deep.join(busy, "begin", "left_anti").groupBy("begin").applyInPandas(peel_together, NODES)
    levels = [stored(together, "deep-turns")]
    deepest = busy.agg(F.max("depth")).first()[0]
    if deepest:
        apart, below = deep.join(busy, "begin", "left_semi"), None
        for depth in range(deepest, SHALLOW, -1):
            below = peel_once(apart, below, depth)
            levels.append(below)
    below = levels[0].where(F.col("depth") == SHALLOW + 1)
    if deepest:
        below = below.union(levels[-1])
    for depth in range(SHALLOW, -1, -1):
        below = peel_once(ended, below, depth)
        levels.append(below)

    nodes = levels[0].drop("path")
    for level in levels[1:]:
        nodes = nodes.union(level.drop("path"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = hash_ends(paths.select(step_at(F.col("path"), turns).alias("node"), "conv_id"))
    told = look_up(nodes, parents, ["parent"], ["node"]).join(ends, "node", "left")
    return told.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                       F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
