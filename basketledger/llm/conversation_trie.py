"""A prefix trie over conversations: which openings they share, and what each shared opening saves.

A node is a distinct sequence of first turns; its members are the conversations that start with it.
Nodes are found by a running hash of each conversation, so no trie is ever held in one place.

Totals over subtrees come from a centroid decomposition of the trie. A node holds fewer members than
its parent or as many, and no two children can both hold more than half. So the nodes with
``2**k`` to ``2**(k+1) - 1`` members form separate paths, each from a top down to the centroid of the
part below that top. Cutting the trie there, for every ``k`` at once, leaves at most ``log2(members)``
paths above any node. Each path is totalled, and its total is added to the paths above it, from the
node where it hangs up to their tops. Nothing is repeated level by level, however deep the trie is.

Long conversations and long paths are cut into stretches that separate tasks work on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketledger.llm.scratch import Scratch

WORD = r"[^\x20\x09-\x0D]+"
STRETCH = 4096
FIRST = -(1 << 62)
NO_ENDS = hashlib.sha256(b"").hexdigest()

SUM = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running(rows: DataFrame, group: str | list[str], order: list[Column], stretch: Column, totals: dict) -> DataFrame:
    """Add running totals, the row itself included, over each group in order.

    ``totals`` maps a new column to ``(SUM or XOR, values)``. ``stretch`` rises with the order and cuts a
    group into parts; a window covers one part, and the totals of the parts before are added.
    """
    keys = [group] if isinstance(group, str) else group
    rows = rows.withColumn("_stretch", stretch)
    parts = rows.groupBy(*keys, "_stretch").agg(*[kind[0](values).alias(c) for c, (kind, values) in totals.items()])
    before = Window.partitionBy(*keys).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*keys, "_stretch", *[kind[0](c).over(before).alias(f"_{c}") for c, (kind, _) in totals.items()])
    parts = parts.where(F.col(f"_{next(iter(totals))}").isNotNull())
    upto = Window.partitionBy(*keys, "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    added = rows.select("*", *[kind[0](values).over(upto).alias(c) for c, (kind, values) in totals.items()])
    added = added.join(parts, [*keys, "_stretch"], "left")
    whole = {c: kind[1](F.col(c), F.coalesce(f"_{c}", F.lit(0))) for c, (kind, _) in totals.items()}
    return added.withColumns(whole).drop("_stretch", *[f"_{c}" for c in totals])


def numbered_turns(conversations: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """``(conv_id, place, role, text)``: turns in order, with ``place`` from 1.

    Turns without a number come first; equal numbers are ordered by role, then text. A null role or
    text becomes empty. Repeated rows are turns of their own.
    """
    turns = conversations.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    part = F.coalesce(F.floor(F.col("turn") / stretch), F.lit(FIRST))
    return running(turns, "conv_id", order, part, {"place": (SUM, F.lit(1))}).select("conv_id", "place", "role", "text")


def _openings(turns: DataFrame, ids: DataFrame, stretch: int) -> DataFrame:
    """A row per conversation and depth, with the 128-bit hash ``(a, b)`` of the turns up to there.

    The hash of an opening is the exclusive or of its turns, each hashed with its place.
    """
    turn = lambda seed: F.xxhash64(F.lit(seed), "place", "role", "text")
    rows = turns.select("conv_id", "place", turn(1).alias("last_a"), turn(2).alias("last_b"), F.regexp_count("text", F.lit(WORD)).alias("words"))
    hashes = {"a": (XOR, F.col("last_a")), "b": (XOR, F.col("last_b"))}
    rows = running(rows, "conv_id", [F.col("place")], F.floor(F.col("place") / stretch), hashes)
    rows = rows.select("conv_id", F.col("place").alias("depth"), "a", "b", "last_a", "last_b", "words")
    zero = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "last_a", "last_b")]
    return rows.unionByName(ids.select("conv_id", *zero, F.lit(0).alias("words")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each ``(a, b)``, from rows sorted by both and by id.

    A group may run over many batches; only its hash so far is kept.
    """
    now, digest = None, None
    for batch in batches:
        a, b, ids = (batch.column(c).to_numpy() for c in ("a", "b", "conv_id"))
        if not len(ids):
            continue
        starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        done = []
        for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
            listed = ",".join(map(str, ids[start:end].tolist())).encode()
            if now == (a[start], b[start]):
                digest.update(b"," + listed)
                continue
            if now:
                done.append((*now, digest.hexdigest()))
            now, digest = (a[start], b[start]), hashlib.sha256(listed)
        yield _digest_batch(done)
    if now:
        yield _digest_batch([(*now, digest.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    a, b, digests = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "ends_sha256"])


def _subtree_totals(nodes: DataFrame, openings: DataFrame, scratch: Scratch, stretch: int) -> DataFrame:
    """``(conv_id, depth, n_leaves, saved_tokens)`` of every node with two members or more.

    A node is named by its smallest member and its depth. ``octave`` is the ``k`` of the paths.
    """
    shared = nodes.where("n_convs > 1").select(
        "a", "b", "conv_id", "depth", F.length(F.bin("n_convs")).alias("octave"),
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single")).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    shared = scratch.land(shared)
    above = openings.select("a", "b", F.col("conv_id").alias("member")).join(shared, ["a", "b"])
    above = above.groupBy("member", "octave").agg(
        F.min("conv_id").alias("top_conv"), F.min("depth").alias("top_depth"), F.max("depth").alias("hangs_at")
    )
    above = scratch.land(above)
    own = shared.join(above, (shared["conv_id"] == above["member"]) & (shared["octave"] == above["octave"]))
    own = scratch.land(own.select("top_conv", "top_depth", "depth", "conv_id", above["octave"], "leaves", "saved"))
    parts = own.groupBy("top_conv", "top_depth", F.col("octave").alias("part")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")
    )
    parts = parts.select(F.col("top_conv").alias("member"), "part", "leaves", "saved")
    hung = parts.join(above, "member").where("octave > part").select(
        "top_conv", "top_depth", F.col("hangs_at").alias("depth"), F.lit(None).cast("long").alias("conv_id"), "leaves", "saved"
    )
    path = own.drop("octave").unionByName(hung).groupBy("top_conv", "top_depth", "depth")
    path = path.agg(F.max("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    upwards = {"n_leaves": (SUM, F.col("leaves")), "saved_tokens": (SUM, F.col("saved"))}
    path = running(path, ["top_conv", "top_depth"], [F.col("depth").desc()], -F.floor(F.col("depth") / stretch), upwards)
    return path.select("conv_id", "depth", "n_leaves", "saved_tokens")


def prefix_trie(conversations: DataFrame, ids: DataFrame | None = None, stretch: int = STRETCH) -> DataFrame:
    """One row per distinct opening of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    * ``conv_id``, ``depth``: the smallest member, and the number of turns of the opening; these name it.
    * ``parent_conv_id``: the smallest member of the opening one turn shorter; null for the root.
    * ``n_convs``, ``n_children``: members, and different next turns.
    * ``n_leaves``, ``saved_tokens``: over the opening and all that continue it, those that nothing
      continues, and the words that members share with an earlier one.
    * ``ends_sha256``: digest of the ids, in order, of the members that end here.

    The root (depth 0) has every conversation. ``ids`` (``conv_id``) may add conversations without turns.
    Turns are ordered as in ``numbered_turns``; rows without ``conv_id`` belong to no conversation. An
    empty table has no nodes. Other columns are not read.
    """
    scratch = Scratch(conversations.sparkSession, "conversation-trie")
    conversations = conversations.where("conv_id is not null")
    known = conversations.select("conv_id")
    known = (known if ids is None else known.unionByName(ids.select("conv_id").where("conv_id is not null"))).distinct()
    openings = scratch.land(_openings(numbered_turns(conversations, stretch), known, stretch))
    nodes = openings.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.count("*").alias("n_convs"),
        F.min("words").cast("long").alias("words"),
        F.min(F.col("a").bitwiseXOR(F.col("last_a"))).alias("up_a"),
        F.min(F.col("b").bitwiseXOR(F.col("last_b"))).alias("up_b"),
    )
    nodes = scratch.land(nodes)
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b"))
    children = children.agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    nodes = scratch.land(nodes.join(children, ["a", "b"], "left").fillna(0, ["n_children", "n_single"]))

    ends = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("conv_id", "end.a", "end.b")
    ends = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = scratch.land(ends.mapInArrow(_digests, "a long, b long, ends_sha256 string"))
    totals = scratch.land(_subtree_totals(nodes, openings, scratch, stretch))
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent"))
    rows = scratch.land(nodes.join(parents, ["up_a", "up_b"]))
    rows = rows.join(ends, ["a", "b"], "left").join(totals, ["conv_id", "depth"], "left")
    return rows.select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
    )
