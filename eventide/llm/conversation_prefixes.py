"""The tree of common beginnings of conversations.

Identical conversations collapse into one weighted sequence with the list of those that end there.
Sequences that begin another one are dropped by an anti-join, and the others are the leaves.  Each
sequence then adds its weight to all of its beginnings.  A beginning is known by its length and by
two running sums of hashes over its turns, so no conversation is ever collected into one row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.batches import saved
from eventide.llm.joins import join_uneven

#: Ids are joined to texts of at most so many before they are hashed.
IDS_AT_ONCE = 4096
ROOT = "named_struct('depth', 0, 'a', 0L, 'b', 0L)"


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.alias("depth"), a.alias("a"), b.alias("b"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every conversation's beginnings: ``conv_id, node, parent, bytes, so_far`` (bytes up to this turn)."""
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit("b"), text, role).alias("b"),
        F.octet_length(text).cast("long").alias("bytes"), role, text,
    )
    # Turns with one number are put in order of their content.  Equal ones need none.
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = rows.withColumn("depth", F.row_number().over(order)).drop("turn", "role", "text")
    rows = rows.withColumn("a", F.xxhash64("depth", "a")).withColumn("b", F.xxhash64("depth", "b"))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"x": F.bit_xor("a").over(upto), "y": F.bit_xor("b").over(upto), "so_far": F.sum("bytes").over(upto)})
    parent = _node(F.col("depth") - 1, F.col("x").bitwiseXOR(F.col("a")), F.col("y").bitwiseXOR(F.col("b")))
    return rows.select("conv_id", _node(F.col("depth"), F.col("x"), F.col("y")).alias("node"), parent.alias("parent"), "bytes", "so_far")


def _end_lists(whole: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each ``node``, ascending, joined by commas."""
    parts = whole.groupBy("node", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
    parts = parts.agg(F.array_join(F.sort_array(F.collect_set("conv_id")), ",").alias("ids"))
    parts = parts.repartition("node").sortWithinPartitions("node", "part")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.select(["node", "ids"]).to_pylist():
                if row["node"] == node:
                    state.update(f",{row['ids']}".encode())
                    continue
                if node:
                    done.append((node, state.hexdigest()))
                node, state = row["node"], hashlib.sha256(row["ids"].encode())
            yield _digests(done, batch.schema)
        if node:
            yield _digests([(node, state.hexdigest())], batch.schema)

    return parts.mapInArrow(digest, "node struct<depth: int, a: bigint, b: bigint>, ends_sha256 string")


def _digests(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    nodes = pa.array([node for node, _ in rows], schema.field("node").type)
    return pa.RecordBatch.from_arrays([nodes, pa.array([text for _, text in rows], pa.string())], ["node", "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return a row for each distinct beginning (node) of the conversations in ``turns``.

    ``turns`` holds ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``.  Turns are put in order
    of ``turn``, NULL first, then role and text; a NULL role or text is empty.  ``conversations`` may
    name further conversations that have no turns.  Rows without ``conv_id`` are left out.  Repeated
    rows are turns of their own, and texts of any length count whole.  No conversations give no rows.

    A node is known by ``conv_id``, its least conversation, and ``depth``, its number of turns; the root
    has none.  ``parent_conv_id`` is the parent's ``conv_id``.  ``n_convs`` conversations begin with the
    node, ``n_children`` nodes follow it directly, and ``n_leaves`` nodes of its subtree, itself included,
    have none.  ``saved_tokens`` are the bytes saved in the subtree if equal turns are kept once.
    ``ends_sha256`` hashes the ids of the conversations that end with the node.
    """
    begun = saved(_beginnings(turns))
    last = begun.groupBy("conv_id").agg(F.max_by("node", "node.depth").alias("node"), F.max("so_far").alias("total"))
    if conversations is not None:
        silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", F.expr(ROOT).alias("node"), F.lit(0).cast("long").alias("total")))
    whole = saved(last)
    sequences = whole.groupBy("node", "total").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    sequences = saved(sequences)
    kept = begun.join(sequences.select("conv_id", "weight", "total", F.col("node").alias("end")), "conv_id")
    # Every sequence also begins with the root, which has no turn of its own.
    roots = sequences.select("conv_id", F.expr(ROOT).alias("node"), F.lit(None).cast(kept.schema["parent"].dataType).alias("parent"),
                             F.lit(0).cast("long").alias("bytes"), F.lit(0).cast("long").alias("so_far"), "weight", "total",
                             F.col("node").alias("end"))
    kept = saved(kept.unionByName(roots))
    inner = kept.where("node.depth < end.depth").select("node").distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighed = kept.join(leaves, "conv_id", "left")
    nodes = weighed.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("parent").alias("parent"),
        F.min(F.col("so_far") - F.col("bytes")).alias("before"),
        F.sum("weight").alias("n_convs"),
        F.count("leaf").alias("n_leaves"),
        # All bytes from this turn on, as often as conversations have them.
        F.sum(F.col("weight") * (F.col("total") - F.col("so_far") + F.col("bytes"))).alias("all_bytes"),
    )
    nodes = saved(nodes)
    # Nodes with one least conversation follow each other down to its end, so each node's bytes are
    # counted once if every sequence brings those from its own first node on.
    own = nodes.groupBy("conv_id").agg(F.min("before").alias("first"))
    own = kept.join(own, "conv_id").withColumn("before", F.greatest("first", F.col("so_far") - F.col("bytes")))
    once = own.groupBy("node").agg(F.sum(F.col("total") - F.col("before")).alias("once"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    full = nodes.join(once, "node").join(children, "node", "left").join(_end_lists(whole), "node", "left")
    full = saved(full.withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")))
    parents = full.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    below = join_uneven(full.where("parent IS NOT NULL"), parents.withColumnRenamed("n_children", "uses"), "parent")
    top = full.where("parent IS NULL").withColumn("parent_conv_id", F.lit(None).cast(full.schema["conv_id"].dataType))
    return below.unionByName(top.select(below.columns)).select(
        "conv_id",
        F.col("node.depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("all_bytes") - F.col("once")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
