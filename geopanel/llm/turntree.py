"""The tree of shared beginnings of conversations, and what storing each beginning once would save.

Every distinct sequence of first turns is a node. Conversations are put in the order of their turns, which places those
with equal beginnings side by side, and are cut into shards. A shard writes its part of the tree as balanced
parentheses: a node opens where its first conversation starts and closes where its last one ends. The matching closing
parenthesis thus delimits a node's subtree, counting leaf pairs ``()`` up to it gives the leaves, and running totals give
the savings. Nodes on the path of a shard's first or last conversation may go on in the next shard; their parts are
added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geopanel.session import materialize

#: Bytes that stand for one turn in a conversation's path.
TURN = 16
#: A shard is closed once its conversations and their turns are this many.
SHARD_TURNS = 200_000
#: Parentheses per block of the excess index.
BLOCK = 64

COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
#: What a shard writes: its nodes, those at its edges with a key, and one row that says where it begins and ends.
PART = pa.schema(
    [(n, pa.binary()) for n in ("node", "parent")]
    + [(n, pa.int64()) for n in ("depth", "conv_id", "parent_conv_id", *COUNTS)]
    + [("ends", pa.string()), ("first_end", pa.int64()), ("ends_sha256", pa.string())]
    + [("first_path", pa.binary()), ("first_id", pa.int64()), ("last_path", pa.binary()), ("last_bytes", pa.list_(pa.int64()))]
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (a fingerprint of ``TURN`` bytes for each turn, in order) and ``sizes`` (their text's bytes).

    Only fingerprints are shuffled, never texts. Turns with equal numbers are ordered by fingerprint.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.substring(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256), 1, 2 * TURN)
    keyed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct("turn", mark.alias("mark"), F.octet_length(text).cast("long").alias("size")).alias("turn")
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast(keyed.schema["turn"].dataType).alias("turn"))
        keyed = keyed.unionByName(ids)
    ordered = keyed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.mark", "")).alias("path"), F.col("turns.size").alias("sizes"))


def closing(bits: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the matching closing parenthesis for every position in ``opens``.

    The excess (open minus closed so far) changes by one per step, so the match is the next position where it falls
    below its value before the opening one. A tree over the least excess of each block finds the block to look in.
    """
    excess = np.cumsum(np.where(bits, 1, -1))
    n_blocks = 1 << max(0, int(np.ceil(np.log2(max(1, -(-len(bits) // BLOCK))))))
    padded = np.full(n_blocks * BLOCK, np.iinfo(np.int64).max)
    padded[: len(excess)] = excess
    blocks = padded.reshape(n_blocks, BLOCK)
    least = np.empty(2 * n_blocks, np.int64)
    least[n_blocks:] = blocks.min(axis=1)
    for level in range(n_blocks.bit_length() - 2, -1, -1):
        row = np.arange(1 << level, 2 << level)
        least[row] = np.minimum(least[2 * row], least[2 * row + 1])

    goal, found = excess[opens] - 1, np.empty(len(opens), np.int64)

    def search(which: np.ndarray, block: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Look for the goals of ``which`` in one block each, past the position ``after``; returns those not found."""
        missing = []
        for part in range(0, len(which), 1 << 16):
            w, b = which[part : part + (1 << 16)], block[part : part + (1 << 16)]
            hit = (blocks[b] <= goal[w, None]) & (np.arange(BLOCK) + b[:, None] * BLOCK > after[part : part + (1 << 16), None])
            there = hit.any(axis=1)
            found[w[there]] = b[there] * BLOCK + hit[there].argmax(axis=1)
            missing.append(w[~there])
        return np.concatenate(missing) if missing else which

    left = search(np.arange(len(opens)), opens // BLOCK, opens)
    node = opens[left] // BLOCK + n_blocks
    up = np.ones(len(left), bool)
    while up.any():  # climb until the sibling to the right holds a value as low as the goal
        stop = up & (node % 2 == 0) & (least[np.minimum(node + 1, 2 * n_blocks - 1)] <= goal[left])
        node = np.where(stop, node + 1, np.where(up, node // 2, node))
        up &= ~stop
    while (inner := node < n_blocks).any():  # and go down to its first such block
        node = np.where(inner, 2 * node + (least[np.minimum(2 * node, 2 * n_blocks - 1)] > goal[left]), node)
    search(left, node - n_blocks, np.full(len(left), -1))
    return found


def _least_in_ranges(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[first:end]`` for every pair, from tables over ranges of 1, 2, 4, ... values."""
    tables = [values]
    while (step := 1 << (len(tables) - 1)) * 2 <= len(values):
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    power = np.frexp(end - first)[1] - 1
    out = np.empty(len(first), values.dtype)
    for k, table in enumerate(tables):
        at = power == k
        out[at] = np.minimum(table[first[at]], table[end[at] - (1 << k)])
    return out


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for every beginning of ``path``, the empty one first."""
    digest, keys = hashlib.blake2b(digest_size=TURN), []
    keys.append(digest.digest())
    for at in range(0, len(path), TURN):
        digest.update(path[at : at + TURN])
        keys.append(digest.copy().digest())
    return keys


def _shared_turns(paths: list[bytes], lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each conversation shares with the one before it."""
    marks = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, TURN // 8)
    shared = np.zeros(len(paths), np.int64)
    at = np.arange(1, len(paths))
    most = np.minimum(lengths[1:], lengths[:-1])
    while len(at):
        at = at[shared[at] < most[at - 1]]
        at = at[(marks[starts[at] + shared[at]] == marks[starts[at - 1] + shared[at]]).all(axis=1)]
        shared[at] += 1
    return shared


def _shard(ids: np.ndarray, paths: list[bytes], sizes: np.ndarray) -> dict[str, list]:
    """All nodes of one shard of ordered conversations, and a last row that says where the shard begins and ends."""
    n = len(ids)
    lengths = np.array([len(p) // TURN for p in paths], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    shared = _shared_turns(paths, lengths, starts)

    # The root opens with the first conversation and closes at the end, so every path is one node longer than its turns.
    opened = lengths - shared
    opened[0] += 1
    closed = np.concatenate([[0], lengths[:-1] - shared[1:], [lengths[-1] + 1]])
    runs = np.column_stack([closed, np.append(opened, 0)]).ravel()
    bits = np.repeat(np.tile([False, True], n + 1), runs)
    conversation = np.repeat(np.repeat(np.arange(n + 1), 2), runs)

    opens = np.flatnonzero(bits)
    closes = closing(bits, opens)
    count = len(opens)
    node = np.arange(count)
    first, end = conversation[opens], conversation[closes]
    depth = np.cumsum(np.where(bits, 1, -1))[opens] - 1
    n_convs = end - first
    own = np.where(depth > 0, sizes[np.minimum(starts[first] + depth - 1, max(0, len(sizes) - 1))] if len(sizes) else 0, 0)

    leaf_pairs = np.cumsum(bits[:-1] & ~bits[1:])
    leaves = leaf_pairs[np.minimum(closes, len(leaf_pairs) - 1)] - np.where(opens > 0, leaf_pairs[opens - 1], 0)
    saved = np.concatenate([[0], np.cumsum((n_convs - 1) * own)])
    last = np.cumsum(bits)[closes]  # nodes opened before the closing parenthesis
    by_depth = np.sort(depth * count + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * count + node) - 1] % count
    parent[0] = -1
    least = _least_in_ranges(ids, first, end)

    digests, chunks, first_end = [NO_ENDS] * count, [None] * count, [None] * count
    on_edge = (first == 0) | (end == n)
    ends_at = np.cumsum(opened) - 1
    cuts = np.flatnonzero(np.diff(ends_at, prepend=-1, append=count))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        at, text = ends_at[a], ",".join(map(str, ids[a:b].tolist()))
        if on_edge[at]:
            chunks[at], first_end[at] = text, int(ids[a])
        else:
            digests[at] = hashlib.sha256(text.encode()).hexdigest()

    keys: list[bytes | None] = [None] * count
    for edge, path in ((first == 0, paths[0]), (end == n, paths[-1])):
        prefix = _prefix_keys(path)
        for i in np.flatnonzero(edge):
            keys[i] = prefix[depth[i]]
    up = [keys[p] if p >= 0 else None for p in parent]
    known = [None if key is not None or p < 0 else int(least[p]) for key, p in zip(up, parent, strict=True)]
    rows = {
        "node": keys, "parent": up, "depth": depth, "conv_id": least, "parent_conv_id": known, "n_convs": n_convs,
        "n_children": np.bincount(parent[1:], minlength=count), "n_leaves": leaves, "saved_bytes": saved[last] - saved[node],
        "ends": chunks, "ends_sha256": digests, "first_end": first_end,
    }
    border = {"first_path": paths[0], "first_id": int(ids[0]), "last_path": paths[-1], "last_bytes": sizes[starts[-1] :].tolist()}
    rows = {name: v.tolist() if isinstance(v, np.ndarray) else v for name, v in rows.items()}
    return {name: [*rows.get(name, [None] * count), border.get(name)] for name in PART.names}


def _shards(batches: Iterator[pa.RecordBatch], most_turns: int) -> Iterator[pa.RecordBatch]:
    """Cut the ordered conversations of one task into shards of bounded size."""
    ids: list[int] = []
    paths: list[bytes] = []
    sizes: list[np.ndarray] = []
    turns = 0

    def flush() -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_pydict(_shard(np.array(ids, np.int64), paths, np.concatenate(sizes).astype(np.int64)), PART)
        yield from table.to_batches(max_chunksize=20_000)

    for batch in batches:
        flat = batch.column("sizes")
        for conv_id, path, own in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist(), flat, strict=True):
            ids.append(conv_id)
            paths.append(path)
            sizes.append(own.values.to_numpy(zero_copy_only=False))
            turns += 1 + len(path) // TURN
            if turns >= most_turns:
                yield from flush()
                ids, paths, sizes, turns = [], [], [], 0
    if ids:
        yield from flush()


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring shards count twice: nodes that end one shard and go on in the next.

    Both parts subtract the one copy that has to be stored, both are children of their parent, and the last node looks
    like a leaf in the first shard.
    """
    for batch in batches:
        for row in batch.to_pylist():
            before, after = row["before"], row["first_path"]
            shared = 0
            while before[shared * TURN : (shared + 1) * TURN] == after[shared * TURN : (shared + 1) * TURN] != b"":
                shared += 1
            sizes = np.array([0, *row["before_bytes"][:shared]], np.int64)  # of the shared nodes, the root first
            yield pa.RecordBatch.from_pydict({
                "node": pa.array(_prefix_keys(before[: shared * TURN]), pa.binary()), "n_convs": np.zeros(shared + 1, np.int64),
                "n_children": np.where(np.arange(shared + 1) < shared, -1, 0),
                "n_leaves": np.full(shared + 1, -int(shared * TURN == len(before))), "saved_bytes": np.cumsum(sizes[::-1])[::-1],
            })


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its lists of ids, which arrive in order; nothing but the running digest is held."""
    node, digest = None, None

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "digest": [digest.hexdigest()]})

    for batch in batches:
        for key, text in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if key != node:
                if node is not None:
                    yield row()
                node, digest = key, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if node is not None:
        yield row()


def shared_beginnings(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name further ids, which count as
    conversations without turns. Turns are ordered by number, null first; equal numbers have a fixed order. A null role
    or text counts as empty, repeated rows are turns of their own, rows without a ``conv_id`` are left out, and other
    columns are not read. Without conversations there are no nodes, not even the root.

    Returns ``conv_id`` (the node's smallest conversation), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_bytes`` (both over the subtree, the latter for storing each text once), and ``ends_sha256``
    over the ids that end at the node. A conversation travels as one row of 16 bytes a turn.
    """
    ordered = conversation_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = materialize(spark, ordered.mapInArrow(partial(_shards, most_turns=shard_turns), from_arrow_schema(PART)), "turn-tree-parts")

    in_order = Window.orderBy("first_path", "first_id")  # one row per shard
    borders = parts.where("first_path is not null").select(
        "first_path", F.lag("last_path").over(in_order).alias("before"), F.lag("last_bytes").over(in_order).alias("before_bytes")
    )
    seams = borders.where("before is not null").mapInArrow(_seams, "node binary, " + ", ".join(f"{n} long" for n in COUNTS))
    edges = parts.where("node is not null")
    merged = edges.unionByName(seams, allowMissingColumns=True).groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(n).alias(n) for n in COUNTS]
    )
    merged = materialize(spark, merged, "turn-tree-edges")
    ends = edges.where("ends is not null").select("node", "ends", "first_end").repartition("node").sortWithinPartitions("node", "first_end")
    digests = ends.mapInArrow(_digest_ends, "node binary, digest string")
    edge_nodes = merged.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("digest", F.lit(NO_ENDS)))

    shown = ["conv_id", "depth", "parent", "parent_conv_id", *COUNTS, "ends_sha256"]
    inner = parts.where("node is null and depth is not null").select(*shown)
    nodes = inner.unionByName(edge_nodes.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*shown))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("edge_parent"))
    found = nodes.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "edge_parent"))
    return found.select("conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256")
