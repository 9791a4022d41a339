"""Merge conversations that begin alike into one tree of turns.

Conversations are sorted by their turns and cut into shards.  A shard writes
its tree as balanced parentheses, one pair per node in depth-first order.
Where a node's pair closes, its subtree ends, so counts over a subtree are
differences of running totals.  Shards share only the turns that one ends
and the next begins with; these spines are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seisflow.llm.common import stored, word_count
from seisflow.operators.joins import bounded_broadcast

TURNS_PER_SHARD = 1 << 18
MAX_BROADCAST_NODES = 500_000
_NODES = ("shard int, key binary, parent_key binary, conv_id bigint, parent_conv_id bigint, depth bigint, "
          "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, path_tokens bigint, "
          "before_tokens bigint, ends string, ends_sha256 string")


def conversations_of(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``messages`` (role, text) in order of ``turn``, null first.

    Null roles and texts become empty.  Turns with one number follow role and
    text; rows without ``conv_id`` belong to no conversation and are left out.
    """
    message = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(message)).alias("m")).select(
        "conv_id", F.transform("m", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("messages"))


def closing(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The place of the parenthesis that closes each of those at ``opens``.

    ``excess`` counts open pairs after each place.  The first later place with
    less is found over a tree of minima: up until a block holds it, then down.
    """
    levels = [excess]
    while len(levels[-1]) > 1:
        if len(levels[-1]) % 2:
            levels[-1] = np.append(levels[-1], levels[-1][-1])
        levels.append(levels[-1].reshape(-1, 2).min(axis=1))
    wanted, at, height = excess[opens] - 1, opens + 1, np.zeros(len(opens), np.int64)
    open_yet = np.arange(len(opens))
    for level in levels:
        waiting = []
        # A block without it, then also the one beside it if both have one parent.
        for _ in range(2):
            missed = open_yet[level[at[open_yet]] > wanted[open_yet]]
            at[missed] += 1
            beside = at[missed] % 2 == 1
            up, open_yet = missed[~beside], missed[beside]
            at[up] //= 2
            height[up] += 1
            waiting.append(up)
        open_yet = np.concatenate(waiting)
    for h in range(height.max(), 0, -1):
        down = np.flatnonzero(height >= h)
        at[down] *= 2
        at[down] += levels[h - 1][at[down]] > wanted[down]
    return at


def _keys(path: list[bytes]) -> list[bytes]:
    """A digest of every beginning of the path, the empty one included."""
    digest, keys = hashlib.md5(), []
    for turn in [b"", *path]:
        digest.update(turn)
        keys.append(digest.digest())
    return keys


def shard_tree(shard: int, ids: list[int], paths: list[list[bytes]], words: np.ndarray) -> pa.RecordBatch:
    """Nodes of the tree of some sorted conversations, given by the digests and word counts of their turns.

    Nodes on the path of the first or the last conversation may go on in
    another shard: they get a ``key`` and the ids that end there instead of a digest.
    """
    n = len(ids)
    sizes = np.array([len(p) for p in paths])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    # What each conversation has in common with the one before, and the parent of its first new node.
    shared, parents, ends, path_nodes, nodes = np.zeros(n, np.int64), [-1], [], [], 0
    previous: list[bytes] = []
    for i, path in enumerate(paths):
        common = 0
        for a, b in zip(previous, path):
            if a != b:
                break
            common += 1
        new = len(path) - common + (i == 0)
        kept = common + (i > 0)
        del path_nodes[kept:]
        if i and new:
            parents.append(path_nodes[-1])
        parents.extend(range(nodes, nodes + new - 1))
        path_nodes.extend(range(nodes, nodes + new))
        nodes += new
        ends.append(path_nodes[-1])
        shared[i], previous = common, path
    closes = np.concatenate([[0], sizes[:-1] - shared[1:], [sizes[-1] + 1]])
    opens = np.concatenate([sizes - shared, [0]])
    opens[0] += 1
    steps = np.repeat(np.tile([-1, 1], n + 1), np.stack([closes, opens], axis=1).reshape(-1))
    conversation = np.repeat(np.repeat(np.arange(n + 1), 2), np.stack([closes, opens], axis=1).reshape(-1))
    excess = np.cumsum(steps)

    begin = np.flatnonzero(steps > 0)
    end = closing(excess, begin)
    depth, first, after = excess[begin] - 1, conversation[begin], conversation[end]
    members = after - first
    leaves = np.concatenate([[0], np.cumsum((steps[:-1] > 0) & (steps[1:] < 0))])
    parent = np.array(parents)
    children = np.bincount(parent[1:], minlength=nodes)
    lowest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max), np.stack([first, after], axis=1).reshape(-1))[::2]

    # Words of all members' turns from the node's depth on, less those of one copy of each node.
    upto = np.concatenate([[0], np.cumsum(words)])
    before = upto[offsets[first] + np.maximum(depth - 1, 0)] - upto[offsets[first]]
    own = np.where(depth > 0, np.append(words, 0)[offsets[first] + depth - 1], 0)
    once, whole = np.concatenate([[0], np.cumsum(own)]), upto[offsets]
    subtree = np.arange(nodes) + (end - begin + 1) // 2
    saved = whole[after] - whole[first] - members * before - (once[subtree] - once[:-1])

    spine = (first == 0) | (after == n)
    keys, parent_keys = [None] * nodes, [None] * nodes
    for path, on_path in ((paths[0], np.flatnonzero(first == 0)), (paths[-1], np.flatnonzero(after == n))):
        known = _keys(path)
        for node in on_path.tolist():
            keys[node] = known[depth[node]]
            parent_keys[node] = known[depth[node] - 1] if node else None
    for node in np.flatnonzero(~spine & spine[parent]).tolist():
        parent_keys[node] = keys[parent[node]]
    ending: dict[int, list[str]] = {}
    for i, node in zip(ids, ends):
        ending.setdefault(node, []).append(str(i))
    lists = [",".join(ending.get(i, ())) for i in range(nodes)]
    return pa.RecordBatch.from_arrays([
        pa.array([shard] * nodes, pa.int32()), pa.array(keys, pa.binary()), pa.array(parent_keys, pa.binary()),
        pa.array(lowest), pa.array(lowest[parent], mask=spine | spine[parent]), pa.array(depth), pa.array(members),
        pa.array(children), pa.array(leaves[end] - leaves[begin]), pa.array(saved), pa.array(before + own),
        pa.array(before), pa.array([x if s else None for x, s in zip(lists, spine)], pa.string()),
        pa.array([None if s else hashlib.sha256(x.encode()).hexdigest() for x, s in zip(lists, spine)], pa.string())],
        names=[c.split()[0] for c in _NODES.split(", ")])


def _merged_spines(spines: DataFrame) -> DataFrame:
    """One row per key of the nodes that several shards may share.

    Sums over shards count what two neighbours share twice: the beginning
    common to the last conversation of one and the first of the next.
    """
    earlier = Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    seen = spines.withColumns({"again": F.count("*").over(earlier) > 0,
                               "childless": F.coalesce(F.sum("n_children").over(earlier), F.lit(0)) == 0})
    edge = F.max(F.when(F.col("again"), F.struct("depth", "path_tokens", F.col("childless").cast("int").alias("leaf")))
                 ).over(Window.partitionBy("shard"))
    rest = seen.withColumn("edge", edge).select(
        "shard", "key", "parent_key", "conv_id", "depth", "n_convs", "ends",
        (F.col("n_children") - F.when(F.col("again") & (F.col("depth") < F.col("edge.depth")), 1).otherwise(0)).alias("n_children"),
        (F.col("n_leaves") - F.when(F.col("again"), F.col("edge.leaf")).otherwise(0)).alias("n_leaves"),
        (F.col("saved_tokens") + F.when(F.col("again"), F.col("edge.path_tokens") - F.col("before_tokens"))
         .otherwise(0)).alias("saved_tokens"))
    rest = stored(rest, "spines")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by key and shard, so the ids of a node pass in order and are never held at once.
        last, sha, empty = None, None, True
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if key != last:
                    if last is not None:
                        yield pa.RecordBatch.from_pydict({"of": [last], "ends_sha256": [sha.hexdigest()]})
                    last, sha, empty = key, hashlib.sha256(), True
                if ids:
                    sha.update(ids.encode() if empty else b"," + ids.encode())
                    empty = False
        if last is not None:
            yield pa.RecordBatch.from_pydict({"of": [last], "ends_sha256": [sha.hexdigest()]})

    digests = (rest.select("key", "ends", "shard").repartition("key").sortWithinPartitions("key", "shard")
               .mapInArrow(digest, "of binary, ends_sha256 string"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    return stored(rest.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *sums)
                  .join(digests, F.col("key") == F.col("of")).drop("of"), "merged-spines")


def prefix_tree(conversations: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """The tree of all beginnings of conversations (conv_id, messages of role and text).

    A node stands for the conversations that share their first ``depth``
    turns; depth 0 is all of them.  Per node: its smallest ``conv_id`` and that
    of its parent, members, children, childless nodes below it (itself included),
    tokens (words) saved below it if each node's last turn is kept once, and a
    digest of the ids that end there in order.

    Conversations without messages end at the root; an empty table has no
    nodes.  Rows that repeat an id are members each.  Texts of any length are
    replaced by digests before they are sorted; a node that very many conversations
    share spreads over shards.
    """
    role, text = (lambda m: F.coalesce(m["role"], F.lit(""))), (lambda m: F.coalesce(m["text"], F.lit("")))
    messages = F.coalesce("messages", F.array().cast(conversations.schema["messages"].dataType))
    paths = stored(conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.transform(messages, lambda m: F.unhex(F.md5(F.concat(
            F.length(role(m)).cast("string"), F.lit(" "), role(m), text(m)).cast("binary")))).alias("path"),
        F.transform(messages, lambda m: word_count(text(m))).alias("words")), "conversation-paths")
    turns = paths.agg(F.coalesce(F.sum(F.size("path") + 1), F.lit(0))).first()[0]
    parts = max(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")), turns // turns_per_shard + 1)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=None) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            words = pa.concat_arrays([c.flatten() for c in table["words"].chunks]).to_numpy(zero_copy_only=False)
            yield shard_tree(table["shard"][0].as_py(), table["conv_id"].to_pylist(), table["path"].to_pylist(), words)

    ranged = paths.repartitionByRange(parts, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = stored(ranged.withColumn("shard", F.spark_partition_id()).mapInArrow(encode, _NODES), "tree-nodes")
    spines = _merged_spines(nodes.where(F.col("key").isNotNull()))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = nodes.where(F.col("key").isNull())
    values = [c for c in names if c != "parent_conv_id"]
    below = inner.where(F.col("parent_key").isNotNull()).select("parent_key", *values).union(
        spines.select("parent_key", *values))
    tops = spines.select(F.col("key").alias("top"), F.col("conv_id").alias("parent_conv_id"))
    small = bounded_broadcast(tops, MAX_BROADCAST_NODES)
    joined = below.join(tops if small is None else small, F.col("parent_key") == F.col("top"), "left")
    return inner.where(F.col("parent_key").isNull()).select(names).union(joined.select(names))
