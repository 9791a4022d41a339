"""Find groups of texts that share most of their word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  If the shingles of all texts are put in one order,
rare ones first, two similar texts must share one of the first few of
each: their prefixes.  Texts with equal sets are one node of the search,
and nodes with equal prefixes and set sizes one group.  Groups that share a
prefix shingle are candidates; their members are compared in full.

Only components are asked for, so each group is first compared with the smallest
member of one list of groups that share a shingle.  Pairs that this leaves
in different components are then compared one by one, so no link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import pack, read_table, small_batches, stored, unpack
from seisflow.llm.shingles import rolling_shingles, shingle_sets, word_hashes
from seisflow.operators.components import connected_components
from seisflow.operators.joins import bounded_broadcast

WIDTH = 5
PERCENT = 80

# Frequencies only set the order of shingles, so hashed counters of a fixed number will do.
COUNTERS = 1 << 20
_COUNTER_PARTS = 64
# Words of 64 bits that tell for each slot whether a set has an odd number of shingles there.
PARITY_WORDS = 4
MAX_BROADCAST_IDS = 500_000


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(COUNTERS - 1)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each counter are over all texts, in steps of a half power of two.

    Shingles across the edge of two texts count too: they are few, and the order of shingles is free.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(COUNTERS, np.int64)
        for batch in small_batches(batches, lambda b: b.column(0)):
            totals += np.bincount(_counter(rolling_shingles(word_hashes(batch.column(0))[0], width)), minlength=COUNTERS)
        if totals.any():
            yield pa.RecordBatch.from_pydict({"part": range(_COUNTER_PARTS), "totals": [
                t.astype("<u4" if t.max() < 1 << 32 else "<u8").tobytes() for t in np.split(totals, _COUNTER_PARTS)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                size = len(data) * _COUNTER_PARTS // COUNTERS
                sums[part] = sums.get(part, 0) + np.frombuffer(data, f"<u{size}").astype(np.int64)
        if sums:
            classes = [(2 * np.log2(s + 1)).astype(np.uint8).tobytes() for s in sums.values()]
            yield pa.RecordBatch.from_pydict({"part": list(sums), "totals": classes})

    schema = "part bigint, totals binary"
    rows = texts.mapInArrow(count, schema).repartition(_COUNTER_PARTS, "part").mapInArrow(add, schema).collect()
    classes = np.zeros((_COUNTER_PARTS, COUNTERS // _COUNTER_PARTS), np.uint8)
    for row in rows:
        classes[row["part"]] = np.frombuffer(row["totals"], np.uint8)
    return classes.reshape(-1)


def _prefix(shingles: np.ndarray, frequencies: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles of a set: as many as a similar set can't all lack.

    Each is given by its place in the common order: its frequency, then its
    hash without the last bits.  Two shingles with one place only add candidates.
    """
    places = frequencies[_counter(shingles)].astype(np.uint64) << np.uint64(56) | shingles >> np.uint64(8)
    places.sort()
    return places[:len(places) - (len(places) * percent + 99) // 100 + 1].view(np.int64)


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _node(shingles: np.ndarray) -> int:
    return _digest(shingles.tobytes())


def _parity(shingles: np.ndarray, slots: int) -> np.ndarray:
    """One bit per slot of the hash.  Two sets differ in as many shingles as bits, or more."""
    slot = (shingles >> np.uint64(20)).astype(np.int64) % slots
    return np.packbits(np.bincount(slot, minlength=slots) % 2 == 1)


def _profile(shingles: np.ndarray) -> bytes:
    """Parity over four times as many slots as shingles, or up to twice that: a power of two, 512 at least."""
    return _parity(shingles, max(512, 1 << (4 * len(shingles) - 1).bit_length())).tobytes()


def _differing(a: bytes, b: bytes) -> int:
    """In how many shingles two sets with these profiles differ at least."""
    x, y = (np.frombuffer(p, np.uint8) for p in sorted((a, b), key=len))
    # The halves of a profile make the profile over half as many slots.
    while len(y) > len(x):
        y = y[:len(y) // 2] ^ y[len(y) // 2:]
    return int(np.bitwise_count(x ^ y).sum())


def _similar(common: int, sizes: int, percent: int) -> bool:
    """Whether sets with ``common`` shared shingles and ``sizes`` in total reach the similarity."""
    return 100 * common >= percent * (sizes - common)


def _prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per row of ``docs``: its node (a digest of its shingle set), set size, prefix and prefix group."""
    frequencies = shingle_frequencies(docs.select("text"), width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(1)):
            nodes, sizes, groups, prefixes, parities, profiles = [], [], [], [], [], []
            for s in shingle_sets(batch.column(1), width):
                prefix = _prefix(s, frequencies, percent)
                nodes.append(_node(s))
                sizes.append(len(s))
                groups.append(_digest(prefix.tobytes() + len(s).to_bytes(8, "little")))
                prefixes.append(prefix)
                parities.append(_parity(s, 64 * PARITY_WORDS).view(np.int64).tolist())
                profiles.append(_profile(s))
            lengths = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(groups, pa.int64()),
                pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(np.concatenate(prefixes))),
                pa.StructArray.from_arrays([pa.array(w, pa.int64()) for w in zip(*parities)],
                                           names=[f"w{i}" for i in range(PARITY_WORDS)]),
                pa.array(profiles, pa.binary())],
                names=["doc_id", "node", "size", "group", "prefix", "parity", "profile"])

    words = ",".join(f"w{i}:bigint" for i in range(PARITY_WORDS))
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id bigint, node bigint, size bigint, group bigint, prefix array<bigint>, parity struct<{words}>, "
             "profile binary")


def _shared(postings: DataFrame) -> DataFrame:
    """Rows (shingle, several, ...) of the shingles that more than one group has, or a group of several members.

    ``n`` is 2 for two groups of one member each; any more, or a larger group, give 3 at least.  It is
    counted where the rows of a shingle meet, so that they are shuffled once.
    """
    count = F.sum(F.when(F.col("several"), 3).otherwise(1)).over(Window.partitionBy("shingle"))
    return postings.withColumn("n", count).where("n > 1")


def _may_link(left: str, right: str, percent: int) -> Column:
    """Whether two sets can be similar, given their sizes, the places of a shingle they share, and their parities."""
    size, other = F.col(f"{left}.size"), F.col(f"{right}.size")
    common = F.least(size - F.col(f"{left}.place"), other - F.col(f"{right}.place"))
    differing = sum(F.bit_count(F.col(f"{left}.parity.w{i}").bitwiseXOR(F.col(f"{right}.parity.w{i}")))
                    for i in range(PARITY_WORDS))
    return (common * (100 + percent) >= (size + other) * percent) & (
        differing * (100 + percent) <= (size + other) * (100 - percent))


def _with_both(pairs: DataFrame, values: DataFrame, *names: str) -> DataFrame:
    """Pairs (a, b) with the columns ``names`` of either node: first of both the first, and so on."""
    left = values.select(F.col("node").alias("a"), *[F.col(n).alias(f"{n}_a") for n in names])
    right = values.select(F.col("node").alias("b"), *[F.col(n).alias(f"{n}_b") for n in names])
    return pairs.join(left, "a").join(right, "b").select("a", "b", *[f"{n}_{side}" for n in names for side in "ab"])


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose whole shingle sets are similar.

    Profiles rule most others out first, as they bound in how many shingles two sets differ.
    """
    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for *sizes, a, b in zip(*(batch.column(i).to_pylist() for i in range(2, 6))):
                keep.append(_differing(a, b) * (100 + percent) <= sum(sizes) * (100 - percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    pairs = stored(_with_both(pairs, nodes, "size", "profile").mapInArrow(possible, "a bigint, b bigint"), "candidate-pairs")
    asked = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    ids = stored(nodes.join(asked, "node", "left_semi").select(F.col("id").alias("doc_id")).distinct(),
                 "candidate-ids")
    side = bounded_broadcast(ids, MAX_BROADCAST_IDS)
    texts = docs.select("doc_id", "text").join(ids if side is None else side, "doc_id", "left_semi").select("text")

    def collect_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(0)):
            sets = shingle_sets(batch.column(0), width)
            yield pa.RecordBatch.from_arrays([pa.array(map(_node, sets), pa.int64()),
                                              pa.array([s.tobytes() for s in sets], pa.binary())],
                                             names=["node", "shingles"])

    # Ids that repeat with the same text give equal rows.
    sets = texts.mapInArrow(collect_sets, "node bigint, shingles binary").dropDuplicates(["node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                total = len(a) + len(b)
                keep.append(_similar(total - len(np.union1d(a, b)), total, percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return stored(_with_both(pairs, sets, "shingles").mapInArrow(compare, "a bigint, b bigint"), "links")


def _list_parts(nodes: DataFrame, lists: DataFrame, components: DataFrame,
                turn: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Members of each list; those outside its largest component; and one of that component, by turns."""
    placed = stored(nodes.join(components, "node", "left").select(
        "group", "node", "parity", F.coalesce("component", "node").alias("component")), "placed-nodes")
    members = stored(lists.drop("node", "parity").join(placed, "group").select(
        "shingle", "component", "before", F.struct("node", "size", "place", "parity").alias("entry")), "list-members")
    order = F.struct(F.xxhash64("entry.node", F.lit(turn)).alias("order"), "entry")
    largest = stored(members.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("one"))
                     .groupBy("shingle").agg(F.max(F.struct("n", "component", "one")).alias("top"),
                                             F.count(F.lit(1)).alias("parts")).where("parts > 1")
                     .select("shingle", F.col("top.component").alias("largest"), F.col("top.one.entry").alias("head")),
                     "mixed-lists")
    rest = stored(members.join(largest.drop("head"), "shingle").where("component != largest").select(
        "shingle", F.col("component").alias("other"), F.col("entry").alias("rest"), F.col("before").alias("rest_before")),
        "list-rests")
    return members, rest, largest.select("shingle", "head")


def link_similar(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Components of documents (doc_id, text) under similarity of ``percent`` or more.

    Returns a row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id of its component.  A null text or one
    without words has no shingles and is linked with nothing.  Rows with one
    id and different texts are judged by their own text.  A row without an id
    gets the component of its text, which is null if no other row has an id.
    """
    rows = stored(_prefixes(docs, width, percent), "prefixes")
    # One row per node; copies meet in the map tasks already.
    nodes = stored(rows.where("size > 0").groupBy("node").agg(
        F.min("doc_id").alias("id"), F.min(F.struct("group", "size", "parity", "profile")).alias("g"))
        .select("node", "id", "g.*"), "nodes")
    # A group goes by its smallest node; most have one member only.
    several = stored(nodes.groupBy("group").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members"))
                     .where("members > 1").select("group", "first"), "larger-groups")
    grouped = stored(nodes.select("node", "group", "parity").join(several, "group", "left").select(
        "node", "parity", F.coalesce("first", "node").alias("group")), "grouped-nodes")
    groups = rows.where("size > 0").groupBy("group", "size").agg(
        F.min("node").alias("node"), F.max("node").alias("last"), F.first("prefix").alias("prefix"))
    postings = groups.select(F.posexplode("prefix").alias("place", "shingle"), "node", "size",
                             (F.col("node") != F.col("last")).alias("several"))
    before = F.lag("shingle").over(Window.partitionBy("node").orderBy("place"))
    lists = stored(_shared(postings).join(nodes.select("node", "parity"), "node").withColumn("before", before),
                   "shared-shingles")

    # First round.  A list of two is one pair.  In longer ones, each group meets the head of a list, the
    # one it shares most lists with, and the members of a group meet its head.
    entry = F.struct("node", "size", "place", "parity")
    two = (lists.where("n = 2").groupBy("shingle").agg(F.min(entry).alias("head"), F.max(entry).alias("entry"))
           .where(_may_link("entry", "head", percent))
           .select(F.col("head.node").alias("a"), F.col("entry.node").alias("b")))
    lists = lists.where("n > 2").select("shingle", F.col("node").alias("group"), "node", "size", "place", "parity",
                                         "before")
    heads = stored(lists.groupBy("shingle").agg(F.min(entry).alias("head")), "list-heads")
    stars = (lists.select("shingle", entry.alias("entry")).join(heads, "shingle")
             .where(_may_link("entry", "head", percent) & (F.col("entry.node") != F.col("head.node")))
             .groupBy(F.col("entry.node").alias("b"), F.col("head.node").alias("a")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("b").agg(F.max(F.struct("n", "a")).alias("most")))
    inside = grouped.where("node != group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    links = _verified(stars.select(F.col("most.a").alias("a"), "b")
                      .union(inside).union(two), docs, nodes, width, percent)
    components = connected_components(links)

    # More rounds: expand groups to members, and compare what is outside the largest component of
    # a list with one of its members, another one each round, as long as that links most of them.
    turn = 0
    while True:
        turn += 1
        members, rest, heads = _list_parts(grouped, lists, components, turn)
        pairs = stored(rest.join(heads, "shingle").where(_may_link("rest", "head", percent))
                       .groupBy(F.col("rest.node").alias("b")).agg(F.min(F.struct(
                           F.xxhash64("head.node", "rest.node", F.lit(turn)).alias("order"), "head.node")).alias("h"))
                       .select(F.col("h.node").alias("a"), "b"), "round-pairs")
        found = _verified(pairs, docs, nodes, width, percent)
        n_found = found.count()
        if n_found:
            links = links.union(found)
            components = connected_components(links)
        if 2 * n_found <= pairs.count():
            break

    # Last round: all pairs of a list that are still apart.  Pairs inside its largest component
    # need no look, so a list of copies stays short.
    if n_found:
        members, rest, _ = _list_parts(grouped, lists, components, turn)
    # Two that share the list before, too, have met there.
    apart = (members.join(rest, "shingle").where("component != other").where(_may_link("entry", "rest", percent))
             .where(~F.col("before").eqNullSafe(F.col("rest_before")) | F.col("before").isNull()))
    more = _verified(apart.select(F.col("entry.node").alias("a"), F.col("rest.node").alias("b")), docs, nodes, width,
                     percent)
    if not more.isEmpty():
        components = connected_components(links.union(more))
    joined = nodes.join(components, "node", "left").select("node", "id", F.coalesce("component", "node").alias("c"))
    ids = joined.groupBy("c").agg(F.min("id").alias("component_id"))
    labels = stored(joined.join(ids, "c").select(F.col("node").alias("known"), "component_id"), "component-ids")
    return rows.join(labels, F.col("node") == F.col("known"), "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def one_per_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id, null last.

    Rows that share both id and text are one document, also without an id.
    Rows that share an id only are judged by their own text.
    """
    packed = pack(docs, F.col("doc_id").alias("id"), F.col("text").alias("text"),
                  F.xxhash64("doc_id", F.coalesce("text", F.lit("")), F.col("text").isNull()).alias("document"))
    groups = link_similar(packed.select(F.col("document").alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("document"), "component_id").distinct()
    ids = packed.select("document", "id").distinct()
    first = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "document"))
    kept = stored(groups.join(ids, "document").groupBy("component_id").agg(first.alias("first"))
                  .select("first.document"), "kept-documents")
    return unpack(packed.join(kept, "document", "left_semi").dropDuplicates(["document"]), docs.columns)


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents that share 85 % of their 4-word shingles."""
    return link_similar(read_table(spark, data_dir, "documents"), width=4, percent=85)
