"""Remove byte strings of a given length that an earlier document already has.

Repeats are found in suffix order.  Every task builds Burrows-Wheeler
transforms of small shards of text and merges them: the interleave of all
shards starts unsorted and is refined one letter a step, by following each
transform, so no suffix is sorted twice.  Each step also tells which
neighbours still agree; after as many steps as the wanted length, runs of
agreeing neighbours are the repeated strings.

To spread this over tasks, each string of the wanted length is dealt by the
smallest hash among the shorter strings inside it, which equal strings have
in common.  Hashes that occur in one document only are left out beforehand,
and so are texts that an earlier document has in full.
Strings that have too little in common with any other take no part in a merge.
Under a hash that very many texts share, strings are dealt out one by one
instead, so what one task merges does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import pack, read_table, small_batches, stored, text_bytes, unpack
from seisflow.llm.shingles import _powers, mixed
from seisflow.operators.joins import bounded_broadcast

LENGTH = 50
# Length of the strings whose hashes deal out the longer ones.
INNER = 24
NO_ID = (1 << 63) - 1
# Strings merged at once and in one shard, few enough for a processor's cache; keys are never parted.
MERGED_STRINGS = 1 << 12
SHARD_STRINGS = 1 << 8
# Runs of strings under one key from which on they are not merged together.
CROWDED_RUNS = 1 << 10
# Bytes of text whose runs one task compares, and runs that a task gathers before it deals them out.
PART_BYTES = 1 << 25
GATHERED_RUNS = 1 << 19
MAX_BROADCAST_COPIES = 500_000
# A run as it is dealt out: the rest of its key, its document, first start and number of starts.
RUN_FIELDS = ("<u4", "<i8", "<i4", "u1")


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place in ``data`` that has so many after it."""
    power, inverse = _powers(max(20, (len(data) - 1).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    return mixed((sums[length:] - sums[:-length]) * inverse[:len(data) - length + 1])


def string_keys(texts: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one key: key, text, first start in the text, number of starts.

    A run has at most ``length - INNER + 1`` starts, so its text stays short.
    """
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    low = string_hashes(data, INNER)
    # Smallest of ``span`` neighbours, by doubling.
    span, width = length - INNER + 1, 1
    while width < span:
        step = min(width, span - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.flatnonzero(owner[:len(low)] == owner[length - 1:])
    if not len(starts):
        return none, none, none, none
    keys = low[starts].view(np.int64)
    new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (np.diff(starts) > 1)])
    run = np.flatnonzero(new)
    place = np.arange(len(starts)) - run[np.cumsum(new) - 1]
    first = np.flatnonzero(place % span == 0)
    count = np.diff(np.append(first, len(starts)))
    text = owner[starts[first]]
    return keys[first], text, starts[first] - offsets[text], count


def pack_runs(*fields: np.ndarray) -> bytes:
    """Fields of ``RUN_FIELDS`` in little space: bytes of one weight side by side, documents as differences."""
    key, ids, start, count = fields
    fields = key, np.diff(ids, prepend=0), start, count
    planes = [np.ascontiguousarray(f.astype(kind)).view(np.uint8).reshape(len(f), -1).T.tobytes()
              for f, kind in zip(fields, RUN_FIELDS)]
    return pa.compress(b"".join(planes), codec="zstd", asbytes=True)


def unpack_runs(data: bytes, n: int) -> list[np.ndarray]:
    """The fields of ``n`` packed runs."""
    sizes = [np.dtype(kind).itemsize for kind in RUN_FIELDS]
    planes = np.frombuffer(pa.decompress(data, n * sum(sizes), codec="zstd", asbytes=True), np.uint8).reshape(-1, n)
    ends = np.cumsum(sizes)
    key, ids, start, count = (np.ascontiguousarray(planes[end - size:end].T).view(kind).ravel()
                              for kind, size, end in zip(RUN_FIELDS, sizes, ends))
    return [key, np.cumsum(ids), start, count]


def shared_runs(texts: DataFrame, length: int, parts: int) -> DataFrame:
    """Runs of strings (id, key, run, crowded) whose key more than one document of ``texts`` (id, text) has.

    ``run`` holds the first start, and in its last 8 bits the number of starts.
    Keys are dealt to ``parts`` groups; tasks send all runs for one group in one
    packed row, and only shared runs become rows of their own.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt(runs: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
            key, *rest = map(np.concatenate, zip(*runs))
            key = key.view(np.uint64)
            part = (key >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part.astype(np.min_scalar_type(parts)), kind="stable")
            fields = [f[order] for f in (key & np.uint64(0xFFFFFFFF), *rest)]
            known, begin = np.unique(part[order], return_index=True)
            ends = np.append(begin[1:], len(order))
            return pa.RecordBatch.from_arrays(
                [pa.array(known.astype(np.int64)), pa.array(ends - begin),
                 pa.array([pack_runs(*(f[a:b] for f in fields)) for a, b in zip(begin, ends)], pa.binary())],
                names=["part", "n", "runs"])

        waiting, n = [], 0
        for batch in small_batches(batches, lambda b: b.column(1)):
            key, text, start, count = string_keys(batch.column(1), length)
            if len(key):
                waiting.append((key, batch.column(0).to_numpy()[text], start, count))
                n += len(key)
            if n >= GATHERED_RUNS:
                yield dealt(waiting)
                waiting, n = [], 0
        if waiting:
            yield dealt(waiting)

    def compare(group: pa.Table) -> pa.Table:
        packed = zip(group["runs"].to_pylist(), group["n"].to_pylist())
        key, ids, start, count = map(np.concatenate, zip(*(unpack_runs(data, n) for data, n in packed)))
        order = np.argsort(key, kind="stable")
        begin = np.flatnonzero(np.diff(key[order].astype(np.int64), prepend=-1))
        sizes = np.diff(np.append(begin, len(order)))
        shared = np.minimum.reduceat(ids[order], begin) != np.maximum.reduceat(ids[order], begin)
        found = order[np.repeat(shared, sizes)]
        whole = key[found].astype(np.int64) | group["part"][0].as_py() << 32
        return pa.table({"id": ids[found], "key": whole, "run": start[found].astype(np.int64) << 8 | count[found],
                         "crowded": np.repeat(sizes > CROWDED_RUNS, sizes)[np.repeat(shared, sizes)]})

    return texts.select("id", "text").mapInArrow(deal, "part bigint, n bigint, runs binary").groupBy("part").applyInArrow(
        compare, "id bigint, key bigint, run bigint, crowded boolean")


class Shard:
    """Strings with their Burrows-Wheeler transform.

    Strings are read as rings that end with a mark below all bytes.  ``string``
    and ``place`` tell the suffix of each row, ``letters`` what stands before it.
    """

    def __init__(self, strings: list[bytes]):
        sizes = np.array([len(s) + 1 for s in strings])
        begin = np.cumsum(sizes) - sizes
        text = np.zeros(sizes.sum(), np.uint16)
        ends = begin + sizes - 1
        inside = np.ones(len(text), bool)
        inside[ends] = False
        text[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
        string = np.repeat(np.arange(len(strings)), sizes)
        place = np.arange(len(text)) - begin[string]
        # Sort rings by doubling the compared length.
        rank, step, longest = text.astype(np.int64), 1, sizes.max()
        while True:
            ahead = rank[begin[string] + (place + step) % sizes[string]]
            key = rank * (len(text) + 257) + ahead
            order = np.argsort(key, kind="stable")
            new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty_like(rank)
            rank[order] = new
            step *= 2
            if step >= 2 * longest or new[-1] == len(text) - 1:
                break
        self.string, self.place = string[order], place[order]
        self.letters = text[begin[self.string] + (self.place - 1) % sizes[self.string]]


def merge_shards(shards: list[Shard], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge transforms until rows are in order of their first ``length`` letters.

    Returns the rows of all shards (numbered in a row) in that order, for each
    whether it differs from the row before, and the number of first letters it
    shares with it, at most ``length``.
    """
    letters = np.concatenate([s.letters for s in shards])
    # Letters are sorted at every step: number those that occur, which takes a byte each for any UTF-8 text.
    number = np.cumsum(np.bincount(letters) > 0) - 1
    letters = number.astype(np.min_scalar_type(number[-1]))[letters]
    # Rows of a shard keep their order, so the next row of each is all the interleave has to tell.
    source = np.repeat(np.arange(len(shards)), [len(s.letters) for s in shards])
    begin = np.searchsorted(source, np.arange(len(shards)))
    interleave = source.astype(np.min_scalar_type(len(shards)))
    group = np.zeros(len(letters), np.int64)
    common = np.full(len(letters), length)
    rows = np.arange(len(letters))
    for step in range(length):
        order = np.argsort(letters[rows], kind="stable")
        sorted_letters, sorted_group = letters[rows[order]], group[order]
        interleave = interleave[order]
        new = np.concatenate([[True], (sorted_letters[1:] != sorted_letters[:-1])
                              | (sorted_group[1:] != sorted_group[:-1])])
        common[new & (common == length)] = step
        group = np.cumsum(new)
        by_shard = np.argsort(interleave, kind="stable")
        rows = np.empty_like(by_shard)
        rows[by_shard] = np.arange(len(letters))
    return rows, np.diff(group, prepend=0) > 0, common


def earliest_holders(strings: list[bytes], ids: np.ndarray, length: int) -> list[np.ndarray]:
    """For each start in each string: the smallest id of a string that holds the same ``length`` bytes."""
    shards = [Shard(strings[i:i + SHARD_STRINGS]) for i in range(0, len(strings), SHARD_STRINGS)]
    rows, new, _ = merge_shards(shards, length)
    string = np.concatenate([s.string + i * SHARD_STRINGS for i, s in enumerate(shards)])[rows]
    place = np.concatenate([s.place for s in shards])[rows]
    sizes = np.array([len(s) - length + 1 for s in strings])
    whole = place < sizes[string]
    group = np.cumsum(new)[whole] - 1
    string, place = string[whole], place[whole]
    lowest = np.full(group.max() + 1, NO_ID)
    np.minimum.at(lowest, group, ids[string])
    begin = np.cumsum(sizes) - sizes
    found = np.empty(sizes.sum(), np.int64)
    found[begin[string] + place] = lowest[group]
    return np.split(found, begin[1:])


def may_share(strings: list[bytes], keys: np.ndarray, length: int) -> np.ndarray:
    """Whether each string has ``length - 1`` bytes in a row in common with another of its key, judged by hashes.

    Without that it has no ``length`` bytes in common with any, so a merge can do without it.
    """
    inner = length - 1
    sizes = np.array([len(s) for s in strings])
    hashes = string_hashes(np.frombuffer(b"".join(strings), np.uint8), inner)
    owner = np.repeat(np.arange(len(strings)), sizes)
    inside = owner[:len(hashes)] == owner[inner - 1:]
    hashes, owner = hashes[inside], owner[:len(hashes)][inside]
    hashes = mixed(hashes + keys.view(np.uint64)[owner])
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    # Owners of one hash are in order, so the first and the last tell whether there are several.
    several = owner[begin] != owner[np.append(begin[1:], len(owner)) - 1]
    found = np.zeros(len(strings), bool)
    found[owner[np.repeat(several, np.diff(np.append(begin, len(owner))))]] = True
    return found


def remove_covered(data: bytes, starts: np.ndarray, length: int) -> tuple[bytes, int, int]:
    """What is left without the ``length`` bytes from each start; bytes removed; runs removed."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    gone = np.cumsum(change[:-1]) > 0
    runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def holders_one_by_one(pieces: DataFrame, length: int) -> DataFrame:
    """``earliest_holders`` of pieces (digest, string, id), with each string of ``length`` bytes dealt by itself.

    Takes more rows than a merge, but no task needs all pieces that have something in common.
    """
    strings = F.transform(F.sequence(F.lit(0), F.length("string") - length),
                          lambda i: F.substring("string", i + 1, F.lit(length)))
    each = pieces.select("digest", "id", F.posexplode(strings).alias("place", "part"))
    firsts = stored(each.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                    .where("first != last").select("part", "first"), "string-firsts")
    found = F.array_sort(F.collect_list(F.struct("place", F.coalesce("first", "id").alias("holder"))))
    return each.join(firsts, "part", "left").groupBy("digest").agg(found.alias("found")).select(
        F.col("digest").alias("piece"), F.col("found.holder").alias("holders"))


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, keep: list[str] | None = None) -> DataFrame:
    """Remove every byte of ``text`` inside a string of ``length`` bytes that an earlier document has.

    Earlier means a smaller ``doc_id``; documents without one come last.
    Strings are judged on the input and never cross documents.  Adds
    ``kept_text`` (binary: a cut may split a letter), ``n_bytes``,
    ``n_removed`` and ``n_spans``.  A null text counts as empty.  Rows that share
    an id don't affect each other.
    """
    names = keep or docs.columns
    numbered = pack(docs, F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"),
                    F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias("version"), keep=names)
    texts = numbered.select("id", "version", "text")

    # A text that an earlier document has in full goes in full.
    firsts = stored(texts.groupBy("version").agg(F.min("id").alias("first"), F.max(F.octet_length("text")).alias("size")),
                    "text-firsts")
    copies = stored(texts.select("id", "version").distinct().join(firsts, "version").where("id > first")
                    .select("id", "version"), "copied-texts")
    side = bounded_broadcast(copies, MAX_BROADCAST_COPIES)
    originals = texts.join(copies if side is None else side, ["id", "version"], "left_anti")
    parts = 64 + (firsts.agg(F.sum("size")).first()[0] or 0) // PART_BYTES
    asked = stored(shared_runs(originals, length, parts).groupBy("id").agg(
        F.collect_set(F.struct("key", "run", "crowded")).alias("runs")), "shared-runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(2)):
            row, found, strings = [], [], []
            for i, (text, runs) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                data = text.encode()
                for run in runs:
                    start, count = run["run"] >> 8, run["run"] & 255
                    # Runs of another text with this id may reach beyond the end of this one.
                    string = data[start:start + count + length - 1]
                    if len(string) >= length:
                        row.append(i)
                        found.append((run["key"], run["crowded"], start))
                        strings.append(string)
            if row:
                key, crowded, start = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(key),
                     pa.array(crowded), pa.array(start), pa.array(strings, pa.binary())],
                    names=["id", "version", "key", "crowded", "start", "string"])

    pieces = stored(originals.join(asked, "id").select("id", "version", "text", "runs").mapInArrow(
        cut, "id bigint, version binary, key bigint, crowded boolean, start bigint, string binary"), "shared-strings")
    digest = F.unhex(F.md5("string")).alias("digest")
    # Equal pieces are merged once, for the smallest id.  A key that is not crowded has few, so they meet after the shuffle.
    distinct = (pieces.where("not crowded").select("key", "string", "id").repartition("key").groupBy("key", "string")
                .agg(F.min("id").alias("id"), F.max("id").alias("last")).select("key", "string", digest, "id", "last"))
    crowded = pieces.where("crowded").groupBy("string").agg(F.min("id").alias("id")).select("string", digest, "id")

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solve(table: pa.Table) -> pa.RecordBatch:
            key, ids = table["key"].to_numpy(), table["id"].to_numpy()
            # A piece that is alone under its key has no other text to be merged with.
            alone = np.diff(key, prepend=key[0] - 1) != 0
            alone[:-1] &= alone[1:]
            rest = np.flatnonzero(~alone)
            strings = table["string"].take(pa.array(rest)).to_pylist()
            if len(rest):
                shared = may_share(strings, key[rest], length)
                rest, strings = rest[shared], [s for s, may in zip(strings, shared) if may]
            held = dict(zip(rest.tolist(), earliest_holders(strings, ids[rest], length))) if len(rest) else {}
            # A piece of one document is of use only if an earlier one holds a part of it.
            several = table["last"].to_numpy() != ids
            several[[i for i, holders in held.items() if (holders < ids[i]).any()]] = True
            told = np.flatnonzero(several)
            sizes = pc.binary_length(table["string"]).to_numpy()
            found = [held[i] if i in held else np.full(sizes[i] - length + 1, ids[i]) for i in told.tolist()]
            return pa.RecordBatch.from_arrays(
                [table["digest"].take(pa.array(told)).combine_chunks(), pa.array(found, pa.list_(pa.int64()))],
                names=["piece", "holders"])

        # Rows come in order of their key: merge many keys at once, but never part one.
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if waiting is None else pa.concat_tables([waiting, table])
            key = table["key"].to_numpy()
            at = 0
            while table.num_rows - at > MERGED_STRINGS:
                end = int(np.searchsorted(key, key[at + MERGED_STRINGS]))
                end = end if end > at else int(np.searchsorted(key, key[at], side="right"))
                if end == table.num_rows:
                    break
                yield solve(table.slice(at, end - at))
                at = end
            waiting = table.slice(at)
        if waiting is not None and waiting.num_rows:
            yield solve(waiting)

    held = stored(distinct.sortWithinPartitions("key").mapInArrow(
        holders, "piece binary, holders array<bigint>").union(holders_one_by_one(crowded, length)), "earliest-holders")
    repeats = (pieces.select("id", "version", "start", digest).join(held, F.col("digest") == F.col("piece"))
               .select("id", "version", F.filter(F.transform(
                   "holders", lambda x, i: F.when(x < F.col("id"), F.col("start") + i)), lambda x: x.isNotNull())
                   .alias("starts")).where(F.size("starts") > 0)
               .groupBy("id", "version").agg(F.flatten(F.collect_list("starts")).alias("starts")))
    known = stored(copies.select("id", "version", F.lit(True).alias("copy")).join(
        repeats, ["id", "version"], "full").select(F.col("id").alias("known_id"), F.col("version").alias("known"),
                                                   "copy", "starts"), "repeats")
    joined = numbered.join(known, (F.col("id") == F.col("known_id")) & (F.col("version") == F.col("known")), "left")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(1)):
            rows = []
            for text, copy, starts in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                data = text.encode()
                if copy and len(data) >= length:
                    rows.append((b"", len(data), len(data), 1))
                elif starts:
                    kept, removed, spans = remove_covered(data, np.array(starts), length)
                    rows.append((kept, len(data), removed, spans))
                else:
                    rows.append((data, len(data), 0, 0))
            kept, *counts = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *[pa.array(c, pa.int64()) for c in counts]],
                names=["row", "kept_text", "n_bytes", "n_removed", "n_spans"])

    rows = joined.select("row", "text", "copy", "starts")
    added = {"kept_text": F.lit(b""), "n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"),
             "n_spans": F.lit(0).cast("long")}
    out = rows.select("row", *[v.alias(k) for k, v in added.items()]).schema
    return unpack(rows.mapInArrow(clean, out), names, **{c: F.col(c) for c in added})


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document earlier documents have, and a digest of the rest."""
    cleaned = drop_repeated_passages(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
