"""Order documents along a Hilbert curve and cut them into shards.

Several columns are quantised into cells with about equal numbers of rows.
The curve visits the cells so that neighbours on it are neighbours in every
column.  Each shard is a run of the curve and holds a narrow range of all
these columns, so a filter on any of them skips most shards by their
minimum and maximum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seisflow.llm.common import let, pack, read_table, stored, unpack

BITS = 4
SHARDS = 16


def with_running_total(df: DataFrame, order: list[str], amount: Column) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over the rows before each in ``order``, and ``total``, that of all.

    Rows are dealt out by ranges of the order, which are summed by themselves
    and then meet as one row per range.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.withColumn("amount", amount).repartitionByRange(parts, *order)
                    .withColumn("range", F.spark_partition_id()), "ranges")
    sums = ranged.groupBy("range").agg(F.sum("amount").alias("sum"))
    earlier = sums.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("offset"),
                          F.sum("sum").over(Window.partitionBy()).alias("total"))
    inside = F.sum("amount").over(Window.partitionBy("range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)) - F.col("amount")
    return ranged.withColumn("inside", inside).join(F.broadcast(earlier), "range").withColumn(
        "before", F.col("inside") + F.col("offset")).drop("range", "inside", "offset", "amount")


def quantised(df: DataFrame, column: str, cells: int) -> Column:
    """The cell of ``column`` from 0 to ``cells`` - 1: cells follow its order and hold about equal numbers of rows.

    Rows with one value share a cell; null is in the first.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
    middle = F.expr(f"(2 * before + n) * {cells} div (2 * total)")
    # One row per cell.
    bounds = with_running_total(counts, ["value"], F.col("n")).groupBy(middle.alias("cell")).agg(
        F.min("value").alias("low")).orderBy("cell").collect()
    steps = zip([0, *[b["cell"] for b in bounds]], bounds)
    return sum([F.when(F.col(column) >= F.lit(b["low"]), b["cell"] - before).otherwise(0) for before, b in steps], F.lit(0))


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a point given by one cell of ``bits`` bits per dimension.

    From the highest bit to the lowest, each dimension turns or mirrors the
    part of the cube that the lower bits address; a Gray code then puts the
    bits of all dimensions in the order in which the curve passes them.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("axis"))
                      for b in range(bits - 1, 0, -1) for d in range(n)])

    def turn(point: Column, step: Column) -> Column:
        low = step["bit"] - 1
        value, first = point[step["axis"]], point[0]
        mirrored = value.bitwiseAND(step["bit"]) != 0
        swap = first.bitwiseXOR(value).bitwiseAND(low)
        return F.transform(point, lambda x, i: x.bitwiseXOR(
            F.when(mirrored, F.when(i == 0, low).otherwise(0))
            .when((step["axis"] != 0) & ((i == 0) | (i == step["axis"])), swap).otherwise(0)))

    start = F.array(*[c.cast("int") for c in cells])
    turned = F.aggregate(steps, start, turn) if bits > 1 else start
    # Bits in the order of the curve: highest first, all dimensions in turn.
    places = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(d).alias("axis"))
                       for b in range(bits - 1, -1, -1) for d in range(n)])

    def follow(point: Column) -> Column:
        # Each bit of a Gray code is the parity of all bits up to it.
        def add(index: Column, place: Column) -> Column:
            bit = (point[place["axis"]].bitwiseAND(place["bit"]) != 0).cast("long")
            return index * 2 + index.bitwiseAND(1).bitwiseXOR(bit)
        return F.aggregate(places, F.lit(0).cast("long"), add)

    return let(turned, follow)


def curve_shards(docs: DataFrame, columns: list[str], shards: int = SHARDS, bits: int = BITS,
                 keep: list[str] | None = None) -> DataFrame:
    """Deal documents into ``shards`` runs along the Hilbert curve over ``columns``; row counts differ by one at most.

    Adds ``size`` (UTF-8 bytes of ``text`` plus 1), ``text_crc32``, ``shard``
    and ``slot``, the place inside the shard from 0.  Equal texts of one cell
    stand side by side.  A null text counts as empty, nulls in ``columns`` come
    first, and ties are settled by text and ``doc_id``.  Fewer rows than shards
    leave some shards empty.  To store the shards, write the result with
    ``repartition("shard").sortWithinPartitions("slot")``.
    """
    names = keep or docs.columns
    cells = [quantised(docs, c, 1 << bits) for c in columns]
    text = F.coalesce("text", F.lit(""))
    rows = pack(docs, hilbert_index(cells, bits).alias("curve"), F.crc32(text).alias("text_crc32"),
                (F.octet_length(text) + 1).cast("long").alias("size"), F.col("doc_id").alias("id"), keep=names)
    placed = with_running_total(rows, ["curve", "text_crc32", "size", "id"], F.lit(1).cast("long"))
    shard = F.expr(f"before * {shards} div total")
    slot = F.col("before") - F.expr(f"(before * {shards} div total * total + {shards - 1}) div {shards}")
    return unpack(placed, names, size=F.col("size"), text_crc32=F.col("text_crc32"), shard=shard.cast("int"), slot=slot)


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in an order that keeps source, language and length together."""
    docs = read_table(spark, data_dir, "documents")
    return curve_shards(docs, ["source", "lang", "n_chars"], keep=["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
