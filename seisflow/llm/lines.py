"""Remove lines, and sentences inside lines, that an earlier document already has.

Each line is normalised and hashed, and so is each longer sentence of a line
that has several.  Equal digests are grouped over the whole corpus, and only
the first occurrence by document id and position stays.  What goes is
reported by its place in the original text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import pack, read_table, small_batches, stored, unpack

SPANS = "array<struct<start:int,end:int>>"
# Shorter sentences inside a line ("Thank you.") are part of what stands around them.
SENTENCE_WORDS = 5
SENTENCE_BREAK = re.compile(r"(?<=[.!?。！？])\s+")


def unit_digests(text: str, min_words: int, sentence_words: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and digest of each line and of the sentences inside it; case and blanks don't count.

    A sentence reaches to the start of the next, the last to the end of its line.
    """
    def digest(words: list[str]) -> bytes:
        return hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()

    start = 0
    for line in text.split("\n"):
        end, words = start + len(line), line.lower().split()
        if len(words) >= min_words:
            yield start, end, digest(words)
        if len(words) > sentence_words:
            starts = [0, *(m.end() for m in SENTENCE_BREAK.finditer(line)), len(line)]
            for a, b in zip(starts, starts[1:]):
                words = line[a:b].lower().split()
                if len(words) >= sentence_words and b - a < len(line):
                    yield start + a, start + b, digest(words)
        start = end + 1


def joined_spans(spans: list[dict]) -> list[dict]:
    """Spans in order, those that touch or overlap as one."""
    joined: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["start"], s["end"])):
        if joined and span["start"] <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
        else:
            joined.append({"start": span["start"], "end": span["end"]})
    return joined


def without(text: str, spans: list[dict]) -> str:
    """The text without ``spans`` (joined, in order); a line that goes in full takes its line feed along."""
    parts, at = [], 0
    for start, end in ((s["start"], s["end"]) for s in spans):
        parts.append(text[at:start])
        whole_line = (start == 0 or text[start - 1] == "\n") and text[end:end + 1] in ("", "\n")
        at = end + 1 if whole_line else end
    return "".join([*parts, text[at:]]) if at <= len(text) else "".join(parts).removesuffix("\n")


def drop_repeated_lines(docs: DataFrame, min_words: int = 1, sentence_words: int = SENTENCE_WORDS,
                        keep: list[str] | None = None) -> DataFrame:
    """Remove from ``text`` each line and sentence that occurs earlier, in the same or another document.

    Adds ``removed``, what went as spans of the original text (code points,
    end exclusive).  Documents rank by ``doc_id``, null last.  Rows that
    repeat an id with the same text count as one document and get equal
    results.  A null text stays null and an empty one empty; a text of any
    length is read whole.  Blank lines stay, and so do lines of fewer than
    ``min_words``, if more than 1 are asked for, and sentences inside a line
    of fewer than ``sentence_words``.
    """
    names = keep or docs.columns
    # The text's hash tells apart documents that share an id.
    keyed = pack(docs, F.col("text").alias("text"),
                 F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("id"),
                          F.xxhash64("text").alias("version")).alias("document"), keep=names)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(1)):
            rows = [(i, *unit) for i, text in enumerate(batch.column(1).to_pylist())
                    for unit in unit_digests(text, min_words, sentence_words)]
            if rows:
                row, start, end, digest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start, pa.int32()), pa.array(end, pa.int32()),
                     pa.array(digest, pa.binary())], names=["document", "start", "end", "digest"])

    texts = keyed.where(F.col("text").isNotNull()).select("document", "text")
    schema = "document struct<last:boolean,id:bigint,version:bigint>, start int, end int, digest binary"
    units = stored(texts.mapInArrow(digests, schema), "line-digests")
    firsts = stored(units.groupBy("digest").agg(F.min(F.struct("document", "start")).alias("first"),
                                                F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", "first"), "line-firsts")
    removed = (units.join(firsts, "digest").where(F.struct("document", "start") != F.col("first"))
               .groupBy(F.col("document").alias("holder")).agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    rows = keyed.join(removed, F.col("document") == F.col("holder"), "left").select(
        "row", "text", F.coalesce("spans", F.array().cast(SPANS)).alias("removed"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, lambda b: b.column(1)):
            spans = [joined_spans(s) for s in batch.column(2).to_pylist()]
            texts = [t if not s else without(t, s) for t, s in zip(batch.column(1).to_pylist(), spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(spans, batch.column(2).type)],
                names=["row", "text", "removed"])

    return unpack(rows.mapInArrow(clean, rows.schema), names, text=F.col("text"), removed=F.col("removed"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines and sentences that earlier documents have, and where they stood."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"), keep=["doc_id", "text"])
    return cleaned.select("doc_id", F.size("removed").cast("long").alias("n_removed"), "removed", "text")
