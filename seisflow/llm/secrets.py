"""Find secrets in texts.

One pass of an Aho-Corasick automaton finds the places that could start a
secret; regular expressions are tried only there, anchored.  Tokens that
carry a checksum are reported when it holds.
"""

from __future__ import annotations

import itertools
import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import map_text, read_table

HEX_DIGITS = "0123456789abcdef"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

# Kind, keywords that can start it, whether letter case is ignored, pattern, least length (of group
# ``value`` where the pattern has one).  Spans with one start are listed in this order of kinds.
RULES = (
    ("assign", ("password", "passwd", "secret", "token", "apikey", "api_key"), True,
     r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[a-z0-9+/_.=-]+)""", 6),
    ("access", ("akia",), False, r"AKIA[A-Z0-9]+", 20),
    # Any 4 hexadecimal digits may start a long run of them.
    ("hex", tuple(map("".join, itertools.product(HEX_DIGITS, repeat=4))), False, r"[0-9a-f]+", 24),
    ("repository", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), False, r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])", 40),
    ("registry", ("npm_",), False, r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])", 40),
)
CHECKED = ("repository", "registry")
KINDS = tuple(rule[0] for rule in RULES)
SPANS = "secrets array<struct<kind:string,start:int,end:int>>"


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32 of the part before them, in base 62."""
    body, check = token.split("_", 1)[1][:-6], token[-6:]
    number = 0
    for c in check:
        number = number * 62 + BASE62.index(c)
    return number == zlib.crc32(body.encode())


@lru_cache(maxsize=1)
def _automaton() -> tuple[ahocorasick.Automaton, list[re.Pattern]]:
    automaton = ahocorasick.Automaton()
    for kind, (_, keywords, *_rest) in enumerate(RULES):
        for word in keywords:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton, [re.compile(rule[3]) for rule in RULES]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, end exclusive, by start and kind.

    Spans of one kind never overlap: the leftmost match wins, and a match that
    is too short or fails its checksum is dropped with all it covers.
    """
    automaton, patterns = _automaton()
    # Lower-case ASCII letters only, so that positions stay those of the text.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    done = [0] * len(RULES)
    found = []
    for last, (kind, length) in automaton.iter(lowered):
        start = last + 1 - length
        if start < done[kind]:
            continue
        name, _, any_case, _, least = RULES[kind]
        match = patterns[kind].match(lowered if any_case else text, start)
        if match is None:
            continue
        done[kind] = match.end()
        value = match["value"] if any_case else match[0]
        if len(value) >= least and (name not in CHECKED or checksum_holds(match[0])):
            found.append((start, kind, match.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def redact(text: str, mark: str = "[SECRET]") -> str:
    """The text with every secret replaced; secrets that overlap leave one mark."""
    parts, end = [], 0
    for _, start, stop in find_secrets(text):
        if start >= end:
            parts += [text[end:start], mark]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def scan_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, the spans in ``text``; a null or empty text has none."""
    def values(texts: pa.Array) -> list[pa.Array]:
        rows = [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "")] for t in texts.to_pylist()]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(rows, pa.list_(kind))]
    return map_text(docs, SPANS, values, keep)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The documents with secrets in ``text`` replaced by a mark; a null text stays null."""
    def values(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([None if t is None else redact(t) for t in texts.to_pylist()], pa.string())]
    return map_text(docs, "text string", values).select(*[f"`{c}`" for c in docs.columns])


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: numbers by kind, a digest of the pattern-based spans, and all spans."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])

    def joined(rows):
        return F.array_join(F.transform(rows, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(kind: str):
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda x: ~x["kind"].isin(*CHECKED))
    return scanned.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"),
                          of("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                          joined(F.col("secrets")).alias("spans"))
