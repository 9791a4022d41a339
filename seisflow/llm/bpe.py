"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them.

Merging pairs rank by rank is slow, so a word is first cut greedily into
the longest tokens.  A cut is what merging would give exactly if merging
keeps every two neighbours apart, which is tested for all neighbours of a
batch at once.  Only words that fail are merged step by step.
"""

from __future__ import annotations

import itertools
import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.common import map_text, read_table

VOCABULARY = "word_bpe_49k.json"
# Words whose tokens a worker remembers.
REMEMBERED_WORDS = 300_000
NEVER = 1 << 40
# Stands for the word-end suffix; the byte alphabet has no line feed.
END = "\n"


def byte_alphabet() -> list[str]:
    """A printable character for each byte: itself where printable, else one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + rest.index(b)) for b in range(256)]


class WordBpe:
    """A vocabulary file in the JSON format of the ``tokenizers`` library.

    Supports files that normalise to NFC and lower case, split by a pattern,
    map bytes to characters, and join with a word-end suffix and no decoder.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if not suffix or spec.get("decoder"):
            raise ValueError("the vocabulary must mark word ends and have no decoder")
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_ids = {k: np.array([i], "<u4").tobytes() for k, i in self.special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        vocab = model["vocab"] | self.special
        self.strings = [""] * (max(vocab.values()) + 1)
        for text, i in vocab.items():
            self.strings[i] = text

        size = len(self.strings)
        self.rank = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.whole = np.zeros(len(model["merges"]), np.int64)
        for rank, (a, b) in enumerate(model["merges"]):
            a, b, whole = vocab[a], vocab[b], vocab[a + b]
            if max(self.rank[a], self.rank[b]) >= rank or self.rank[whole] >= 0:
                raise ValueError("each token must come from one merge of earlier tokens")
            self.whole[rank] = whole
            self.rank[whole], self.left[whole], self.right[whole] = rank, a, b
        keys = self.left[self.whole] * size + self.right[self.whole]
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]

        # Tokens that merging reaches from their own text; only they can be proposed.
        made = np.flatnonzero(self.rank >= 0)
        apart = self.apart(self.left[made], self.right[made], self.rank[made])
        reached = self.rank < 0
        for i, ok in sorted(zip(made, apart), key=lambda x: self.rank[x[0]]):
            reached[i] = ok and reached[self.left[i]] and reached[self.right[i]]
        self.tokens = {(t.removesuffix(suffix) + END if t.endswith(suffix) else t): i
                       for t, i in model["vocab"].items() if reached[i]}
        self.longest: dict[str, int] = {}
        for t in self.tokens:
            self.longest[t[:2]] = max(self.longest.get(t[:2], 0), len(t))
        self.remembered: dict[str, bytes] = {}

    def pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, or ``NEVER``."""
        keys = a * len(self.strings) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging never joins text across the border of tokens ``a`` and ``b``, pair by pair.

        Follows the two tokens at the border back in time, undoing the later
        merge first.  At each moment the border pair must have no merge that
        comes before the next change on either side; of equal merges the
        leftmost comes first.
        """
        a, b = a.copy(), b.copy()
        a_until = np.broadcast_to(until, a.shape).astype(np.int64)
        b_until = a_until - (a_until < NEVER)
        good, todo = np.ones(len(a), bool), np.arange(len(a))
        while len(todo):
            x, y = a[todo], b[todo]
            rank = self.pair_rank(x, y)
            joined = (rank < a_until[todo]) & (rank <= b_until[todo])
            good[todo[joined]] = False
            undo_left = self.rank[x] > self.rank[y]
            undo_right = ~undo_left & (self.rank[y] >= 0)
            i, j = todo[undo_left], todo[undo_right]
            a_until[i], a[i] = self.rank[a[i]], self.right[a[i]]
            b_until[j], b[j] = self.rank[b[j]], self.left[b[j]]
            todo = todo[~joined & (undo_left | undo_right)]
        return good

    def propose(self, word: str) -> list[int]:
        """Greedy cut into the longest tokens; the end mark never stands alone."""
        ids, at, end = [], 0, len(word)
        while at < end:
            stop = min(end, at + self.longest.get(word[at:at + 2], 1))
            while stop == end - 1 or word[at:stop] not in self.tokens:
                stop -= 1
            ids.append(self.tokens[word[at:stop]])
            at = stop
        return ids

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of words by merging their pairs in order of rank, for all words side by side."""
        ids = np.array([self.tokens[c] for w in words for c in [*w[:-2], w[-2:]]], np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) - 1 for w in words])
        done_ids, done_words = [], []
        while len(ids):
            inside = np.flatnonzero(word[:-1] == word[1:])
            rank = np.full(len(ids), NEVER)
            rank[inside] = self.pair_rank(ids[inside], ids[inside + 1])
            best = np.full(len(words), NEVER)
            np.minimum.at(best, word, rank)
            open_words = best[word] < NEVER
            done_ids.append(ids[~open_words])
            done_words.append(word[~open_words])
            ids, word, rank = ids[open_words], word[open_words], rank[open_words]
            # The word's best pair, everywhere it stands; of overlapping ones every second, from the left.
            hits = np.flatnonzero(rank == best[word])
            run = np.arange(len(hits)) - np.maximum.accumulate(
                np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
            hits = hits[run % 2 == 0]
            ids[hits] = self.whole[rank[hits]]
            ids, word = np.delete(ids, hits + 1), np.delete(word, hits + 1)
        ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_words, word])
        return self._cut(ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words)))

    @staticmethod
    def _cut(ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """The ids as bytes, in parts of the given numbers of tokens."""
        data, ends = ids.astype("<u4").tobytes(), np.cumsum(sizes) * 4
        return [data[i:j] for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def tokenize(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces of text that merge by themselves."""
        spelled = [p.encode("utf-8", "surrogatepass").decode("latin-1").translate(self.alphabet) + END for p in pieces]
        cuts = [self.propose(w) for w in spelled]
        sizes = np.array([len(c) for c in cuts], np.int64)
        ids, piece = np.array([i for cut in cuts for i in cut], np.int64), np.repeat(np.arange(len(cuts)), sizes)
        inside = np.flatnonzero(piece[:-1] == piece[1:])
        pairs, which = np.unique(ids[inside] * len(self.strings) + ids[inside + 1], return_inverse=True)
        good = self.apart(pairs // len(self.strings), pairs % len(self.strings))
        failed = np.unique(piece[inside[~good[which]]]).tolist()
        out = self._cut(ids, sizes)
        for i, merged in zip(failed, self.merge([spelled[i] for i in failed])):
            out[i] = merged
        return out

    def learn(self, words: set[str]) -> None:
        """Find the tokens of words between blanks and remember them."""
        words = [w for w in words if w not in self.remembered]
        parts = [self.pieces.findall(w) for w in words]
        ids = iter(self.tokenize([p for row in parts for p in row]))
        for word, row in zip(words, parts):
            self.remembered[word] = b"".join(itertools.islice(ids, len(row)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        rows = []
        for text in texts:
            parts = self.special_pattern.split(text)
            for i in range(0, len(parts), 2):
                # Lower case letter by letter: a capital sigma never becomes a final one.
                plain = unicodedata.normalize("NFC", parts[i]).replace("Σ", "σ").lower()
                # These four separate words for Python, but not for the vocabulary's pattern.
                parts[i] = [plain] if any(c in plain for c in "\x1c\x1d\x1e\x1f") else plain.split()
            rows.append(parts)
        if len(self.remembered) > REMEMBERED_WORDS:
            self.remembered.clear()
        self.learn({w for parts in rows for words in parts[::2] for w in words})
        known = self.remembered.__getitem__
        return [b"".join(self.special_ids[part] if i % 2 else b"".join(map(known, part))
                         for i, part in enumerate(parts)) for parts in rows]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings, joined by blanks, as a vocabulary without a decoder defines it."""
        return " ".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def load_vocabulary(source: str) -> WordBpe:
    return WordBpe(source)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents(docs: DataFrame, vocabulary: str | None = None, decoded: bool = False,
                     keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (binary, 4 bytes a token, little-endian) for every whole ``text``.

    With ``decoded`` the ids are also turned back to text, in ``decoded_text``.
    A null text counts as empty and has no tokens.  ``vocabulary`` is a file
    that the calling process can read; tasks get its content with the job.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as f:
        source = f.read()

    def values(texts: pa.Array) -> list[pa.Array]:
        bpe = load_vocabulary(source)
        ids = bpe.encode([t or "" for t in texts.to_pylist()])
        out = [pa.array(ids, pa.binary())]
        return [*out, pa.array(map(bpe.decode, ids), pa.string())] if decoded else out

    return map_text(docs, "token_ids binary" + ", decoded_text string" * decoded, values, keep)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens per document, with digests of the ids and of the decoded text."""
    coded = encode_documents(read_table(spark, data_dir, "documents"), decoded=True, keep=["doc_id"])
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded_text", 256).alias("decoded_sha256"))
