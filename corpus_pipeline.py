"""Turn raw documents into token ids for training a language model.

Each stage takes (spark, docs, data_dir) and returns the documents for the
next one; the last adds their tokens.  Stages are independent jobs: their
results can be stored in between and a run taken up at any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seisflow.llm.bpe import encode_documents
from seisflow.llm.common import read_table, stored
from seisflow.llm.mixing import mixed_documents
from seisflow.llm.quality import good_documents
from seisflow.llm.secrets import redact_secrets
from seisflow.llm.similar import one_per_group


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its 5-word shingles."""
    return one_per_group(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; ``n_chars`` follows the text."""
    hidden = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return hidden
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin documents so that sources meet their target weights."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("similar documents", drop_similar),
    ("secrets", hide_secrets),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
