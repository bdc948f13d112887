"""The corpus pipeline: from raw documents to token ids, one stage after the other.

Every stage takes the documents that the stage before it kept, is written as Parquet and read again. Rows with
NULL in any column, repeated rows and empty texts go through all stages like others, an empty table stays
empty, and further columns keep their values whatever their names. All stages but the last return the columns
that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.llm.bpe import encode_and_decode_documents
from pintscope.llm.common import keeping_columns, staged, table
from pintscope.llm.jobs import word_tokenizer
from pintscope.llm.line_dedup import drop_repeated_lines
from pintscope.llm.mixture import mix
from pintscope.llm.simhash import keep_one_per_group
from pintscope.llm.toxicity import TOXIC_FROM, score_severity, train_on_labels


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that count as toxic by a model of the labelled documents; without labels none is."""
    model = train_on_labels(docs, table(spark, sf_dir, "labels"))
    keep = lambda rows: score_severity(rows, model).where(F.col("toxic_probability") < TOXIC_FROM)
    return keeping_columns(docs, keep, "severity", "toxic_probability")


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that an earlier document has already; a column ``n_chars`` follows the text."""

    def drop(rows: DataFrame) -> DataFrame:
        kept = drop_repeated_lines(rows)
        if "n_chars" not in rows.columns:
            return kept
        length = F.when(F.col("n_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        return kept.withColumn("n_chars", length.cast(rows.schema["n_chars"].dataType))

    return keeping_columns(docs, drop, "n_lines", "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates; empty texts are one group."""
    return keep_one_per_group(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their target weights; NULL is a source too."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, the ids of every document, and the text that they decode to."""
    return encode_and_decode_documents(docs, word_tokenizer())


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
