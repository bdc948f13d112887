"""Token totals by source, language and tokenizer version, maintained by signed changes."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.llm.chunks import shared_memo
from pintscope.llm.common import map_batches, slices
from pintscope.llm.token_store import chunk_encoder

KEYS = ["source", "lang", "tokenizer_version"]
DELTAS = "batch_id string, attempt string, source string, lang string, tokenizer_version string, n_docs bigint, n_tokens bigint"
COMMITS = "batch_id string, attempt string"
EDITIONS = "number bigint, folder string"


def signed_counts(changes: DataFrame, tokenizer: bytes, version: str) -> DataFrame:
    """What a batch of changes adds to the totals: ``source, lang, tokenizer_version, n_docs, n_tokens``.

    A change has the structs ``old`` and ``new`` with ``source, lang, text``: an insert has no ``old``, a
    delete no ``new``, a revision both. What was counted for ``old`` is taken off again, under its own
    source and language. NULL and empty texts have no tokens but count as documents; a NULL source or
    language is a key of its own; repeated changes count repeatedly; further columns are ignored.
    """
    shared = changes.sparkSession.sparkContext.broadcast(tokenizer)
    mark = hashlib.sha256(tokenizer).hexdigest()

    def counted(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode = lambda chunks: [len(ids) // 4 for ids in encoder(chunks)]
        encoder = None

        def build():
            nonlocal encoder
            encoder = chunk_encoder(shared.value)
            return encode

        memo = shared_memo(("counts", mark), build)
        for part in slices(batch, "text"):
            sums = [sum(memo.whole(t.as_py())) for t in part.column("text")]
            columns = [part.column("source"), part.column("lang"), part.column("sign"), pa.array(sums, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["source", "lang", "sign", "n_tokens"])

    sides = [F.struct(F.lit(sign).cast("bigint").alias("sign"), F.col(side).alias("doc")) for sign, side in ((-1, "old"), (1, "new"))]
    rows = changes.select(F.explode(F.array(*sides)).alias("side")).where("side.doc IS NOT NULL")
    rows = rows.select("side.doc.source", "side.doc.lang", "side.sign", F.col("side.doc.text").cast("binary").alias("text"))
    counts = map_batches(rows, counted, "source string, lang string, sign bigint, n_tokens bigint")
    sums = [F.sum("sign").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens")]
    return counts.groupBy("source", "lang").agg(*sums).withColumn("tokenizer_version", F.lit(version)).select(*KEYS, "n_docs", "n_tokens")


class TokenRollup:
    """The totals below ``root`` (shared storage). Tables are only ever appended to.

    A batch counts once its commit row is written after its deltas. A batch that is committed again is
    skipped; if two writers race, the deltas of one of them count. ``compact`` sums what has gathered, so that
    reading doesn't slow down with every batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.editions = spark, root, f"{root}/editions"
        self._append([], EDITIONS, self.editions)
        if not self.spark.read.schema(EDITIONS).parquet(self.editions).count():
            self._open_edition(0, spark.createDataFrame([], DELTAS), spark.createDataFrame([], COMMITS))

    def _append(self, rows: list[tuple], schema: str, path: str) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)

    def _open_edition(self, number: int, deltas: DataFrame, commits: DataFrame) -> None:
        folder = uuid.uuid4().hex
        deltas.write.parquet(f"{self.root}/{folder}/deltas")
        commits.write.parquet(f"{self.root}/{folder}/commits")
        self._append([(number, folder)], EDITIONS, self.editions)

    def _edition(self) -> tuple[int, str]:
        """The number and folder of the tables that count now."""
        last = self.spark.read.schema(EDITIONS).parquet(self.editions).agg(F.max(F.struct("number", "folder")).alias("last"))
        number, folder = last.first()["last"]
        return number, f"{self.root}/{folder}"

    def _committed(self, folder: str) -> DataFrame:
        rows = self.spark.read.schema(COMMITS).parquet(f"{folder}/commits")
        return rows.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))

    def _totals(self, folder: str) -> DataFrame:
        rows = self.spark.read.schema(DELTAS).parquet(f"{folder}/deltas").join(self._committed(folder), ["batch_id", "attempt"])
        sums = rows.groupBy(*KEYS).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
        return sums.where("n_docs != 0 OR n_tokens != 0")

    def commit(self, batch_id: str, changes: DataFrame, tokenizer: bytes, version: str) -> bool:
        """Adds a batch of changes; False if it is there already."""
        _, folder = self._edition()
        if self._committed(folder).where(F.col("batch_id") == batch_id).count():
            return False
        attempt = uuid.uuid4().hex
        added = signed_counts(changes, tokenizer, version)
        named = added.select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"), *added.columns)
        named.write.mode("append").parquet(f"{folder}/deltas")
        self._append([(batch_id, attempt)], COMMITS, f"{folder}/commits")
        return True

    def compact(self) -> None:
        """Starts new tables from the totals and the names of all batches so far. Commit no batch meanwhile.

        If it fails halfway, the old tables still count. They stay in storage; later reads leave them alone.
        """
        number, folder = self._edition()
        attempt = uuid.uuid4().hex
        # The totals are a batch too, under a name that no other batch has.
        name = [F.lit(f"totals {attempt}").alias("batch_id"), F.lit(attempt).alias("attempt")]
        commits = self._committed(folder).unionByName(self.spark.range(1).select(*name))
        self._open_edition(number + 1, self._totals(folder).select(*name, *KEYS, "n_docs", "n_tokens"), commits)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer_version, n_docs, n_tokens``; what has come down to nothing is left out."""
        return self._totals(self._edition()[1])
