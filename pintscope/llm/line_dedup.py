"""Lines that several documents repeat, found with levelled sorted runs of line hashes.

The hashes of all lines seen so far lie in runs: Parquet tables that are bucketed and sorted by hash. A
batch of documents anti-joins its own hashes with every run bucket by bucket, without moving the runs,
and adds what is new as a run of level 0. Once a level holds ``fanout`` runs, they are merged into one
run of the next level, so there are only logarithmically many runs to join and each hash is rewritten
once per level.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pintscope.llm.common import NO_ID, ascii_lower, staged, text_hash
from pintscope.session import new_work_dir

BLANK = " \t\n\x0b\x0c\r"
HASH = ["hash_a", "hash_b"]


#: With one file per bucket, lets a scan report that the bucket is sorted, so joins don't sort it again.
SORTED_SCANS = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class LineRuns:
    """The levelled runs of one corpus, as external bucketed tables below ``root`` (shared storage).

    The list of runs is stored beside them, one version for each change: a later session that names the
    same ``root`` goes on with them. Merged runs leave the catalogue; their files stay in ``root``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fanout: int = 4, buckets: int | None = None):
        self.spark = spark
        self.root = root or new_work_dir(spark, "line-runs")
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.version = 0
        if root:
            self._go_on()

    def _go_on(self) -> None:
        try:
            stored = self.spark.read.parquet(f"{self.root}/levels")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return
        self.version = stored.agg(F.max("version")).first()[0]
        runs = stored.where(F.col("version") == self.version).orderBy("level", "place").collect()
        self.levels = [[r["run"] for r in runs if r["level"] == level] for level in range(max(r["level"] for r in runs) + 1)]
        self.buckets = runs[0]["buckets"]
        for run in runs:
            keys = ", ".join(HASH)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run['run']} ({', '.join(f'{h} BIGINT' for h in HASH)}) USING parquet "
                f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{self.root}/{run['run']}'")

    def _note(self) -> None:
        self.version += 1
        columns = ("level", "place", "run", "buckets")
        runs = [(level, place, run, self.buckets) for level, names in enumerate(self.levels) for place, run in enumerate(names)]
        listed = F.array(*[F.struct(*[F.lit(value).alias(c) for c, value in zip(columns, run)]) for run in runs])
        self.spark.range(0, 1, 1, 1).select(F.inline(listed)).write.parquet(f"{self.root}/levels/version={self.version}")

    def _write(self, hashes: DataFrame) -> str:
        """A new run of ``hashes``, which already lie in the partitions of their buckets."""
        name = f"line_run_{uuid.uuid4().hex}"
        hashes.write.format("parquet").bucketBy(self.buckets, *HASH).sortBy(*HASH).option("path", f"{self.root}/{name}").saveAsTable(name)
        return name

    @contextmanager
    def sorted_scans(self) -> Iterator[None]:
        """Plans that are run meanwhile rely on the order of the runs and shuffle into as many partitions as runs have buckets."""
        meanwhile = {SORTED_SCANS: "true", "spark.sql.shuffle.partitions": str(self.buckets)}
        before = {key: self.spark.conf.get(key) for key in meanwhile}
        try:
            for key, value in meanwhile.items():
                self.spark.conf.set(key, value)
            yield
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)

    def unseen(self, hashes: DataFrame) -> DataFrame:
        """The rows of ``hashes`` whose hash is in no run. Run it within ``sorted_scans``."""
        for name in [name for level in self.levels for name in level]:
            hashes = hashes.join(self.spark.table(name), HASH, "left_anti")
        return hashes

    def add(self, hashes: DataFrame) -> None:
        """Adds a run of new, distinct hashes and merges every level that is full, bucket by bucket."""
        run, level = self._write(hashes.select(*HASH).repartition(self.buckets, *HASH)), 0
        merged: list[str] = []
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                break
            # A union of tables with the same buckets keeps them, so nothing is shuffled.
            run = self._write(reduce(DataFrame.unionByName, map(self.spark.table, self.levels[level])))
            merged += self.levels[level]
            self.levels[level], level = [], level + 1
        self._note()
        for name in merged:
            self.spark.sql(f"DROP TABLE {name}")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _id(docs: DataFrame) -> Column:
    return F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID))


def line_hashes(docs: DataFrame, least: int = 10) -> DataFrame:
    """``line_doc, line_text, line_no, hash_a, hash_b`` of every line whose key has ``least`` characters or more.

    The key is the line without ASCII white space at its ends and with A-Z lower-cased. Two differently
    seeded 64-bit hashes stand for it.
    """
    lines = docs.select(
        _id(docs).alias("line_doc"), text_hash(docs["text"]).alias("line_text"), F.posexplode(_lines(docs["text"])).alias("line_no", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(BLANK))).where(F.char_length("line") >= least)
    keyed = stripped.withColumn("line", ascii_lower(F.col("line")))
    return keyed.select("line_doc", "line_text", "line_no", F.xxhash64("line").alias("hash_a"), F.xxhash64(F.lit(1), "line").alias("hash_b"))


def repeated_lines(hashes: DataFrame, runs: LineRuns) -> DataFrame:
    """The rows of one batch's ``hashes`` that repeat an earlier batch or a smaller document of this one.

    Adds the batch's new hashes to ``runs``.
    """
    owners = hashes.groupBy(*HASH).agg(F.min("line_doc").alias("owner"))
    with runs.sorted_scans():
        fresh = staged(runs.unseen(owners), "line-owners")
    runs.add(fresh)
    # Both sides are shuffled here, so Spark splits the partitions of lines that very many documents hold.
    return hashes.join(fresh, HASH, "left").where(F.col("owner").isNull() | (F.col("line_doc") > F.col("owner")))


def drop_repeated_lines(docs: DataFrame, batches: int = 4, least: int = 10, runs: LineRuns | None = None) -> DataFrame:
    """``docs`` with repeated lines gone from ``text``, and ``n_lines`` and ``n_dropped`` added.

    A line stays in the document with the smallest ``doc_id`` that holds it, as often as it stands there,
    and goes from all others. Lines with a key under ``least`` characters always stay. Documents enter in
    ``batches`` ascending ranges of ``doc_id``; with ``runs`` of earlier corpora, lines found there go too.
    NULL and empty texts have one empty line and come back as they are; rows without a ``doc_id`` count as
    the last document; rows with the same ``doc_id`` are one document.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark)
    bounds = docs.select(F.percentile_approx(_id(docs), [i / batches for i in range(1, batches)] or [1.0], 1000)).first()[0] or []
    bounds = sorted(set(bounds)) if batches > 1 else []
    batch = sum((F.when(F.col("line_doc") > bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    hashes = staged(line_hashes(docs, least).withColumn("batch", batch), "line-hashes")
    dropped = None
    for number in range(len(bounds) + 1):
        found = repeated_lines(hashes.where(F.col("batch") == number), runs).select("line_doc", "line_text", "line_no")
        found = staged(found, "line-repeats")
        dropped = found if dropped is None else dropped.unionByName(found)
    gone = dropped.groupBy("line_doc", "line_text").agg(F.collect_set("line_no").alias("gone_lines"))

    named = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), _id(docs).alias("line_doc"), text_hash(docs["text"]).alias("line_text"))
    marked = named.join(gone, ["line_doc", "line_text"], "left")
    lines = marked.withColumn("lines", _lines(F.col("row.text"))).withColumn("n_lines", F.size("lines").cast("bigint"))
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone_lines")
    kept = F.array_join(F.transform(places, lambda place: F.get("lines", place)), "\n")
    text = F.when(F.col("gone_lines").isNull(), F.col("row.text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_dropped = F.coalesce(F.size("gone_lines"), F.lit(0)).cast("bigint")
    return lines.select(*columns, "n_lines", F.when(F.col("gone_lines").isNull(), F.lit(0)).otherwise(n_dropped).cast("bigint").alias("n_dropped"))
