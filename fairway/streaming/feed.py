"""Live feed sources and the changelog sink the streaming jobs write to.

Feed files are read whole, once each, at most ``max_files`` per trigger, and
split into numbered lines, so every line keeps its file name and line number
exactly as delivered.  Parsing reuses the batch column expressions.

Stateful jobs emit, per trigger, the groups whose rows changed.  The
changelog sink writes each micro-batch to its own ``batch_id=<n>`` folder,
replacing that folder if the batch is retried after a failure, so a restart
from the checkpoint neither loses nor repeats rows; readers keep the latest
version of every key.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from fairway.operators.matching import broadcast_if_small
from fairway.sources import feed as parse
from fairway.streaming.live_table import complete_folders

FEED_GLOB = "*.csv"

# Feed files per trigger for a job that works off a backlog.  Every trigger lists its files and opens and commits the whole
# state, so the cost of many triggers grows with the square of the feed; a large one is spread over the cluster and may spill.
BACKLOG_FILES = 100_000

# Settings while a stream starts or works off its backlog.  A trigger's files are listed by a few tasks, not by one each.  A task
# meets thousands of hours and vessels, and grouping them by hash is quicker than the sort that Spark turns to after 128 groups.
_STREAM_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "50000",
}


def feed_file_stream(spark: SparkSession, folder: str, max_files: int = 1, received: bool = False) -> DataFrame:
    """Stream the ``*.csv`` files of ``folder`` as ``file_name, line_no, line``.

    ``received`` adds ``received_at``, when the file was last written.  ``file_name`` is ``<folder name>/<file name>``; the empty text after the
    final newline of a file is not a line.
    """
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    raw = (spark.readStream.option("maxFilesPerTrigger", max_files)
           .text(folder, wholetext=True, pathGlobFilter=FEED_GLOB))
    files = raw.select(
        F.concat(F.lit(base + "/"), F.col("_metadata.file_name")).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1).alias("_lines"))
    return files.select("file_name", "received_at", F.posexplode("_lines").alias("_pos", "line")).select(
        "file_name", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", *(["received_at"] if received else []))


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream text lines pushed to a socket by a feeder, as ``line``."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"))


def stream_fixes(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid feed lines as typed fixes (see ``fairway.sources.feed``)."""
    return parse.parse_fixes(lines, keep=keep)


def hour_window(col: str = "date_time_utc") -> F.Column:
    """Start of the 1-hour tumbling window holding ``col``."""
    return F.window(col, "1 hour").start


class ChangelogSink:
    """``foreachBatch`` target writing each micro-batch to its own folder.

    ``transform`` turns the batch's updated rows into the rows to store.
    ``report`` sums them up; what it returns is stored beside the table, in
    ``<path>-report``.  ``groups`` are the columns that name a group of which the
    table has many rows; the groups of each batch are listed in ``<path>-groups``,
    so that :func:`read_latest` need not look for them in the rows.
    """

    def __init__(self, path: str, transform=None, report=None, groups: list[str] | None = None):
        self.path = path.rstrip("/")
        self.transform, self.report, self.groups = transform, report, groups

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # several plans may read the batch; kept, it updates the stream's state once
        batch.persist()
        try:
            self._store(self.transform(batch) if self.transform else batch, self.path, batch_id)
            if self.groups:
                self._store(batch.select(*self.groups), f"{self.path}-groups", batch_id)
            if self.report:
                self._store(self.report(batch), f"{self.path}-report", batch_id)
        finally:
            batch.unpersist()

    @staticmethod
    def _store(rows: DataFrame, path: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _stored_versions(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """All rows of a changelog, and the ``keys`` and ``batch_id`` of every version of a group.

    Versions come from the sink's lists, and from the rows of those batches only
    that have no complete list.
    """
    batch = StructField("batch_id", IntegerType())
    listed = complete_folders(spark, f"{path}-groups", "batch_id")
    # read before the rows, so that a batch that ends meanwhile isn't listed without its rows
    groups = spark.read.schema(StructType([*(schema[k] for k in keys), batch])).parquet(f"{path}-groups") if listed else None
    rows = spark.read.schema(StructType([*schema.fields, batch])).parquet(path)
    if groups is None:
        return rows, rows.select(*keys, "batch_id").distinct()
    stored = {int(n) for f in rows.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", f)}
    unlisted = F.col("batch_id").isin(sorted(stored.difference(listed)))
    return rows, groups.where(~unlisted).unionByName(rows.where(unlisted).select(*keys, "batch_id").distinct())


def read_latest(spark: SparkSession, path: str, schema: StructType, keys: list[str]
                ) -> DataFrame:
    """Rows of the latest stored version of every ``keys`` group of a changelog.

    Few groups change in more than one trigger, so their replaced versions are
    listed and left out, and the rows themselves are not shuffled.
    """
    rows, versions = _stored_versions(spark, path.rstrip("/"), schema, keys)
    last = F.max("batch_id").over(Window.partitionBy(*keys))
    replaced = versions.withColumn("_last", last).where(F.col("batch_id") < F.col("_last")).select(
        *(F.col(k).alias(f"_old_{k}") for k in [*keys, "batch_id"]))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_old_{k}")) for k in [*keys, "batch_id"]])
    return rows.join(broadcast_if_small(replaced), same, "left_anti").drop("batch_id")


@contextmanager
def _stream_conf(spark: SparkSession) -> Iterator[None]:
    """The session has :data:`_STREAM_CONF` inside this block and its own settings again afterwards."""
    before = {key: spark.conf.get(key, None) for key in _STREAM_CONF}
    for key, value in _STREAM_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run_stream(writer, available_now: bool, trigger: str):
    """Start a configured ``DataStreamWriter`` and, for a one-off run, wait for it."""
    with _stream_conf(SparkSession.active()):
        if available_now:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        return writer.trigger(processingTime=trigger).start()
