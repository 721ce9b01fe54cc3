"""Running streaming queries to completion and landing their batches idempotently."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_location

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"

# Record identities are remembered for ever by default (exact); a horizon bounds the state instead.
DEFAULT_DEDUP_HORIZON: str | None = None


@dataclass
class StreamLocations:
    """Where a streaming job keeps its checkpoint and lands its output."""

    checkpoint: str
    sink: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StreamLocations:
        root = new_location(spark, job)
        return cls(checkpoint=f"{root}/checkpoint", sink=f"{root}/sink")

    @property
    def rejected(self) -> StreamLocations:
        """Where the job's quarantine is landed, by a query with a checkpoint of its own."""
        return StreamLocations(checkpoint=f"{self.checkpoint}_rejected", sink=f"{self.sink}_rejected")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk; a commit uploads only new files),
    unless the session already chose a state store provider.

    Changelog checkpointing is left to the session: it lowers commit latency for
    frequent small batches but measured slower for the large catch-up batches of
    ``availableNow`` runs.
    """
    current = spark.conf.get(_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB_PROVIDER)


def run_available(writer, checkpoint: str) -> int:
    """Process everything available now, then stop; the checkpoint lets a later run resume.

    Returns how many rows were dropped because they came later than the watermark allows, as told by the
    run's progress reports (Spark keeps those of the last ``spark.sql.streaming.numRecentProgressUpdates`` batches).
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return sum(state.numRowsDroppedByWatermark for batch in query.recentProgress for state in batch.stateOperators)


def batch_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to ``path/batch_id=N``.

    A retried batch overwrites its own folder, so every batch lands exactly once.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{path}/batch_id={batch_id}")

    return write


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a streaming job landed at ``path``; empty with ``schema`` when no batch has run yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        text = str(exc)
        if any(m in text for m in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA", "Unable to infer schema")):
            return spark.createDataFrame([], schema)
        raise


def latest_updates(spark: SparkSession, path: str, key_cols: list[str], schema: str) -> DataFrame:
    """The current table behind update-mode batches: per key, the row of its latest batch.

    Reads the last snapshot that ``compact_updates`` has made, if any, and the batches after it.
    """
    return _latest(_updates(spark, path, schema), key_cols)


def compact_updates(spark: SparkSession, path: str, key_cols: list[str], schema: str) -> None:
    """Fold the update-mode batches landed at ``path`` into a new snapshot, so that reading the table stays cheap.

    The newest batch may still be in writing and is left out.  A snapshot counts only once it is complete, so
    a stopped compaction changes nothing and can be run again, also while the stream runs.  The folded
    batches and older snapshots are no longer read; a retention rule of the storage may remove them.
    """
    updates = _updates(spark, path, schema)
    newest = updates.agg(F.max("batch_id")).first()[0]
    last = _last_snapshot(spark, path)
    if newest is None or newest - 1 <= (last.upto if last else -1):
        return
    folder = f"{path}_snapshots/{uuid4().hex}"
    table = _latest(updates.filter(F.col("batch_id") < newest), key_cols)
    table.withColumn("batch_id", F.lit(newest - 1)).write.parquet(folder)
    done = spark.createDataFrame([(newest - 1, folder)], _SNAPSHOTS)
    done.coalesce(1).write.mode("append").parquet(f"{path}_compacted")


_SNAPSHOTS = "upto int, folder string"


def _last_snapshot(spark: SparkSession, path: str) -> Row | None:
    """The last complete snapshot: its folder and the last batch that it holds."""
    return read_sink(spark, f"{path}_compacted", _SNAPSHOTS).agg(F.max(F.struct("upto", "folder"))).first()[0]


def _updates(spark: SparkSession, path: str, schema: str) -> DataFrame:
    batches, last = read_sink(spark, path, f"{schema}, batch_id int"), _last_snapshot(spark, path)
    if last is None:
        return batches
    return batches.filter(F.col("batch_id") > last.upto).unionByName(spark.read.parquet(last.folder))


def _latest(df: DataFrame, key_cols: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in (*key_cols, "batch_id")]
    return (
        df.groupBy(*key_cols)
        .agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_u"))
        .select(*key_cols, "_u.*")
    )


def dedup_records(stream: DataFrame, horizon: str | None = DEFAULT_DEDUP_HORIZON, time_col: str = "timestamp") -> DataFrame:
    """Drop replayed copies of a record (same topic, partition, offset).

    Without ``horizon`` every record identity stays in the state store (RocksDB,
    tens of bytes per record), so the result is exact however late a copy or a
    record arrives.  With a ``horizon`` such as ``"24 hours"`` the state is
    bounded by an event-time watermark on ``time_col``; records older than the
    watermark are then dropped, so use it only when copies and records arrive
    within the horizon of the stream's time.
    """
    if horizon is None:
        return stream.dropDuplicates(["topic", "partition", "offset"])
    return stream.withWatermark(time_col, horizon).dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
