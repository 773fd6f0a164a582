"""The session ledger kept up to date from a stream of change-log rows.

Each micro-batch stores its changes in a versioned change table and writes
the new ledger rows of the ids it touched as that batch's version (see
:mod:`folderflow.streaming.tables`). A frontier table holds, per id seen,
its current row and the largest seq seen: ids whose new changes all come
later continue from that row without reading history; ids that received an
older change are replayed from their whole history. Out-of-order arrival is harmless
because replay orders by ``seq``; repeated rows count once; a replayed
batch rewrites the same rows. The current ledger is, per id, the row of the
latest batch that touched it, and equals
:func:`folderflow.operators.ledger.replay_ledger` over everything read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folderflow.operators.ledger import continue_ledger, replay_ledger
from folderflow.schemas import LEDGER_CHANGES, SESSION_LEDGER
from folderflow.session import materialize
from folderflow.streaming.tables import (BATCH, COMPACT_EVERY, batch_ids, compact, latest,
                                         read_all, write_batch)


FRONTIER = T.StructType(SESSION_LEDGER.fields + [
    T.StructField("max_seen_seq", T.LongType()),
    T.StructField("upserted", T.BooleanType()),
])


class LedgerState:
    """Folders of the state tables of one ledger stream."""

    def __init__(self, spark: SparkSession, work_dir: str, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.compact_every = compact_every
        self.changes = f"{work_dir}/changes"
        self.ledger = f"{work_dir}/ledger"
        self.frontier = f"{work_dir}/frontier"
        self.checkpoint = f"{work_dir}/checkpoint"

    def current_ledger(self) -> DataFrame:
        return latest(self.spark, self.ledger, SESSION_LEDGER, ["session_id"])

    def frontier_before(self, batch_id: int) -> DataFrame:
        """Per id seen so far: its current ledger row and the largest seq seen."""
        done = [b for b in batch_ids(self.spark, self.frontier) if b < batch_id]
        if not done:
            return self.spark.createDataFrame([], FRONTIER)
        return self.spark.read.schema(FRONTIER).parquet(f"{self.frontier}/{BATCH}={max(done)}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of changes.

        Ids whose new changes all come after every change seen for them
        continue from their current row (no history read). Ids that received
        an older change are replayed from their whole history.
        """
        spark = self.spark
        cols = LEDGER_CHANGES.fieldNames()
        write_batch(batch.select(*cols).distinct(), self.changes, batch_id)
        new = (read_all(spark, self.changes, LEDGER_CHANGES)
               .filter(F.col(BATCH) == batch_id).drop(BATCH))
        starts = new.groupBy("session_id").agg(F.min("seq").alias("s0"),
                                               F.max("seq").alias("s1"))
        front = self.frontier_before(batch_id)
        touched = materialize(starts.join(front.select("session_id", "max_seen_seq"),
                                          "session_id", "left"))
        late = touched.filter(F.col("s0") <= F.col("max_seen_seq")).select("session_id")
        on_time = touched.filter(F.col("max_seen_seq").isNull()
                                 | (F.col("s0") > F.col("max_seen_seq"))).select("session_id")
        current = (front.filter(F.col("upserted")).join(on_time, "session_id", "left_semi")
                   .select(*SESSION_LEDGER.fieldNames()))
        rows = continue_ledger(current, new.join(on_time, "session_id", "left_semi"))
        if not late.isEmpty():
            history = (read_all(spark, self.changes, LEDGER_CHANGES)
                       .filter(F.col(BATCH) <= batch_id).drop(BATCH)
                       .join(late, "session_id", "left_semi"))
            rows = rows.unionByName(replay_ledger(history))
        write_batch(rows, self.ledger, batch_id)
        written = (read_all(spark, self.ledger, SESSION_LEDGER)
                   .filter(F.col(BATCH) == batch_id).drop(BATCH))
        seen = (touched.select("session_id", F.greatest(F.coalesce("max_seen_seq", "s1"), "s1")
                               .alias("max_seen_seq"))
                .join(written, "session_id", "left")
                .select(*SESSION_LEDGER.fieldNames(), "max_seen_seq",
                        F.col("created_at").isNotNull().alias("upserted")))
        kept = front.join(touched.select("session_id"), "session_id", "left_anti")
        write_batch(kept.unionByName(seen), self.frontier, batch_id)
        compact(spark, self.ledger, SESSION_LEDGER, ["session_id"], batch_id, self.compact_every)


def run_ledger_stream(changes: DataFrame, state: LedgerState, trigger: dict | None = None) -> None:
    """Feed the change stream into ``state`` (``availableNow`` by default)."""
    trig = trigger or {"availableNow": True}
    query = (changes.writeStream.foreachBatch(state.process)
             .option("checkpointLocation", state.checkpoint)
             .trigger(**trig).start())
    if trig.get("availableNow"):
        query.awaitTermination()
