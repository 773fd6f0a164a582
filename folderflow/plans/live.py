"""The ingestion cycle on mounted shares, in steps that can stop anywhere and resume.

Everything the service remembers is ordinary Parquet under one shared folder.
A cycle writes in this order, one commit each:

1. ``observations``: one per folder and profile;
2. ``manifests``: the manifest of every session it is about to publish;
3. ``claims``: ledger changes up to ``uploading``, before any object is written;
4. ``copies``, ``commits``: data objects, then ``manifest.json``, then ``_COMPLETE``;
5. ``results``: ledger changes to ``uploaded`` or ``failed``;
6. ``file_log``, ``outbox``: published files and notifications of every uploaded
   session that has none yet, taken from the saved manifests;
7. ``moves``, ``audit``: published folders go to the archive.

Whatever a stopped cycle leaves behind tells the next one what to do. Sessions
still ``uploading`` are published again, to the same object keys. Uploaded ones
without log or notification get them. Uploaded ones still on the share are
archived. Running a cycle again with the same time repeats nothing: partitions
are keyed by cycle, and sessions with a result of this cycle are left alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folderflow.operators import discovery, inventory, ledger, manifests, publish
from folderflow.plans.cycle import CycleSettings, cycle_audit, ledger_rows, plan_cycle, ts
from folderflow.schemas import (FOLDER_SNAPSHOTS, LEDGER_CHANGES, MANIFEST_CACHE, STATUS_FAILED,
                                STATUS_UPLOADED, STATUS_UPLOADING, UPLOADED_FILES)
from folderflow.session import materialize
from folderflow.sinks.folders import move_folders
from folderflow.sinks.objects import commit_objects, copy_files
from folderflow.sinks.tables import append_new, overwrite_partition, read_if_exists, replace_rows
from folderflow.sources.filesystem import checksum_paths, list_entries, read_blobs, walk_folders

OBSERVATIONS = T.StructType([T.StructField("profile", T.StringType()), *FOLDER_SNAPSHOTS.fields])
SAVED_MANIFESTS = T.StructType([*MANIFEST_CACHE.fields, T.StructField("manifest_hash", T.StringType())])
EVENTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("manifest_hash", T.StringType()),
    T.StructField("uploaded_files", T.ArrayType(T.StringType())),
    T.StructField("total_files", T.LongType()),
    T.StructField("total_bytes", T.LongType()),
])
_CYCLE = T.StructField("cycle", T.StringType())


def cycle_name(now: dt.datetime) -> str:
    """Name of a cycle's partitions; names sort like times."""
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


@dataclass
class ServiceStore:
    """Where a live service keeps its tables (a folder on shared storage)."""

    base: str

    @property
    def changes(self) -> str:
        return f"{self.base}/ledger_changes"

    @property
    def observations(self) -> str:
        return f"{self.base}/observations"

    @property
    def manifests(self) -> str:
        return f"{self.base}/manifests"

    @property
    def file_log(self) -> str:
        return f"{self.base}/file_log"

    @property
    def outbox(self) -> str:
        return f"{self.base}/outbox"

    @property
    def audit(self) -> str:
        return f"{self.base}/audit"

    def read(self, spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
        """A table of the store with the ``cycle`` that wrote each row; empty before the first write."""
        return read_if_exists(spark, path, T.StructType([*schema.fields, _CYCLE]))

    def ledger(self, spark: SparkSession) -> DataFrame:
        return ledger.replay_ledger(self.read(spark, self.changes, LEDGER_CHANGES).drop("cycle"))


def record_published(spark: SparkSession, store: ServiceStore, now: dt.datetime,
                     after_step: Callable[[str], None]) -> None:
    """Log the files of uploaded sessions that have no log yet, and announce them.

    Both are derived from the ledger and the saved manifests, so a session that
    an earlier cycle uploaded without recording it is caught up here.
    """
    uploaded = store.ledger(spark).filter((F.col("status") == STATUS_UPLOADED) & (F.col("file_count") > 0)).select(
        "session_id", "manifest_hash", "uploaded_at")
    version = ["session_id", "manifest_hash"]

    def unrecorded(path: str, schema: T.StructType) -> DataFrame:
        known = store.read(spark, path, schema).select(*version).distinct()
        missing = materialize(uploaded.join(known, version, "left_anti"))
        # Manifests are saved by the cycle that uploads them, so older partitions are skipped.
        first = missing.agg(F.min("uploaded_at")).first()[0]
        saved = store.read(spark, store.manifests, SAVED_MANIFESTS)
        since = "~" if first is None else cycle_name(first.astimezone(dt.timezone.utc))
        return (saved.filter(F.col("cycle") >= since).dropDuplicates(version)
                .join(missing, version, "left_semi"))

    cycle = cycle_name(now)
    rows = manifests.manifest_entries(unrecorded(store.file_log, UPLOADED_FILES)).select(
        *version, "relative_path", "sha256", "size", F.lit("uploaded").alias("upload_status"))
    append_new(rows, store.file_log, [*version, "relative_path"], "cycle", cycle)
    after_step("file_log")
    paths = F.transform("files", lambda f: f["relative_path"])
    events = unrecorded(store.outbox, EVENTS).select(
        F.concat("session_id", F.lit("-"), F.substring("manifest_hash", 1, 8)).alias("name"), *version,
        paths.alias("uploaded_files"), F.size("files").cast("long").alias("total_files"), "total_bytes")
    append_new(events, store.outbox, version, "cycle", cycle)
    after_step("outbox")


def run_cycle(spark: SparkSession, roots: DataFrame, profiles: DataFrame, store: ServiceStore,
              dest: str, now: dt.datetime, settings: CycleSettings | None = None,
              after_step: Callable[[str], None] = lambda step: None,
              ready: DataFrame | None = None) -> DataFrame:
    """Run one cycle on mounted shares and return its audit rows.

    Listing, metadata reads, checksums, copies and moves run on the executors.
    ``after_step`` is called with the name of every step once it is written, for
    example to report progress. Roots that differ only in a trailing '/' are one.
    With ``ready`` (session_path, anchor_at), only these folders are listed, and
    published if they can be: something else has found them complete.
    """
    s = settings or CycleSettings()
    cycle = cycle_name(now)
    roots = roots.withColumn("root", F.regexp_replace("root", "(?<=.)/+$", "")).distinct()
    rules = discovery.session_rules(roots, profiles)
    if ready is None:
        entries = materialize(list_entries(roots))
    else:
        folders = ready.select(F.expr("regexp_replace(session_path, '/[^/]*$', '')").alias("root"),
                               F.substring_index("session_path", "/", -1).alias("folder"), "session_path")
        entries = materialize(walk_folders(folders.distinct()))
    sessions = discovery.sessions_with_rules(entries, rules)
    files = inventory.readable_files(entries, sessions)
    meta_names = sessions.select("session_path",
                                 F.explode("metadata_files").alias("relative_path")).distinct()
    blobs = read_blobs(files.join(meta_names, ["session_path", "relative_path"], "left_semi"))

    def add_checksums(rows: DataFrame) -> DataFrame:
        # A root with two profiles lists each file twice; it is read and matched once.
        sums = checksum_paths(rows.dropDuplicates(["session_path", "relative_path"])).select(
            "session_path", "relative_path", F.col("size").alias("read_size"), "sha256")
        # A file whose length changed since it was listed keeps no checksum;
        # its session then waits for the next cycle.
        return (rows.join(sums, ["session_path", "relative_path"], "left")
                .withColumn("sha256", F.when(F.col("read_size") == F.col("size"), F.col("sha256")))
                .drop("read_size"))

    history = store.read(spark, store.observations, OBSERVATIONS).drop("cycle").filter(
        F.col("snapshot_at") != ts(now))
    # Sessions left uploading by a stopped cycle are tried again.
    current = store.ledger(spark).withColumn("status", F.when(
        F.col("status") == STATUS_UPLOADING, STATUS_FAILED).otherwise(F.col("status")))
    settled = store.read(spark, store.changes, LEDGER_CHANGES).filter(
        F.col("cycle") == f"{cycle}-results").select("session_id").distinct()
    out = plan_cycle(entries, blobs, rules, current, history, add_checksums, now, s, settled, ready)
    plan = out["plan"]
    replace_rows(out["observed"], store.observations, ["session_path", "profile"], "cycle", cycle)
    after_step("observations")

    to_publish = plan.filter(F.col("action") == "publish")
    replace_rows(out["manifests"].select(*SAVED_MANIFESTS.fieldNames()), store.manifests,
                 ["session_id"], "cycle", cycle)
    after_step("manifests")
    replace_rows(out["changes"], store.changes, ["session_id"], "cycle", f"{cycle}-claims")
    after_step("claims")

    entry_rows = out["entries"]
    keys = inventory.SESSION_KEYS
    transfer = publish.plan_object_keys(to_publish.select(*keys, "session_id"), entry_rows, s.prefix).join(
        entry_rows.select(*keys, "relative_path", "size", "sha256"), [*keys, "relative_path"])
    outcomes = copy_files(transfer, dest, s.attempts, s.backoff_seconds)
    after_step("copies")
    commits = (to_publish.select("session_id").join(publish.commit_plan(outcomes), "session_id", "left")
               .select("session_id", F.coalesce("manifest_written", F.lit(False)).alias("manifest_written"),
                       F.coalesce("marker_written", F.lit(True)).alias("marker_written")))
    saved = store.read(spark, store.manifests, SAVED_MANIFESTS).filter(F.col("cycle") == cycle).drop("cycle")
    committed = commit_objects(commits, saved, dest, s.prefix)
    after_step("commits")

    final = materialize(
        to_publish.select("session_id", "session_path")
        .join(publish.summarize_transfers(outcomes).select(
            "session_id", "success", F.col("error").alias("copy_error")), "session_id", "left")
        .join(committed.select("session_id", "marker_written", F.col("error").alias("commit_error")),
              "session_id", "left")
        .select("session_id", "session_path",
                (F.coalesce("success", F.lit(True)) & F.coalesce("marker_written", F.lit(False))).alias("ok"),
                F.coalesce("copy_error", "commit_error", F.lit("commit failed")).alias("error")))
    done, failed = final.filter("ok"), final.filter("not ok")
    results = (ledger_rows(done, now, 4, "status", STATUS_UPLOADED)
               .unionByName(ledger_rows(failed, now, 4, "status", STATUS_FAILED, error=F.col("error")))
               .unionByName(ledger_rows(failed, now, 5, "retry")))
    replace_rows(results, store.changes, ["session_id"], "cycle", f"{cycle}-results")
    after_step("results")
    record_published(spark, store, now, after_step)

    to_archive = done.select("session_id", "session_path").unionByName(
        plan.filter(F.col("action") == "archive").select("session_id", "session_path")).distinct()
    moved = move_folders(publish.archive_plan(to_archive.withColumn("status", F.lit(STATUS_UPLOADED)), entries))
    after_step("moves")

    level = F.when(F.col("outcome") == "failed", "error").otherwise("info")
    event = (F.when(F.col("outcome") == "moved", "session_moved_to_processed")
             .when(F.col("outcome") == "source_not_found", "session_move_skipped").otherwise("session_move_failed"))
    none = F.lit("")
    audit = (cycle_audit(plan, now, outcomes)
             .unionByName(moved.select(
                 ts(now).alias("cycle_at"), event.alias("event"), level.alias("level"), "session_id",
                 F.create_map(F.lit("src"), F.col("src"), F.lit("dest"), F.col("dest"),
                              F.lit("error"), F.coalesce("error", none)).alias("fields")))
             .unionByName(final.select(
                 ts(now).alias("cycle_at"),
                 F.when(F.col("ok"), "upload_completed").otherwise("session_failed").alias("event"),
                 F.when(F.col("ok"), "info").otherwise("error").alias("level"), "session_id",
                 F.create_map(F.lit("error"), F.when(F.col("ok"), none).otherwise(F.col("error"))).alias("fields"))))
    overwrite_partition(audit, store.audit, "cycle", cycle)
    after_step("audit")
    return spark.read.parquet(store.audit).filter(F.col("cycle") == cycle).drop("cycle")


def stream_publisher(spark: SparkSession, roots: DataFrame, profiles: DataFrame, store: ServiceStore, dest: str,
                     settings: CycleSettings | None = None) -> Callable[[DataFrame, int], None]:
    """A publisher for :func:`folderflow.plans.streams.ingest_stream`.

    Each micro-batch runs as one cycle over the folders it found complete. The cycle
    gets the time of the batch's newest observation, so a batch that is replayed
    after a failure goes on with the same cycle and repeats nothing.
    """
    def publish(ready: DataFrame, batch_id: int) -> None:
        newest = ready.agg(F.max("snapshot_at")).first()[0]
        if newest is not None:
            run_cycle(spark, roots, profiles, store, dest, newest.astimezone(dt.timezone.utc), settings,
                      ready=ready.select("session_path", "anchor_at"))
    return publish
