"""What one ingestion cycle decides: discover, route, detect completion, build manifests.

One cycle handles every session folder of every root at once, as joins and
aggregates over the listing. :func:`plan_cycle` makes the decisions;
:func:`folderflow.plans.live.run_cycle` carries them out on mounted shares, and
:func:`ingest_cycle` returns them for the ingestion tables (a listing, stored
metadata bytes, the ledger and the observation history), without file I/O.

Rules, each so that no data is lost and no false commit is announced: a
session is tried at most once per cycle and stops at its retry budget; a
folder whose id is already uploaded is archived only when its manifest hash
matches (a true duplicate), otherwise reported as an id conflict; of several
folders with one id only the lowest path, then profile, takes part; unsafe
ids fail.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folderflow.operators import completion, discovery, inventory, ledger, manifests, publish
from folderflow.operators.spread import shuffled
from folderflow.plans.context import DEFAULT_NOW, DEFAULT_PREFIX, Tables
from folderflow.plans.manifests import DEFAULT_LAB_ID, DEFAULT_MACHINE_ID, LISTED_MACHINE_ID
from folderflow.schemas import (MARKERS_PRESENT, STATUS_FAILED, STATUS_READY, STATUS_UPLOADING,
                                STATUS_WAITING)
from folderflow.session import fresh_dir, materialize
from folderflow.sinks.blob_copy import copy_blobs


@dataclass
class CycleSettings:
    """Parameters of an ingestion deployment, with their defaults."""

    window_seconds: float = completion.DEFAULT_WINDOW_SECONDS
    prefix: str = DEFAULT_PREFIX
    machine_id: str = DEFAULT_MACHINE_ID
    lab_id: str = DEFAULT_LAB_ID
    max_retries: int = ledger.DEFAULT_MAX_RETRIES
    attempts: int = 3
    backoff_seconds: float = 1.0
    # Wait instead of publishing when a file could not be hashed (it changed
    # or vanished while being read); off for tables that lack some checksums.
    require_checksums: bool = True


def ts(now) -> F.Column:
    return F.lit(now).cast("timestamp")


def _seq(now: dt.datetime, step: int) -> F.Column:
    """Change sequence numbers: ordered by cycle time, then by step within the cycle."""
    micros = int(now.timestamp() * 1_000_000)
    return F.lit(micros * 16 + step).cast("long")


def judge_folders(history: DataFrame, observed: DataFrame, now: dt.datetime,
                  window_seconds: float) -> DataFrame:
    """Reason and anchor of each folder observed at ``now``, from its whole history.

    A folder that several profiles judge is followed once per profile, because
    their ignore globs count different files. A history that doesn't tell profiles
    apart counts for each of them.
    """
    keys = inventory.SESSION_KEYS
    if "profile" not in history.columns:
        history = history.join(shuffled(observed.select(*keys).distinct()), "session_path")
    # Observations are judged by path alone, so the profile becomes part of it.
    watched = F.concat_ws("\0", "profile", "session_path")
    followed = [rows.select(watched.alias("session_path"), *completion.OBS_COLUMNS[1:])
                for rows in (history, observed)]
    decided = completion.detect_completion(followed[0].unionByName(followed[1]), window_seconds)
    latest = (decided.filter(F.col("snapshot_at") == ts(now))
              .select(F.col("session_path").alias("watched"), "reason", "anchor_at").distinct())
    return (observed.select(*keys, watched.alias("watched")).distinct()
            .join(shuffled(latest), "watched").select(*keys, "reason", "anchor_at"))


def plan_cycle(entries: DataFrame, blobs: DataFrame, rules: DataFrame, current: DataFrame,
               history: DataFrame, add_checksums, now: dt.datetime, settings: CycleSettings,
               settled: DataFrame | None = None,
               ready: DataFrame | None = None) -> dict[str, DataFrame]:
    """Decide what one cycle does to every session folder.

    ``entries`` is the listing, ``blobs`` metadata bytes, ``current`` the
    ledger and ``history`` earlier observations. ``add_checksums(rows)`` adds
    ``sha256`` to file rows (session_path, profile, relative_path, size,
    mtime, modified_time); it is called only for folders that need a
    manifest now (complete ones, and ones whose id is already uploaded), so
    file bytes are read only for those. ``settled`` holds ids that this cycle
    has already dealt with, when it is run again. With ``ready`` (session_path,
    anchor_at), these folders count as complete and no history is judged. Returns the plan (one row per
    folder), the new observations, the manifests and manifest entries of
    the folders to publish, and the ledger changes of the deciding steps.
    """
    # Each of these is read by several branches below: write it once.
    sessions = materialize(discovery.sessions_with_rules(entries, rules))
    files = materialize(inventory.readable_files(entries, sessions, newest_version=True))
    ids = materialize(discovery.resolve_session_ids(sessions, blobs, rules))
    keys = inventory.SESSION_KEYS

    owner = ids.groupBy("session_id").agg(F.min(F.struct(*keys)).alias("owner"))
    unsafe = discovery.unsafe_session_ids(ids, entries).select(*keys, F.col("reason").alias("unsafe"))
    routed = (ledger.route_candidates(ids, current)
              .join(shuffled(owner), "session_id")
              .join(shuffled(unsafe), keys, "left")
              .join(shuffled(current.select("session_id", F.col("manifest_hash").alias("ledger_hash"),
                                            "retry_count")), "session_id", "left"))

    # Observe every folder now and judge it on its whole observation history.
    marks = inventory.check_markers(entries, sessions, rules)
    observed = materialize(inventory.snapshot_sessions(files, sessions, now).join(shuffled(marks), keys)
                           .select("profile", *completion.OBS_COLUMNS))
    if ready is None:
        decisions = judge_folders(history, observed, now, settings.window_seconds)
    else:
        decisions = observed.select(*keys).distinct().join(shuffled(
            ready.select("session_path", F.lit(MARKERS_PRESENT).alias("reason"), "anchor_at")), "session_path")

    # Manifests only of folders that are complete or claim an uploaded id:
    # the cheap checks above decide whose bytes are read.
    if settled is None:
        settled = current.select("session_id").limit(0)
    judged = materialize(routed.join(shuffled(decisions), keys, "left").join(
        settled.select("session_id", F.lit(True).alias("settled")), "session_id", "left"))
    needy = judged.filter((F.col("reason") == MARKERS_PRESENT) | (F.col("route") == "archive"))
    kept = inventory.in_sessions(inventory.filter_ignored_files(files, sessions, "manifest"), needy)
    entry_rows = materialize(add_checksums(manifests.entry_rows(kept)))
    hashes = manifests.stream_manifest_hashes(ids.join(shuffled(needy.select(*keys)), keys, "left_semi"),
                                              entry_rows, settings.machine_id, settings.lab_id)

    unhashed = (entry_rows.filter(F.col("sha256").isNull()).select(*keys).distinct()
                .withColumn("unhashed", F.lit(True)))
    plan = (judged.join(shuffled(hashes.select(*keys, "manifest_hash", "file_count", "total_bytes")),
                        keys, "left")
            .join(shuffled(unhashed), keys, "left"))
    exhausted = (F.col("existing_status") == STATUS_FAILED) & (
        F.col("retry_count") >= settings.max_retries)
    action = (F.when(F.struct(*keys) != F.col("owner"), "id_conflict")
              .when(F.col("route") == "archive",
                    F.when(F.col("manifest_hash") == F.col("ledger_hash"), "archive")
                    .otherwise("id_conflict"))
              .when(F.col("settled"), "settled")
              .when(exhausted, "retry_exhausted")
              .when(F.col("reason") != MARKERS_PRESENT, "wait")
              .when(F.lit(settings.require_checksums) & F.col("unhashed").isNotNull(), "wait")
              .when(F.col("unsafe").isNotNull(), "unsafe_id")
              .otherwise("publish"))
    plan = materialize(plan.select("session_id", *keys, "existing_status", "route", "reason",
                                   "anchor_at", "manifest_hash", "file_count", "total_bytes",
                                   "unsafe", action.alias("action")))

    to_publish = plan.filter(F.col("action") == "publish")
    built = manifests.build_manifests(
        ids.join(shuffled(to_publish.select(*keys)), keys, "left_semi"),
        entry_rows.join(shuffled(to_publish.select(*keys)), keys, "left_semi"),
        settings.machine_id, settings.lab_id).join(
        shuffled(to_publish.select(*keys, "manifest_hash")), keys)

    waiting = plan.filter(F.col("action") == "wait")
    changes = (
        ledger_rows(waiting, now, 1, "upsert", STATUS_WAITING, hashed=False)
        .unionByName(ledger_rows(to_publish, now, 2, "upsert", STATUS_READY, hashed=True))
        .unionByName(ledger_rows(to_publish, now, 3, "status", STATUS_UPLOADING))
        .unionByName(ledger_rows(plan.filter(F.col("action") == "unsafe_id"), now, 2, "upsert",
                              STATUS_FAILED, hashed=True))
        .unionByName(ledger_rows(plan.filter(F.col("action") == "unsafe_id"), now, 3, "status",
                              STATUS_FAILED, error=F.concat(F.lit("unsafe session id: "),
                                                            F.col("unsafe")))))
    return {"plan": plan, "observed": observed, "manifests": built,
            "entries": entry_rows.join(shuffled(to_publish.select(*keys, "session_id")), keys),
            "changes": changes}


def ledger_rows(rows: DataFrame, now: dt.datetime, step: int, op: str, status: str | None = None,
             hashed: bool = False, error: F.Column | None = None) -> DataFrame:
    """Change-log rows for ``rows`` (session_id, session_path, profile, hash, counts)."""
    upsert = op == "upsert"
    return rows.select(
        "session_id", _seq(now, step).alias("seq"), ts(now).alias("changed_at"),
        F.lit(op).alias("op"),
        (F.col("session_path") if upsert else F.lit(None)).cast("string").alias("session_path"),
        (F.col("profile") if upsert else F.lit(None)).cast("string").alias("profile"),
        (F.col("manifest_hash") if hashed else F.lit("" if upsert else None))
        .cast("string").alias("manifest_hash"),
        F.lit(status).cast("string").alias("status"),
        (F.col("file_count") if hashed else F.lit(0 if upsert else None))
        .cast("long").alias("file_count"),
        (F.col("total_bytes") if hashed else F.lit(0 if upsert else None))
        .cast("long").alias("total_bytes"),
        (error if error is not None else F.lit(None)).cast("string").alias("error"))


def ingest_cycle(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                 settings: CycleSettings | None = None) -> DataFrame:
    """What one cycle at ``now`` does to every session folder of the tables.

    The listing, stored metadata bytes, the ledger and the observation
    history come from the tables; checksums are those of stored bytes, else listed ones. One row
    per folder with its route, completion reason, manifest hash and action:
    ``wait``, ``publish``, ``archive``, ``id_conflict``, ``unsafe_id`` or
    ``retry_exhausted`` (``skip`` rows of a live run are resumed here).
    """
    s = settings or CycleSettings(machine_id=LISTED_MACHINE_ID, require_checksums=False)
    t = Tables(spark, tables_dir)
    blob_sums = manifests.checksum_blobs(t.file_blobs)

    def add_checksums(rows: DataFrame) -> DataFrame:
        return manifests.listed_checksums(blob_sums, rows, t.file_checksums)

    out = plan_cycle(t.fs_entries, t.file_blobs, t.rules, t.session_ledger, t.folder_snapshots,
                     add_checksums, now, s)
    return out["plan"]


def retry_failed(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                 settings: CycleSettings | None = None) -> DataFrame:
    """Failed sessions with budget left: republished only if present and complete.

    One row per failed ledger row: ``republish`` with the new manifest hash
    and counts (stored by the cycle's upsert), ``wait`` when the folder is
    not complete now, ``folder_missing`` when it is gone, and
    ``retry_exhausted`` at the budget.
    """
    s = settings or CycleSettings(machine_id=LISTED_MACHINE_ID, require_checksums=False)
    plan = ingest_cycle(spark, tables_dir, now, s)
    failed = Tables(spark, tables_dir).session_ledger.filter(F.col("status") == STATUS_FAILED)
    j = failed.select("session_id", "retry_count", F.col("session_path").alias("ledger_path")).join(
        shuffled(plan.select("session_id", "session_path", "action", "manifest_hash", "file_count",
                             "total_bytes")), "session_id", "left")
    outcome = (F.when(F.col("retry_count") >= s.max_retries, "retry_exhausted")
               .when(F.col("action").isNull(), "folder_missing")
               .when(F.col("action") == "publish", "republish")
               .otherwise(F.col("action")))
    return j.select("session_id", F.coalesce("session_path", "ledger_path").alias("session_path"),
                    "retry_count", outcome.alias("outcome"), "manifest_hash", "file_count",
                    "total_bytes")


def audit_events(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW,
                 settings: CycleSettings | None = None) -> DataFrame:
    """The audit table of one cycle over the tables, as a live cycle writes it."""
    plan = ingest_cycle(spark, tables_dir, now, settings)
    return cycle_audit(plan, now)


EVENT_OF_ACTION = {
    "wait": "session_waiting",
    "publish": "upload_started",
    "archive": "session_already_uploaded",
    "settled": "session_already_tried",
    "id_conflict": "id_conflict",
    "unsafe_id": "session_failed",
    "retry_exhausted": "session_retry_exhausted",
}


def cycle_audit(plan: DataFrame, now: dt.datetime, outcomes: DataFrame | None = None) -> DataFrame:
    """Audit rows of a cycle: one per session decision, per file outcome, and a summary."""
    event = F.create_map(*[x for k, v in EVENT_OF_ACTION.items() for x in (F.lit(k), F.lit(v))])
    level = F.when(F.col("action").isin("id_conflict", "unsafe_id", "retry_exhausted"),
                   "warning").otherwise("info")
    per_session = plan.select(
        ts(now).alias("cycle_at"), event[F.col("action")].alias("event"), level.alias("level"),
        "session_id",
        F.create_map(F.lit("session_path"), F.col("session_path"),
                     F.lit("reason"), F.coalesce(F.col("reason"), F.lit("")),
                     F.lit("manifest_hash"), F.coalesce(F.col("manifest_hash"), F.lit("")),
                     F.lit("existing_status"), F.coalesce(F.col("existing_status"), F.lit("")))
        .alias("fields"))
    summary = plan.agg(F.count("*").alias("n")).select(
        ts(now).alias("cycle_at"), F.lit("scan_complete").alias("event"),
        F.lit("info").alias("level"), F.lit(None).cast("string").alias("session_id"),
        F.create_map(F.lit("sessions_found"), F.col("n").cast("string")).alias("fields"))
    rows = per_session.unionByName(summary)
    if outcomes is not None:
        rows = rows.unionByName(outcomes.select(
            ts(now).alias("cycle_at"),
            F.when(F.col("ok"), "upload_file_succeeded").otherwise("upload_file_failed")
            .alias("event"),
            F.when(F.col("ok"), "info").otherwise("error").alias("level"), "session_id",
            F.create_map(F.lit("relative_path"), F.col("relative_path"),
                         F.lit("error"), F.coalesce(F.col("error"), F.lit(""))).alias("fields")))
    return rows


def copy_files(spark: SparkSession, tables_dir: str, dest: str | None = None,
               prefix: str = "", now=DEFAULT_NOW) -> DataFrame:
    """Copy every planned file to ``dest``; files without stored bytes fail.

    The transfer plan is the one of :func:`folderflow.plans.publish.
    plan_object_keys`; bytes come from ``file_blobs`` (a path with several
    stored contents is copied once, from its largest). One outcome per file,
    with the digest of what was written, so the copy can be verified.
    """
    t = Tables(spark, tables_dir)
    kept = inventory.filter_ignored_files(t.files, t.sessions, "manifest")
    plan = publish.plan_object_keys(t.candidates(now), kept, prefix)
    contents = (t.file_blobs.groupBy("session_path", "relative_path")
                .agg(F.max_by("content", F.octet_length("content")).alias("content")))
    with_bytes = plan.join(shuffled(contents), ["session_path", "relative_path"], "left")
    return copy_blobs(with_bytes, dest or fresh_dir(spark, "objects"))
