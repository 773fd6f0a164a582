"""Publishing: transfer plans, copy summaries, commit decisions and store checks.

Object keys are ``{prefix}/{session_id}/{relative_path}``; a session is
committed when its top-level ``_COMPLETE`` object exists. Everything here is
a join or grouped aggregate keyed by session id or object key; matching
objects to ids that may themselves contain '/' is done by exploding each key
into its few candidate id prefixes and equi-joining, never by a range or
pattern join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folderflow.operators.spread import SLICE, deal
from folderflow.schemas import (ARCHIVE_FOLDER, COMPLETE_MARKER, MANIFEST_OBJECT,
                                MANIFEST_SCHEMA_VERSION, STATUS_UPLOADED)


def clean_prefix(prefix: str | None) -> str:
    """The key prefix without leading and trailing '/'."""
    return (prefix or "").strip("/")


def object_key(prefix: str | None, session_id: Column, relative_path: Column) -> Column:
    """``{p}/{session_id}/{relative_path}``, or without ``{p}/`` when the prefix is empty."""
    p = clean_prefix(prefix)
    parts = ([F.lit(p)] if p else []) + [session_id, relative_path]
    return F.concat_ws("/", *parts)


def plan_object_keys(candidates: DataFrame, files: DataFrame, prefix: str | None = "") -> DataFrame:
    """Source path and destination key of every file each session will publish.

    ``candidates`` holds session_path, profile and session_id; ``files`` the
    kept files (manifest scope) with session_path, profile and relative_path.
    Ids are used as they are.
    """
    keys = ["session_path", "profile"]
    return (files.select(*keys, "relative_path")
            .join(candidates.select(*keys, "session_id"), keys)
            .select(*keys, "relative_path", "session_id",
                    F.concat_ws("/", "session_path", "relative_path").alias("source"),
                    object_key(prefix, F.col("session_id"), F.col("relative_path")).alias("key")))


def path_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per (session_id, relative_path): failed if any copy of it failed.

    Repeated rows count once; the size is the largest reported for the path.
    """
    return (outcomes.select("session_id", "relative_path", "size", "ok", "error").distinct()
            .groupBy("session_id", "relative_path")
            .agg(F.max(~F.col("ok")).alias("failed"), F.max("size").alias("size")))


def summarize_transfers(outcomes: DataFrame) -> DataFrame:
    """Per session: success, sorted uploaded and failed paths, bytes copied, error text."""
    per_path = path_outcomes(outcomes)
    failed = F.col("failed")
    s = per_path.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.when(~failed, F.col("relative_path")))).alias("uploaded_files"),
        F.array_sort(F.collect_list(F.when(failed, F.col("relative_path")))).alias("failed_files"),
        F.coalesce(F.sum(F.when(~failed, F.col("size"))), F.lit(0)).cast("long")
        .alias("total_bytes_uploaded"),
        F.count_if(failed).alias("n_failed"))
    return s.select(
        "session_id", (F.col("n_failed") == 0).alias("success"), "uploaded_files", "failed_files",
        "total_bytes_uploaded",
        F.when(F.col("n_failed") > 0,
               F.format_string("%d file(s) failed to upload", F.col("n_failed"))).alias("error"))


def commit_plan(outcomes: DataFrame) -> DataFrame:
    """Which commit objects each session gets after its data copies.

    ``manifest_written`` when at least one path was copied; ``marker_written``
    only when no path failed. A partial upload gets the manifest and no marker.
    """
    per_path = path_outcomes(outcomes)
    return (per_path.groupBy("session_id")
            .agg(F.count_if(~F.col("failed")).alias("n_ok"),
                 F.count_if(F.col("failed")).alias("n_failed"))
            .select("session_id", (F.col("n_ok") > 0).alias("manifest_written"),
                    (F.col("n_failed") == 0).alias("marker_written")))


def copied_files_manifest(outcomes: DataFrame, lab_id: str) -> DataFrame:
    """A manifest of what was copied, for sessions without a saved one: paths and sizes only."""
    none = F.lit(None).cast("string")
    entry = F.struct("relative_path", "size", none.alias("sha256"), none.alias("modified_time"))
    return (path_outcomes(outcomes).filter(~F.col("failed")).groupBy("session_id")
            .agg(F.array_sort(F.collect_list(entry)).alias("files"), F.count("*").alias("file_count"),
                 F.sum("size").alias("total_bytes"))
            .select("session_id", F.lit("").alias("machine_id"), F.lit(lab_id).alias("lab_id"), F.lit("").alias("session_path"),
                    "files", "file_count", "total_bytes", F.lit(MANIFEST_SCHEMA_VERSION).alias("schema_version"),
                    F.lit("").alias("manifest_hash")))


def completion_events(ledger: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One notification payload per uploaded session that has copy outcomes."""
    per_path = path_outcomes(outcomes)
    per_session = per_path.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.when(~F.col("failed"), F.col("relative_path"))))
        .alias("uploaded_files"),
        F.coalesce(F.sum(F.when(~F.col("failed"), F.col("size"))), F.lit(0)).cast("long")
        .alias("total_bytes"))
    uploaded = ledger.filter(F.col("status") == STATUS_UPLOADED).select("session_id",
                                                                         "manifest_hash")
    return (uploaded.join(per_session, "session_id")
            .select(F.concat(F.col("session_id"), F.lit("-"),
                             F.substring("manifest_hash", 1, 8)).alias("name"),
                    "session_id", "manifest_hash", "uploaded_files",
                    F.size("uploaded_files").cast("long").alias("total_files"),
                    "total_bytes"))


def committed_sessions(objects: DataFrame, prefix: str | None) -> DataFrame:
    """Ids whose top-level ``_COMPLETE`` object exists, with its time.

    Deeper markers inside a session do not count. The id may be empty.
    """
    p = clean_prefix(prefix)
    head = p + "/" if p else ""
    tail = "/" + COMPLETE_MARKER
    key = F.col("key")
    sid = F.substring(key, len(head) + 1, F.length(key) - len(head) - len(tail))
    is_marker = (key.startswith(head) & key.endswith(tail)
                 & (F.length(key) >= len(head) + len(tail)))
    return (objects.filter(is_marker)
            .select(sid.alias("session_id"), F.col("last_modified").alias("committed_at"))
            .filter(~F.col("session_id").contains("/")))


def id_candidates(objects: DataFrame, prefix: str | None) -> DataFrame:
    """Each object under the prefix, once per way of reading it as ``{id}/{rest}``.

    Adds ``cand_id`` and ``rest``; a key with n '/' after the prefix yields n
    rows, so ids containing '/' still match by equality.
    """
    p = clean_prefix(prefix)
    head = p + "/" if p else ""
    under = objects.filter(F.col("key").startswith(head)).withColumn(
        "parts", F.split(F.substring(F.col("key"), len(head) + 1, 1 << 30), "/", -1))
    return (under
            .withColumn("i", F.explode(F.sequence(F.lit(1), F.greatest(F.size("parts") - 1,
                                                                       F.lit(1)))))
            .filter(F.size("parts") > 1)
            .select("*",
                    F.array_join(F.slice("parts", 1, F.col("i")), "/").alias("cand_id"),
                    F.array_join(F.slice("parts", F.col("i") + 1, F.size("parts")), "/")
                    .alias("rest"))
            .drop("parts", "i"))


def reconcile_published_objects(ledger: DataFrame, objects: DataFrame,
                                prefix: str | None) -> DataFrame:
    """Problems of uploaded sessions in the store: missing marker, manifest or data objects."""
    uploaded = ledger.filter(F.col("status") == STATUS_UPLOADED).select("session_id", "file_count")
    objs = id_candidates(objects, prefix).join(
        uploaded.select(F.col("session_id").alias("cand_id")), "cand_id", "left_semi")
    rest = F.col("rest")
    per_id = (objs.groupBy(F.col("cand_id").alias("session_id"))
              .agg(F.count_if(~rest.isin(MANIFEST_OBJECT, COMPLETE_MARKER)).alias("n_data"),
                   F.max(rest == COMPLETE_MARKER).alias("has_marker"),
                   F.max(rest == MANIFEST_OBJECT).alias("has_manifest")))
    j = uploaded.join(per_id, "session_id", "left").select(
        "session_id", "file_count",
        F.coalesce("n_data", F.lit(0)).cast("long").alias("n_data"),
        F.coalesce("has_marker", F.lit(False)).alias("has_marker"),
        F.coalesce("has_manifest", F.lit(False)).alias("has_manifest"))
    problems = F.array(F.when(~F.col("has_marker"), F.lit("missing_marker")),
                       F.when(~F.col("has_manifest"), F.lit("missing_manifest")),
                       F.when(F.col("n_data") != F.col("file_count"), F.lit("count_mismatch")))
    return (j.select("session_id", F.explode(problems).alias("problem"), "file_count", "n_data")
            .filter(F.col("problem").isNotNull()))


def orphan_objects(objects: DataFrame, ledger: DataFrame, prefix: str | None) -> DataFrame:
    """Objects under the prefix whose id segment has no ledger row."""
    p = clean_prefix(prefix)
    head = p + "/" if p else ""
    rest = F.substring(F.col("key"), len(head) + 1, 1 << 30)
    under = (objects.filter(F.col("key").startswith(head))
             .withColumn("rest", rest).filter(F.col("rest").contains("/"))
             .withColumn("session_id", F.substring_index("rest", "/", 1)))
    return (under.join(ledger.select("session_id"), "session_id", "left_anti")
            .select("key", "session_id", "size", "last_modified"))


def transfer_failure_reasons(outcomes: DataFrame) -> DataFrame:
    """Failure messages by files, sessions and bytes they hit (null error is a group)."""
    failed = outcomes.filter(~F.col("ok")).distinct()
    return (failed.groupBy("error")
            .agg(F.count_distinct("session_id", "relative_path").alias("n_files"),
                 F.count_distinct("session_id").alias("n_sessions"),
                 F.sum("size").alias("failed_bytes")))


def archive_plan(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Where each uploaded session's folder goes and what moving it would do.

    ``dest`` is ``{parent}/processed/{name}``. ``source_not_found`` when the
    listing lacks the folder, ``failed`` when the target already exists
    (nothing is moved then), else ``moved``.
    """
    src = F.col("session_path")
    name = F.substring_index(src, "/", -1)
    parent = F.when(src.contains("/"),
                    F.expr("substring(session_path, 1, length(session_path) - "
                           "length(substring_index(session_path, '/', -1)) - 1)"))
    plan = (ledger.filter(F.col("status") == STATUS_UPLOADED)
            .select("session_id", src.alias("src"), parent.alias("parent"), name.alias("name")))
    plan = plan.withColumn("dest", F.concat(F.coalesce("parent", F.lit("")),
                                            F.lit("/" + ARCHIVE_FOLDER + "/"), F.col("name")))
    present = (entries.filter(F.col("relative_path") == "")
               .select(F.col("session_path").alias("src")).distinct()
               .withColumn("src_found", F.lit(True)))
    targets = (entries.filter(F.col("session_path").endswith("/" + ARCHIVE_FOLDER))
               .select(F.concat(F.col("session_path"), F.lit("/"), F.col("relative_path"))
                       .alias("dest"))
               .distinct().withColumn("dest_found", F.lit(True)))
    outcome = (F.when(F.col("src_found").isNull(), "source_not_found")
               .when(F.col("dest_found").isNotNull(), "failed")
               .otherwise("moved"))
    return (plan.join(present, "src", "left").join(targets, "dest", "left")
            .select("session_id", "src", "dest", outcome.alias("outcome")))


def archive_backlog(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Uploaded sessions whose folder is still on the share outside the archive."""
    on_share = (F.col("relative_path") == "") & F.col("is_dir") & (F.col("folder") != ARCHIVE_FOLDER)
    counts = (deal(entries.select("session_path", "relative_path", on_share.alias("on_share")),
                   ["session_path"], ["relative_path"])
              .groupBy("session_path", SLICE, "relative_path").agg(F.max("on_share").alias("on_share"))
              .groupBy("session_path")
              .agg(F.count("relative_path").alias("n_entries"), F.max("on_share").alias("on_share"))
              .filter("on_share").drop("on_share"))
    return (ledger.filter(F.col("status") == STATUS_UPLOADED)
            .join(counts, "session_path")
            .select("session_id", "session_path", "uploaded_at", "n_entries"))


def late_writes_after_upload(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Files modified after their session was uploaded."""
    files = (entries.filter((F.col("is_dir") == F.lit(False)) & (F.col("relative_path") != "")
                            & F.col("error").isNull())
             .select("session_path", "relative_path", "mtime", "size"))
    uploaded = (ledger.filter(F.col("status") == STATUS_UPLOADED)
                .select("session_id", "session_path", "uploaded_at"))
    late = (uploaded.join(files, "session_path")
            .filter(F.col("mtime") > F.col("uploaded_at")))
    return (late.groupBy("session_id", "relative_path")
            .agg(F.max_by(F.struct("mtime", "size"), F.struct("mtime", "size")).alias("w"),
                 F.first("uploaded_at").alias("uploaded_at"))
            .select("session_id", "relative_path", F.col("w.mtime").alias("mtime"),
                    "uploaded_at", F.col("w.size").alias("size")))


def uploads_without_file_log(ledger: DataFrame, file_log: DataFrame) -> DataFrame:
    """Uploaded sessions whose file log count for their hash differs from file_count."""
    logged = (file_log.groupBy("session_id", "manifest_hash")
              .agg(F.count_distinct("relative_path").alias("n_logged")))
    return (ledger.filter(F.col("status") == STATUS_UPLOADED)
            .join(logged, ["session_id", "manifest_hash"], "left")
            .select("session_id", "manifest_hash", "file_count",
                    F.coalesce("n_logged", F.lit(0)).cast("long").alias("n_logged"))
            .filter(F.col("n_logged") != F.col("file_count")))


def duplicate_file_log_rows(file_log: DataFrame) -> DataFrame:
    """File-log keys recorded more than once, with copies and distinct variants."""
    keys = ["session_id", "manifest_hash", "relative_path"]
    return (file_log.groupBy(*keys)
            .agg(F.count("*").alias("n_rows"),
                 F.count_distinct(F.struct("sha256", "size", "upload_status")).alias("n_variants"))
            .filter(F.col("n_rows") > 1))


def approx_distinct_content(file_log: DataFrame, ledger: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Estimated distinct checksums and exact row count per profile.

    HyperLogLog++ sketches merge map-side, so a profile holding most rows
    never gathers its checksums in one task. Rows without a ledger row fall
    under a null profile.
    """
    profiles = ledger.select("session_id", "profile")
    return (file_log.select("session_id", "sha256")
            .join(profiles, "session_id", "left")
            .groupBy("profile")
            .agg(F.approx_count_distinct("sha256", rsd).alias("distinct_sha256"),
                 F.count("*").alias("n_rows")))
