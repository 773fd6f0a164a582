"""The session ledger: batch updates, replay of the change log, and reports.

The ledger holds one row per session id. Updates are joins keyed on
``session_id``; batches are first reduced to one change per id with
``max_by``, which aggregates partially before the shuffle, so an id with a
very long history does not gather its rows in one task before reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folderflow.operators.spread import shuffled
from folderflow.schemas import (STATUS_DISCOVERED, STATUS_FAILED, STATUS_READY_TO_REGISTER,
                                STATUS_UPLOADED, STATUS_UPLOADING, STATUS_WAITING)

LEDGER_COLUMNS = ["session_id", "session_path", "profile", "manifest_hash", "status",
                  "file_count", "total_bytes", "retry_count", "last_error", "created_at",
                  "updated_at", "uploaded_at"]
UPSERT_FIELDS = ["session_path", "profile", "manifest_hash", "status", "file_count", "total_bytes"]
KNOWN_OPS = ["upsert", "status", "retry"]

# Statuses still awaiting work by default (``ready_to_upload`` is not one).
DEFAULT_PENDING = [STATUS_DISCOVERED, STATUS_WAITING, STATUS_READY_TO_REGISTER, STATUS_FAILED]
DEFAULT_MAX_RETRIES = 10


def _ts(now) -> F.Column:
    return F.lit(now).cast("timestamp")


def latest_per_id(changes: DataFrame, op: str) -> DataFrame:
    """One change of kind ``op`` per id: the one with the greatest seq."""
    rows = changes.filter(F.col("op") == op).distinct()
    fields = [c for c in changes.columns if c != "session_id"]
    return (rows.groupBy("session_id")
            .agg(F.max_by(F.struct(*fields), "seq").alias("c"))
            .select("session_id", "c.*"))


def upsert_sessions(ledger: DataFrame, batch: DataFrame, now) -> DataFrame:
    """Insert new ids; overwrite the descriptive fields of existing ones.

    New ids get ``retry_count`` 0, null ``last_error`` and ``uploaded_at`` and
    ``created_at = updated_at = now``. Existing ids keep retry count, last
    error, creation and upload times.
    """
    b = batch.select("session_id", *UPSERT_FIELDS).withColumn("_in_batch", F.lit(True))
    old = ledger.select(*LEDGER_COLUMNS).withColumn("_in_ledger", F.lit(True))
    j = old.alias("o").join(b.alias("b"), "session_id", "full_outer")
    in_b = F.col("b._in_batch").isNotNull()
    in_o = F.col("o._in_ledger").isNotNull()
    cols = [F.col("session_id")]
    for c in UPSERT_FIELDS:
        cols.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    cols += [
        F.when(in_o, F.col("o.retry_count")).otherwise(F.lit(0).cast("long")).alias("retry_count"),
        F.when(in_o, F.col("o.last_error")).alias("last_error"),
        F.when(in_o, F.col("o.created_at")).otherwise(_ts(now)).alias("created_at"),
        F.when(in_b, _ts(now)).otherwise(F.col("o.updated_at")).alias("updated_at"),
        F.when(in_o, F.col("o.uploaded_at")).alias("uploaded_at"),
    ]
    return j.select(*cols).select(*LEDGER_COLUMNS)


def update_statuses(ledger: DataFrame, batch: DataFrame, now) -> DataFrame:
    """Set status and ``updated_at`` of known ids; always replace ``last_error``.

    ``uploaded_at`` becomes ``now`` only for the status ``uploaded``. Ids not in
    the ledger add nothing.
    """
    b = batch.select("session_id", F.col("status").alias("new_status"),
                     F.col("error").alias("new_error")).withColumn("_hit", F.lit(True))
    j = ledger.join(b, "session_id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *[c for c in LEDGER_COLUMNS if c not in ("status", "last_error", "updated_at", "uploaded_at")],
        F.when(hit, F.col("new_status")).otherwise(F.col("status")).alias("status"),
        F.when(hit, F.col("new_error")).otherwise(F.col("last_error")).alias("last_error"),
        F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(hit & (F.col("new_status") == STATUS_UPLOADED), _ts(now))
        .otherwise(F.col("uploaded_at")).alias("uploaded_at"),
    ).select(*LEDGER_COLUMNS)


def increment_retries(ledger: DataFrame, ids: DataFrame, now) -> DataFrame:
    """Add one to ``retry_count`` of each listed id and touch ``updated_at``."""
    hits = ids.select("session_id").distinct().withColumn("_hit", F.lit(True))
    j = ledger.join(hits, "session_id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *[c for c in LEDGER_COLUMNS if c not in ("retry_count", "updated_at")],
        (F.col("retry_count") + F.when(hit, 1).otherwise(0)).alias("retry_count"),
        F.when(hit, _ts(now)).otherwise(F.col("updated_at")).alias("updated_at"),
    ).select(*LEDGER_COLUMNS)


def applicable_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes of known kinds at or after their id's first upsert.

    Adds ``first_seq`` and ``created_at`` (time of the first upsert).
    """
    known = changes.distinct().filter(F.col("op").isin(*KNOWN_OPS))
    first = (known.filter(F.col("op") == "upsert").groupBy("session_id")
             .agg(F.min("seq").alias("first_seq"),
                  F.min_by("changed_at", "seq").alias("created_at")))
    return known.join(first, "session_id").filter(F.col("seq") >= F.col("first_seq"))


def replay_ledger(changes: DataFrame) -> DataFrame:
    """The ledger that results from applying the change log in seq order.

    ``upsert`` sets the descriptive fields (the first one also sets
    ``created_at``, ``retry_count`` 0 and clears ``last_error`` and
    ``uploaded_at``); ``status`` sets status and ``last_error`` (null clears)
    and, for ``uploaded``, ``uploaded_at``; ``retry`` adds one. Every change
    touches ``updated_at``. Ids never upserted are absent.
    """
    c = applicable_changes(changes)
    op, seq = F.col("op"), F.col("seq")
    is_first = seq == F.col("first_seq")
    sets_status = op.isin("upsert", "status")
    agg = c.groupBy("session_id").agg(
        F.max_by(F.struct(*[c_ for c_ in UPSERT_FIELDS if c_ != "status"]),
                 F.when(op == "upsert", seq)).alias("u"),
        F.max_by("status", F.when(sets_status, seq)).alias("status"),
        F.max_by(F.when(op == "status", F.col("error")),
                 F.when((op == "status") | is_first, seq)).alias("last_error"),
        F.max_by(F.when(op == "status", F.col("changed_at")),
                 F.when(((op == "status") & (F.col("status") == STATUS_UPLOADED)) | is_first,
                        seq)).alias("uploaded_at"),
        F.count_if(op == "retry").cast("long").alias("retry_count"),
        F.first("created_at").alias("created_at"),
        F.max_by("changed_at", seq).alias("updated_at"),
    )
    return agg.select("session_id", "u.session_path", "u.profile", "u.manifest_hash", "status",
                      "u.file_count", "u.total_bytes", "retry_count", "last_error",
                      "created_at", "updated_at", "uploaded_at")


# Sequence number of a current ledger row replayed as the start of an id's history.
SEED_SEQ = -(2 ** 63)


def continue_ledger(current: DataFrame, changes: DataFrame) -> DataFrame:
    """The ledger rows after applying ``changes`` on top of ``current`` rows.

    Every change must come after all changes ``current`` already reflects
    (a stream's on-time changes); the current row then stands for the id's
    whole earlier history. Ids absent from ``current`` start at their first
    upsert, as in :func:`replay_ledger`. Returns rows of the ids in either
    input that have been upserted.
    """
    extras = {"seed_retry": "long", "seed_created": "timestamp", "seed_uploaded": "timestamp"}
    seeds = current.select(
        "session_id", F.lit(SEED_SEQ).cast("long").alias("seq"),
        F.col("updated_at").alias("changed_at"), F.lit("seed").alias("op"),
        *UPSERT_FIELDS, F.col("last_error").alias("error"),
        F.col("retry_count").alias("seed_retry"), F.col("created_at").alias("seed_created"),
        F.col("uploaded_at").alias("seed_uploaded"))
    fresh = (changes.select("session_id", "seq", "changed_at", "op", *UPSERT_FIELDS, "error")
             .distinct().filter(F.col("op").isin(*KNOWN_OPS))
             .select("*", *[F.lit(None).cast(t).alias(n) for n, t in extras.items()]))
    rows = fresh.unionByName(seeds)
    op, seq = F.col("op"), F.col("seq")
    first = (rows.filter(op.isin("upsert", "seed")).groupBy("session_id")
             .agg(F.min("seq").alias("first_seq"),
                  F.min_by(F.coalesce("seed_created", "changed_at"), "seq").alias("created_at")))
    c = rows.join(first, "session_id").filter(seq >= F.col("first_seq"))
    is_first = seq == F.col("first_seq")
    uploaded = (op == "status") & (F.col("status") == STATUS_UPLOADED)
    agg = c.groupBy("session_id").agg(
        F.max_by(F.struct(*[c_ for c_ in UPSERT_FIELDS if c_ != "status"]),
                 F.when(op.isin("upsert", "seed"), seq)).alias("u"),
        F.max_by("status", F.when(op.isin("upsert", "status", "seed"), seq)).alias("status"),
        F.max_by(F.when(op.isin("status", "seed"), F.col("error")),
                 F.when(op.isin("status", "seed") | is_first, seq)).alias("last_error"),
        F.max_by(F.when(op == "status", F.col("changed_at"))
                 .when(op == "seed", F.col("seed_uploaded")),
                 F.when(uploaded | (op == "seed") | is_first, seq)).alias("uploaded_at"),
        (F.count_if(op == "retry") + F.coalesce(F.max("seed_retry"), F.lit(0)))
        .cast("long").alias("retry_count"),
        F.first("created_at").alias("created_at"),
        F.max_by("changed_at", seq).alias("updated_at"),
    )
    return agg.select("session_id", "u.session_path", "u.profile", "u.manifest_hash", "status",
                      "u.file_count", "u.total_bytes", "retry_count", "last_error",
                      "created_at", "updated_at", "uploaded_at")


def seq_ranges(changes: DataFrame, n_ranges: int = 256) -> DataFrame:
    """Adds ``bucket``: the position of ``seq`` among approximate global seq quantiles.

    Cuts every id's history into ordered ranges of similar size, so a window
    over one id's changes runs as many small scans instead of one task
    holding a very busy id. The boundaries are at most ``n_ranges - 1``
    numbers from one approximate-percentile pass; they are used as a literal.
    """
    if n_ranges <= 1:
        return changes.withColumn("bucket", F.lit(0))
    probs = [i / n_ranges for i in range(1, n_ranges)]
    bounds = changes.agg(F.percentile_approx("seq", probs, 10_000)).first()[0] or []
    edges = F.array(*[F.lit(int(b)).cast("long") for b in sorted(set(bounds))]) if bounds \
        else F.array().cast("array<bigint>")
    return changes.withColumn("bucket", F.size(F.filter(edges, lambda b: b <= F.col("seq"))))


def ledger_status_history(changes: DataFrame, n_ranges: int = 256) -> DataFrame:
    """Status intervals per id: each change of status, valid until the next one.

    A two-level scan: each (id, seq range) is scanned on its own, and a
    per-range summary carries the last status of the previous range and the
    first kept change of the following ranges across range borders.
    """
    c = seq_ranges(applicable_changes(changes).filter(F.col("op").isin("upsert", "status")),
                   n_ranges)
    in_range = Window.partitionBy("session_id", "bucket").orderBy("seq")
    by_range = Window.partitionBy("session_id").orderBy("bucket")
    scanned = (c.withColumn("prev_in", F.lag("status").over(in_range))
               .withColumn("rn", F.row_number().over(in_range)))
    edges = (c.groupBy("session_id", "bucket")
             .agg(F.max_by("status", "seq").alias("last_status"))
             .withColumn("prev_last", F.lag("last_status").over(by_range))
             .withColumn("first_range", F.row_number().over(by_range) == 1)
             .drop("last_status"))
    joined = scanned.join(edges, ["session_id", "bucket"])
    prev = F.when(F.col("rn") == 1, F.col("prev_last")).otherwise(F.col("prev_in"))
    starts_history = (F.col("rn") == 1) & F.col("first_range")
    kept = joined.filter(starts_history | ~F.col("status").eqNullSafe(prev))
    kept = kept.withColumn("next_in", F.lead("changed_at").over(in_range))
    firsts = (kept.groupBy("session_id", "bucket")
              .agg(F.min_by("changed_at", "seq").alias("first_at"))
              .withColumn("next_range_first", F.first("first_at", ignorenulls=True).over(
                  by_range.rowsBetween(1, Window.unboundedFollowing)))
              .drop("first_at"))
    return (kept.join(firsts, ["session_id", "bucket"])
            .select("session_id", "seq", "status", F.col("changed_at").alias("valid_from"),
                    F.coalesce("next_in", "next_range_first").alias("valid_to")))


def validate_ledger_changes(changes: DataFrame) -> DataFrame:
    """Distinct changes that cannot apply, with the first problem found.

    ``unknown_op``; ``missing_fields`` (an upsert lacking a field, a status
    change lacking its status); ``before_upsert`` (a status or retry change of
    an id with no upsert at a smaller seq); ``seq_conflict`` (another distinct
    change has the same seq).
    """
    d = changes.distinct()
    first_upsert = (d.filter(F.col("op") == "upsert").groupBy("session_id")
                    .agg(F.min("seq").alias("first_upsert")))
    seq_counts = d.groupBy("seq").agg(F.count("*").alias("n_same_seq"))
    j = d.join(first_upsert, "session_id", "left").join(seq_counts, "seq")
    op = F.col("op")
    upsert_missing = F.lit(False)
    for c in UPSERT_FIELDS:
        upsert_missing = upsert_missing | F.col(c).isNull()
    problem = (F.when(~op.isin(*KNOWN_OPS), "unknown_op")
               .when(((op == "upsert") & upsert_missing)
                     | ((op == "status") & F.col("status").isNull()), "missing_fields")
               .when((op != "upsert") & (F.col("first_upsert").isNull()
                                         | (F.col("first_upsert") >= F.col("seq"))), "before_upsert")
               .when(F.col("n_same_seq") > 1, "seq_conflict"))
    return (j.select("session_id", "seq", "op", problem.alias("problem"))
            .filter(F.col("problem").isNotNull()))


def pending_sessions(ledger: DataFrame, statuses: list[str] | None = None) -> DataFrame:
    """Ledger rows whose status is one of ``statuses`` (exact match)."""
    wanted = DEFAULT_PENDING if statuses is None else statuses
    return (ledger.filter(F.col("status").isin(*wanted))
            .select("session_id", "session_path", "status", "retry_count", "updated_at"))


def retry_queue(ledger: DataFrame, max_retries: int = DEFAULT_MAX_RETRIES) -> DataFrame:
    """Failed sessions, flagged exhausted once ``retry_count >= max_retries``."""
    return (ledger.filter(F.col("status") == STATUS_FAILED)
            .select("session_id", "session_path", "retry_count", "last_error",
                    (F.col("retry_count") >= max_retries).alias("exhausted")))


def stale_uploading_sessions(ledger: DataFrame, now, max_age_seconds: float = 3600) -> DataFrame:
    """Rows left ``uploading`` since at or before ``now - max_age``."""
    now_us = F.unix_micros(_ts(now))
    age_us = now_us - F.unix_micros("updated_at")
    return (ledger.filter((F.col("status") == STATUS_UPLOADING)
                          & (age_us >= F.lit(int(max_age_seconds * 1_000_000))))
            .select("session_id", "session_path", "updated_at",
                    (age_us / F.lit(1_000_000.0)).alias("stuck_seconds")))


def route_candidates(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Route each candidate by its id's ledger row: archive, skip or check."""
    known = ledger.select("session_id", F.col("status").alias("existing_status"))
    route = (F.when(F.col("existing_status") == STATUS_UPLOADED, "archive")
             .when(F.col("existing_status") == STATUS_UPLOADING, "skip")
             .otherwise("check"))
    return (candidates.join(shuffled(known), "session_id", "left")
            .select("session_id", "session_path", "profile", "existing_status",
                    route.alias("route")))


def classify_duplicates(versions: DataFrame, ledger: DataFrame) -> DataFrame:
    """For each (session_id, manifest_hash): is that version already uploaded?"""
    known = ledger.select("session_id", F.col("manifest_hash").alias("existing_hash"),
                          F.col("status").alias("existing_status"),
                          F.col("uploaded_at").alias("existing_at"))
    dup = F.coalesce((F.col("existing_hash") == F.col("manifest_hash"))
                     & (F.col("existing_status") == STATUS_UPLOADED), F.lit(False))
    return (versions.select("session_id", "manifest_hash").distinct()
            .join(known, "session_id", "left")
            .select("session_id", "manifest_hash", dup.alias("is_duplicate"), "existing_status",
                    F.when(dup, F.col("existing_at")).alias("existing_uploaded_at")))


def ledger_status_summary(ledger: DataFrame) -> DataFrame:
    """Sessions, files, bytes and the largest retry count per (profile, status)."""
    return (ledger.groupBy("profile", "status")
            .agg(F.count("*").alias("n_sessions"), F.sum("file_count").alias("n_files"),
                 F.sum("total_bytes").alias("total_bytes"),
                 F.max("retry_count").alias("max_retry")))


def top_sessions_by_bytes(ledger: DataFrame, k: int = 20, spread: int = 64) -> DataFrame:
    """Ranks 1..k per profile by total_bytes descending, then session_id ascending.

    Ranking runs in two rounds: first inside ``spread`` hash slices of each
    profile, keeping k rows per slice, then over those candidates; a profile
    holding most rows still ranks in parallel.
    """
    order = [F.col("total_bytes").desc_nulls_last(), F.col("session_id").asc()]
    rows = ledger.select("profile", "session_id", "total_bytes", "status").withColumn(
        "slice", F.pmod(F.xxhash64("session_id"), F.lit(spread)))
    local = (rows.withColumn("r", F.row_number().over(
        Window.partitionBy("profile", "slice").orderBy(*order))).filter(F.col("r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(
        Window.partitionBy("profile").orderBy(*order)).cast("long"))
    return (ranked.filter(F.col("rank") <= k)
            .select("profile", "rank", "session_id", "total_bytes", "status"))


def daily_published_volume(ledger: DataFrame) -> DataFrame:
    """Sessions, files and bytes uploaded per UTC day and profile."""
    return (ledger.filter((F.col("status") == STATUS_UPLOADED) & F.col("uploaded_at").isNotNull())
            .groupBy(F.to_date("uploaded_at").alias("day"), "profile")
            .agg(F.count("*").alias("n_sessions"), F.sum("file_count").alias("n_files"),
                 F.sum("total_bytes").alias("total_bytes")))


def retry_backlog_daily(changes: DataFrame) -> DataFrame:
    """Per UTC day: changes to ``failed``, retries, and distinct sessions among them."""
    failed = (F.col("op") == "status") & (F.col("status") == STATUS_FAILED)
    retry = F.col("op") == "retry"
    rows = changes.distinct().filter(failed | retry)
    return (rows.groupBy(F.to_date("changed_at").alias("day"))
            .agg(F.count_if(failed).cast("long").alias("n_failed"),
                 F.count_if(retry).cast("long").alias("n_retries"),
                 F.count_distinct("session_id").alias("n_sessions")))
