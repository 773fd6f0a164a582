"""Inventory: what each session folder holds, judged by its profile's rules.

Listings are the largest table. Rules are joined to them by root from a
broadcast, so folder and ignore checks are per-row expressions. Files are
deduplicated per (session_path, profile, relative_path), which spreads even a
very large folder over many tasks, and per-session figures are then
aggregated with map-side partial aggregation before they meet the session
list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folderflow.functions.globs import matches
from folderflow.operators.spread import SLICE, deal, join_spread, place, shuffled
from folderflow.session import broadcast_if_small

SESSION_KEYS = ["session_path", "profile"]
FILE_KEYS = ["session_path", "profile", "relative_path"]


def epoch() -> F.Column:
    """1970-01-01 00:00:00 UTC, the newest mtime of a folder without files."""
    return F.timestamp_micros(F.lit(0))


def with_session_rules(rows: DataFrame, sessions: DataFrame) -> DataFrame:
    """``rows`` below a session folder, once per profile judging it, with that profile's ignore rules.

    Only paths and profiles of the sessions are joined by folder; the rules, which
    are the same for all sessions of a profile, follow from there.
    """
    rules = (sessions.select("profile", "ignore_patterns", "ignore_regex", "ignore_regexes")
             .dropDuplicates(["profile"]))
    return (join_spread(rows, sessions.select(*SESSION_KEYS).distinct(), ["session_path"], ["relative_path"])
            .join(broadcast_if_small(rules), "profile")
            .select(*SESSION_KEYS, *[c for c in rows.columns if c not in ("session_path", SLICE)],
                    "ignore_patterns", "ignore_regex", "ignore_regexes"))


def readable_files(entries: DataFrame, sessions: DataFrame, newest_version: bool = False) -> DataFrame:
    """One row per readable file (not a directory, no error) of each session folder.

    Files are placed by folder and path, so a very large folder is spread over
    all tasks; repeated listings of a path then collapse into one row
    before they meet the sessions' rules. If listings
    disagree, the largest size and latest mtime are kept, or with
    ``newest_version`` size and mtime of the latest one (then the largest).
    """
    newest = F.max(F.struct("mtime", "size"))
    size, mtime = (newest["size"], newest["mtime"]) if newest_version else (F.max("size"), F.max("mtime"))
    listed = (entries.filter((F.col("relative_path") != "") & (F.col("is_dir") == F.lit(False))
                             & F.col("error").isNull())
              .select("session_path", "relative_path", "name", "size", "mtime"))
    files = (place(listed, "session_path", "relative_path")
             .groupBy("session_path", "relative_path")
             .agg(F.max("name").alias("name"), size.alias("size"), mtime.alias("mtime")))
    return with_session_rules(files, sessions)


def ignored_by_name(files: DataFrame) -> F.Column:
    return matches(F.col("name"), F.col("ignore_regex"))


def ignored_by_path(files: DataFrame) -> F.Column:
    return matches(F.col("relative_path"), F.col("ignore_regex"))


def in_sessions(df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Rows of ``df`` whose (session_path, profile) is a session; files are dealt by path."""
    keys = sessions.select(*SESSION_KEYS).distinct()
    if "relative_path" in df.columns:
        return join_spread(df, keys, SESSION_KEYS, ["relative_path"], "left_semi")
    return df.join(keys, SESSION_KEYS, "left_semi")


def filter_ignored_files(files: DataFrame, sessions: DataFrame, scope: str) -> DataFrame:
    """Files of each session that the profile's ignore globs keep.

    Scope ``snapshot`` tests the base name only; ``manifest`` tests the base
    name and the whole relative path. Directories are not pruned.
    """
    if scope not in ("snapshot", "manifest"):
        raise ValueError(f"unknown scope {scope!r}")
    dropped = ignored_by_name(files)
    if scope == "manifest":
        dropped = dropped | ignored_by_path(files)
    return (in_sessions(files.filter(~dropped), sessions)
            .select("session_path", "profile", "relative_path", "size", "mtime"))


def fingerprints(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """(file_count, total_size, max_mtime) of each session's non-ignored files.

    Empty sessions give (0, 0, 1970-01-01). A rename keeps the fingerprint.
    """
    per_session = (files.filter(~ignored_by_name(files))
                   .groupBy(*SESSION_KEYS)
                   .agg(F.count("*").alias("file_count"),
                        F.sum("size").alias("total_size"),
                        F.max("mtime").alias("max_mtime")))
    return (sessions.select(*SESSION_KEYS).distinct()
            .join(per_session, SESSION_KEYS, "left")
            .select(*SESSION_KEYS,
                    F.coalesce("file_count", F.lit(0)).cast("long").alias("file_count"),
                    F.coalesce("total_size", F.lit(0)).cast("long").alias("total_size"),
                    F.coalesce("max_mtime", epoch()).alias("max_mtime")))


def snapshot_sessions(files: DataFrame, sessions: DataFrame, now) -> DataFrame:
    """Fingerprint of every session taken at ``now``."""
    return fingerprints(files, sessions).withColumn(
        "snapshot_at", F.lit(now).cast("timestamp"))


def check_markers(entries: DataFrame, sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Required markers each session lacks, sorted, and whether none is missing.

    A marker is a literal relative path, file or directory, of any size, whose
    listing row has no error; ignore globs do not apply. Listing rows are first
    semi-joined to the small set of marker names.
    """
    names = rules.select(F.explode("required_markers").alias("relative_path")).distinct()
    present = (entries.filter(F.col("error").isNull())
               .join(broadcast_if_small(names), "relative_path", "left_semi")
               .select("session_path", "relative_path").distinct())
    wanted = (sessions.select(*SESSION_KEYS, F.explode("required_markers").alias("relative_path"))
              .distinct())
    missing = (wanted.join(present, ["session_path", "relative_path"], "left_anti")
               .groupBy(*SESSION_KEYS)
               .agg(F.array_sort(F.collect_set("relative_path")).alias("missing")))
    empty = F.array().cast("array<string>")
    every = sessions.select(*SESSION_KEYS).distinct()
    # Null-safe: a session without a path lacks all of its markers.
    same = every["session_path"].eqNullSafe(missing["session_path"]) & every["profile"].eqNullSafe(missing["profile"])
    return (every.join(shuffled(missing), same, "left")
            .select(*[every[c] for c in SESSION_KEYS], F.coalesce("missing", empty).alias("missing"))
            .withColumn("markers_ok", F.size("missing") == 0))


def session_inventory_summary(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per session: readable files, directories, ignored files, unreadable rows, bytes."""
    entries = entries.filter(F.col("relative_path") != "")
    listed = entries.select(
        "session_path", "relative_path", "name", "size", (F.col("is_dir") == F.lit(True)).alias("is_directory"),
        ((F.col("is_dir") == F.lit(False)) & F.col("error").isNull()).alias("is_file"))
    paths = (deal(listed, ["session_path"], ["relative_path"])
             .groupBy("session_path", SLICE, "relative_path")
             .agg(F.max("is_file").alias("is_file"), F.max("is_directory").alias("is_directory"),
                  F.max(F.when(F.col("is_file"), F.col("size"))).alias("size"),
                  F.collect_set(F.when(F.col("is_file"), F.col("name"))).alias("names")))
    per_path = with_session_rules(paths, sessions)
    ignored = F.col("is_file") & (ignored_by_path(per_path) | F.exists(
        "names", lambda name: matches(name, F.col("ignore_regex"))))
    errors = (entries.filter(F.col("error").isNotNull())
              .select("session_path", "relative_path", "name", "is_dir", "size", "mtime", "error").distinct()
              .groupBy("session_path").agg(F.count("*").alias("n_errors")))
    per_session = per_path.groupBy(*SESSION_KEYS).agg(
        F.count_if("is_file").alias("n_files"),
        F.count_if("is_directory").alias("n_dirs"),
        F.count_if(ignored).alias("n_ignored"),
        F.sum("size").alias("total_bytes")).join(errors, "session_path", "left")
    zero = F.lit(0).cast("long")
    return (sessions.select(*SESSION_KEYS).distinct()
            .join(per_session, SESSION_KEYS, "left")
            .select(*SESSION_KEYS,
                    *[F.coalesce(c, zero).cast("long").alias(c)
                      for c in ["n_files", "n_dirs", "n_ignored", "n_errors", "total_bytes"]]))


def empty_sessions(entries: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions without any non-directory entry (unreadable ones count as files)."""
    has_files = (entries.filter((F.col("is_dir") == F.lit(False)) & (F.col("relative_path") != ""))
                 .select("session_path").distinct())
    return (sessions.join(has_files, "session_path", "left_anti")
            .select(*SESSION_KEYS, (F.size("required_markers") > 0).alias("needs_markers")).distinct())


def file_extension(name: F.Column) -> F.Column:
    """Lower-cased text after the last '.', when that '.' is neither first nor last."""
    ext = F.substring_index(name, ".", -1)
    last_dot = F.length(name) - F.length(ext)
    return F.when(name.contains(".") & (last_dot > 1) & (F.length(ext) > 0),
                  F.lower(ext)).otherwise(F.lit(""))


def extension_mix(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Files and bytes per (profile, extension) over all session folders."""
    return (in_sessions(files, sessions)
            .groupBy("profile", file_extension(F.col("name")).alias("extension"))
            .agg(F.count("*").alias("n_files"),
                 F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("total_bytes")))


LIMIT_32_BIT = 2_147_483_648


def oversized_sessions(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Sessions whose total or largest file size is at least 2 GiB."""
    per_session = (files.groupBy(*SESSION_KEYS)
                   .agg(F.sum("size").alias("total_bytes"), F.max("size").alias("max_file")))
    return (in_sessions(per_session, sessions)
            .filter((F.col("total_bytes") >= LIMIT_32_BIT) | (F.col("max_file") >= LIMIT_32_BIT))
            .select(*SESSION_KEYS, "total_bytes", "max_file"))


UNKNOWN_SIZE_RANK = 2 ** 63 - 1


def file_size_quantiles(entries: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact file count and approximate p50/p90/p99 file size per root.

    Every distinct readable file row of a root counts, inside or outside
    sessions. The percentile sketch (rank error at most 1/``accuracy`` of
    the count) merges map-side, so a large root does not gather in one task.
    """
    files = (entries.filter((F.col("is_dir") == F.lit(False)) & (F.col("relative_path") != "")
                            & F.col("error").isNull())
             .distinct())
    # Files of unknown size rank after all others, as they do in the count.
    last = F.lit(UNKNOWN_SIZE_RANK).cast("long")
    q = F.percentile_approx(F.coalesce(F.col("size"), last), [0.5, 0.9, 0.99], accuracy)
    known = [F.when(F.col("q")[i] != last, F.col("q")[i]) for i in range(3)]
    return (files.groupBy("root")
            .agg(F.count("*").alias("n_files"), q.alias("q"))
            .select("root", "n_files", known[0].alias("p50"), known[1].alias("p90"),
                    known[2].alias("p99")))


def scan_error_report(entries: DataFrame) -> DataFrame:
    """Listing failures per (root, error): distinct entries and sessions hit."""
    errors = entries.filter(F.col("error").isNotNull()).distinct()
    return (errors.groupBy("root", "error")
            .agg(F.count_distinct(F.struct("session_path", "relative_path")).alias("n_entries"),
                 F.count_distinct("session_path").alias("n_sessions")))


def entry_problem() -> F.Column:
    """Why a listing row cannot be used, or null when it can."""
    incomplete = F.lit(False)
    for c in ["folder", "session_path", "relative_path", "name", "is_dir", "size", "mtime"]:
        incomplete = incomplete | F.col(c).isNull()
    bad_path = (F.col("relative_path").startswith("/")
                | F.regexp_like(F.col("relative_path"), F.lit(r"(\A|/)\.\.(/|\z)")))
    return (F.when(F.col("error").isNotNull(), "unreadable")
            .when(incomplete, "incomplete")
            .when(F.col("size") < 0, "bad_size")
            .when(bad_path, "bad_path"))


def validate_entries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason``) of the distinct listing rows."""
    checked = entries.distinct().withColumn("reason", entry_problem())
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    return valid, checked.filter(F.col("reason").isNotNull())


def ignored_but_counted(files: DataFrame, sessions: DataFrame) -> DataFrame:
    """Files whose base name passes the globs but whose relative path does not.

    Such files delay completion (snapshots test names) yet never reach the
    manifest (which also tests paths). ``pattern`` is the first matching glob
    in profile order.
    """
    hits = files.filter(~ignored_by_name(files) & ignored_by_path(files))
    first = F.get(F.filter(
        F.zip_with("ignore_patterns", "ignore_regexes",
                   lambda p, r: F.when(F.regexp_like(F.col("relative_path"), r), p)),
        lambda p: p.isNotNull()), 0)
    return (in_sessions(hits, sessions)
            .select(*SESSION_KEYS, "relative_path", first.alias("pattern")))


def blob_size_drift(blobs: DataFrame, entries: DataFrame) -> DataFrame:
    """Files whose stored bytes differ in length from their listed size."""
    sizes = blobs.select("session_path", "relative_path",
                         F.octet_length("content").cast("long").alias("blob_size")).distinct()
    listed = (entries.filter((F.col("is_dir") == F.lit(False)) & F.col("error").isNull())
              .select("session_path", "relative_path", F.col("size").alias("listed_size"))
              .distinct())
    return (sizes.join(listed, ["session_path", "relative_path"])
            .filter(~F.col("blob_size").eqNullSafe(F.col("listed_size")))
            .select("session_path", "relative_path", "listed_size", "blob_size").distinct())
