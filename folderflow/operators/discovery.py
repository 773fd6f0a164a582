"""Discovery: which folders of which roots are sessions, and what their ids are.

Roots and profiles are configuration tables: small, so they are broadcast
after a size check. Listings, blobs and sessions grow with the share and are
joined with shuffles on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folderflow.functions.globs import glob_regexes_udf, globs_regex_udf, matches
from folderflow.functions.metadata import session_id_from_metadata
from folderflow.operators.spread import shuffled
from folderflow.schemas import ARCHIVE_FOLDER
from folderflow.session import broadcast_if_small, materialize

RULE_LISTS = ["required_markers", "ignore_patterns", "metadata_files"]


def attach_profiles(roots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each distinct (root, profile) with the profile's rules; unknown profiles drop out.

    Names match exactly. A null rule list becomes an empty list; order and
    repeats inside lists are kept.
    """
    rules = profiles.select(
        "profile",
        *[F.coalesce(F.col(c), F.array().cast("array<string>")).alias(c) for c in RULE_LISTS],
    )
    return (roots.select("root", "profile").distinct()
            .join(broadcast_if_small(rules), "profile", "inner")
            .select("root", "profile", *RULE_LISTS))


def unknown_profile_roots(roots: DataFrame, profiles: DataFrame) -> DataFrame:
    """Distinct (root, profile) rows whose profile is not in the profile table."""
    return (roots.select("root", "profile").distinct()
            .join(broadcast_if_small(profiles.select("profile")), "profile", "left_anti")
            .select("root", "profile"))


def session_rules(roots: DataFrame, profiles: DataFrame) -> DataFrame:
    """attach_profiles plus the ignore globs compiled to regexes.

    ``ignore_regex`` matches when any pattern matches; ``ignore_regexes`` holds
    one regex per pattern, in profile order. The table is tiny: it is
    materialized once, so the glob translation runs once per job, and broadcast.
    """
    rules = attach_profiles(roots, profiles).select(
        "*",
        globs_regex_udf("ignore_patterns").alias("ignore_regex"),
        glob_regexes_udf("ignore_patterns").alias("ignore_regexes"),
    )
    return broadcast_if_small(materialize(rules))


def filter_session_dirs(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Child directories of each root that can be sessions, judged per profile.

    A candidate is a readable directory row with ``relative_path = ''``. The
    folder ``processed`` (the archive) and folders whose whole name matches an
    ignore glob are dropped. One row per (root, profile, folder).
    """
    dirs = (entries
            .filter((F.col("relative_path") == "") & F.col("is_dir") & F.col("error").isNull())
            .select("root", "folder", "session_path"))
    keep = (F.col("folder") != ARCHIVE_FOLDER) & ~matches(F.col("folder"), F.col("ignore_regex"))
    return (dirs.join(rules, "root").filter(keep)
            .select("root", "profile", "folder", "session_path").distinct())


def with_known_paths(entries: DataFrame) -> DataFrame:
    """Listing rows with a null ``session_path`` get the path of their folder below the root."""
    below_root = F.concat(F.regexp_replace("root", "/+$", ""), F.lit("/"), F.col("folder"))
    return entries.withColumn("session_path", F.coalesce("session_path", below_root))


def sessions_with_rules(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """filter_session_dirs with each session's rule columns attached."""
    return filter_session_dirs(entries, rules).join(rules, ["root", "profile"])


def first_metadata_ids(targets: DataFrame, blobs: DataFrame, rules: DataFrame,
                       keys: list[str]) -> DataFrame:
    """The first counting metadata file of each target, in ``pos`` order.

    ``targets`` holds ``keys``, ``pos`` and the blob location to try
    (``blob_session_path``, ``blob_relative_path``). Blobs are first
    semi-joined on their base name to the small set of metadata names, so only
    candidate bytes are shuffled; they are parsed after the join, so only
    matched bytes reach Python. Repeated blobs count once; of differing blobs of
    one location, the one with the smallest digest counts.
    """
    names = (rules.select(F.explode("metadata_files").alias("m"))
             .select(F.substring_index("m", "/", -1).alias("base")).distinct())
    candidates = (blobs
                  .withColumn("base", F.substring_index("relative_path", "/", -1))
                  .join(broadcast_if_small(names), "base", "left_semi")
                  .groupBy(F.col("session_path").alias("blob_session_path"),
                           F.col("relative_path").alias("blob_relative_path"))
                  .agg(F.min_by("content", F.sha2("content", 256)).alias("content")))
    hits = targets.join(shuffled(candidates), ["blob_session_path", "blob_relative_path"])
    parsed = (hits.select(*keys, "pos", "blob_relative_path",
                          session_id_from_metadata("content").alias("meta_id"))
              .filter(F.col("meta_id").isNotNull()))
    return (parsed.groupBy(*keys)
            .agg(F.min_by(F.struct("meta_id", "blob_relative_path"),
                          F.struct("pos", "meta_id")).alias("hit")))


def resolve_session_ids(sessions: DataFrame, blobs: DataFrame, rules: DataFrame) -> DataFrame:
    """Id of each session from its first usable metadata file, else its folder name.

    ``sessions`` needs session_path, profile, folder and metadata_files.
    ``source`` names the metadata file used, null for the folder-name fallback.
    """
    keys = ["session_path", "profile"]
    targets = sessions.select(
        *keys, F.posexplode("metadata_files").alias("pos", "blob_relative_path")
    ).withColumn("blob_session_path", F.col("session_path"))
    found = first_metadata_ids(targets, blobs, rules, keys)
    folders = sessions.groupBy(*keys).agg(F.min("folder").alias("folder"))
    return (folders.join(shuffled(found), keys, "left")
            .select(*keys,
                    F.coalesce(F.col("hit.meta_id"), F.col("folder")).alias("session_id"),
                    F.col("hit.blob_relative_path").alias("source")))


def discover_sessions(entries: DataFrame, blobs: DataFrame, rules: DataFrame, now) -> DataFrame:
    """Candidate sessions with resolved id, path, profile and one shared discovery time."""
    sessions = sessions_with_rules(entries, rules)
    ids = resolve_session_ids(sessions, blobs, rules)
    return ids.select("session_id", "session_path", "profile",
                      F.lit(now).cast("timestamp").alias("discovered_at"))


def session_id_conflicts(candidates: DataFrame) -> DataFrame:
    """Ids held by two or more session folders; the lowest path owns the id.

    Aggregates per id first (partial aggregation absorbs a hot id), then joins
    the per-id summary back to the folders.
    """
    pairs = candidates.select("session_id", "session_path").distinct()
    per_id = (pairs.groupBy("session_id")
              .agg(F.count("*").alias("n_folders"), F.min("session_path").alias("owner_path"))
              .filter(F.col("n_folders") >= 2))
    return (pairs.join(per_id, "session_id")
            .select("session_id", "session_path", "n_folders",
                    (F.col("session_path") == F.col("owner_path")).alias("owner")))


# Whitespace at either end, or any control character, makes an id unsafe.
_EDGE_SPACE = r"(?U)\A\s|\s\z"
_CONTROL = r"\p{Cc}"


def unsafe_session_ids(candidates: DataFrame, entries: DataFrame) -> DataFrame:
    """Sessions whose id is not one safe path segment or that hold reserved top-level names.

    Reasons, first that applies: ``empty_id``; ``bad_id`` ('.', '..', a slash or
    backslash, edge white space, a control character); ``reserved_name`` (a
    non-directory ``manifest.json`` or ``_COMPLETE`` at the top of the folder).
    """
    reserved = (entries
                .filter((F.col("is_dir") == F.lit(False))
                        & F.col("relative_path").isin("manifest.json", "_COMPLETE"))
                .select("session_path").distinct()
                .withColumn("has_reserved", F.lit(True)))
    sid = F.col("session_id")
    bad = (sid.isin(".", "..") | sid.contains("/") | sid.contains("\\")
           | F.regexp_like(sid, F.lit(_EDGE_SPACE)) | F.regexp_like(sid, F.lit(_CONTROL)))
    reason = (F.when(sid == "", "empty_id")
              .when(bad, "bad_id")
              .when(F.col("has_reserved"), "reserved_name"))
    return (candidates.join(reserved, "session_path", "left")
            .select("session_path", "profile", "session_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def validate_profiles(profiles: DataFrame, roots: DataFrame) -> DataFrame:
    """Rule problems per profile: null lists, repeated or absolute markers,
    ignore patterns differing only in case, and profiles no root uses."""
    markers = F.coalesce(F.col("required_markers"), F.array().cast("array<string>"))
    patterns = F.coalesce(F.col("ignore_patterns"), F.array().cast("array<string>"))
    used = roots.select("profile").distinct().withColumn("used", F.lit(True))
    checks = {
        "null_list": F.col("required_markers").isNull() | F.col("ignore_patterns").isNull()
        | F.col("metadata_files").isNull(),
        "repeated_marker": F.size(F.array_distinct(markers)) < F.size(markers),
        "absolute_marker": F.exists(markers, lambda m: m.startswith("/")),
        "case_variant_pattern": F.size(F.array_distinct(F.transform(patterns, F.lower)))
        < F.size(F.array_distinct(patterns)),
        "unused": F.col("used").isNull(),
    }
    flagged = profiles.join(broadcast_if_small(used), "profile", "left").select(
        "profile",
        F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
        .alias("problem"))
    return flagged.filter(F.col("problem").isNotNull())


def processed_without_upload(entries: DataFrame, blobs: DataFrame, rules: DataFrame,
                             ledger: DataFrame) -> DataFrame:
    """Archived folders whose resolved id is not recorded as uploaded.

    Archived folders are the direct children of a root's ``processed``
    folder. Their id comes from the root's metadata files, read at
    ``{archived_path}/{metadata file}``, else the folder name.
    """
    archived = (entries
                .filter((F.col("folder") == ARCHIVE_FOLDER) & F.col("is_dir")
                        & (F.col("relative_path") != "") & ~F.col("relative_path").contains("/"))
                .select("root", F.concat_ws("/", "session_path", "relative_path")
                        .alias("archived_path"), F.col("relative_path").alias("name"))
                .distinct())
    with_rules = archived.join(rules.select("root", "profile", "metadata_files"), "root", "left")
    keys = ["archived_path", "profile"]
    targets = (with_rules.filter(F.col("profile").isNotNull())
               .select(*keys, F.posexplode("metadata_files").alias("pos", "blob_relative_path"))
               .withColumn("blob_session_path", F.col("archived_path")))
    found = first_metadata_ids(targets, blobs, rules, keys)
    resolved = (with_rules.join(found, keys, "left")
                .groupBy("archived_path")
                .agg(F.min(F.coalesce(F.col("hit.meta_id"), F.col("name"))).alias("session_id")))
    uploaded = ledger.filter(F.col("status") == "uploaded").select("session_id")
    statuses = ledger.select("session_id", F.col("status").alias("ledger_status"))
    return (resolved.join(uploaded, "session_id", "left_anti")
            .join(statuses, "session_id", "left")
            .select("archived_path", "session_id", "ledger_status"))
