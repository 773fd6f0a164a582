"""What the object store proves: published files, lost ledger rows, archives that can go.

A session counts as published once its top-level ``_COMPLETE`` object exists.
Ids of such sessions hold no '/', so the id of an object is the first segment
after the prefix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folderflow.functions.globs import glob_regexes_udf, globs_regex_udf, matches
from folderflow.operators.discovery import unsafe_session_ids
from folderflow.operators.inventory import readable_files
from folderflow.operators.publish import clean_prefix, committed_sessions, object_key
from folderflow.operators.spread import join_spread
from folderflow.schemas import ARCHIVE_FOLDER, COMPLETE_MARKER, MANIFEST_OBJECT, STATUS_UPLOADED
from folderflow.session import broadcast_if_small, materialize


def data_objects(objects: DataFrame, prefix: str | None) -> DataFrame:
    """``key, session_id, relative_path, size`` of every object that is neither manifest nor marker."""
    head = clean_prefix(prefix)
    head = head + "/" if head else ""
    rest = F.substring(F.col("key"), len(head) + 1, 1 << 30)
    named = (objects.filter(F.col("key").startswith(head)).withColumn("rest", rest)
             .filter(F.col("rest").contains("/"))
             .withColumn("session_id", F.substring_index("rest", "/", 1)))
    path = F.expr("substring(rest, length(session_id) + 2)")
    return (named.select("key", "session_id", path.alias("relative_path"), "size")
            .filter(~F.col("relative_path").isin(MANIFEST_OBJECT, COMPLETE_MARKER)))


def published_file_catalog(objects: DataFrame, file_log: DataFrame, prefix: str | None) -> DataFrame:
    """Every data file of the committed sessions, with the checksum logged for it.

    The checksum is null when the log has none for that path and size, or several.
    """
    file = ["session_id", "relative_path", "size"]
    logged = (file_log.groupBy(*file).agg(F.min("sha256").alias("least"), F.max("sha256").alias("most"))
              .select(*file, F.when(F.col("least") == F.col("most"), F.col("least")).alias("sha256")))
    files = join_spread(data_objects(objects, prefix), committed_sessions(objects, prefix),
                        ["session_id"], ["relative_path"])
    return files.join(logged, file, "left").select(
        "key", "session_id", "relative_path", "size", "sha256", "committed_at")


def rebuild_ledger(objects: DataFrame, hashed: DataFrame, prefix: str | None) -> DataFrame:
    """Ledger rows of all committed sessions, recovered from objects and saved manifests.

    A session's version is the saved manifest of its id whose entries are exactly
    its data objects, by path and size; the one with the smallest hash if several
    are. Manifests and objects are first matched by the number of their entries and
    by a checksum that does not depend on order, then entry by entry.
    """
    committed = committed_sessions(objects, prefix)
    files = join_spread(data_objects(objects, prefix), committed.select("session_id"),
                        ["session_id"], ["relative_path"])
    stored = committed.join(
        files.groupBy("session_id").agg(
            F.count("*").alias("n"), F.sum("size").alias("bytes"),
            F.bit_xor(F.xxhash64("relative_path", "size")).alias("checksum")), "session_id", "left").select(
        "session_id", F.col("committed_at").alias("uploaded_at"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "bytes", "checksum")])

    entries = F.array_distinct(F.transform("files", lambda f: F.struct(f["relative_path"], f["size"])))
    versions = hashed.select("session_id", "session_path", "manifest_hash", entries.alias("entries")).select(
        "*", F.size("entries").cast("long").alias("n"), F.aggregate(
            "entries", F.lit(0).cast("long"),
            lambda total, e: total.bitwiseXOR(F.xxhash64(e["relative_path"], e["size"]))).alias("checksum"))
    alike = versions.join(stored.select("session_id", "n", "checksum"), ["session_id", "n", "checksum"])
    version = ["session_id", "manifest_hash", "session_path", "n"]
    found = files.select("session_id", "relative_path", "size", F.lit(True).alias("found"))
    exact = (alike.select(*version, F.explode_outer("entries").alias("e")).select(*version, "e.*")
             .join(found, ["session_id", "relative_path", "size"], "left")
             .groupBy(*version).agg(F.count("found").alias("n_found")).filter("n_found = n")
             .groupBy("session_id").agg(F.min(F.struct("manifest_hash", "session_path")).alias("v")))
    return stored.join(exact, "session_id", "left").select(
        "session_id", "v.session_path", "v.manifest_hash", F.col("n").alias("file_count"),
        F.col("bytes").alias("total_bytes"), "uploaded_at")


def reclaim_archive_space(entries: DataFrame, ledger: DataFrame, profiles: DataFrame, objects: DataFrame,
                          prefix: str | None) -> DataFrame:
    """Which archived folders can be deleted, because the store holds all their files.

    One row per archived folder and ledger row that names it, before or after its
    move. A file is missing from the store if it could not be read, or if no object
    has its key and every size listed for it.
    """
    archived = (entries.filter((F.col("folder") == ARCHIVE_FOLDER) & (F.col("relative_path") != ""))
                .withColumn("name", F.substring_index("relative_path", "/", 1))
                .withColumn("archived_path", F.concat_ws("/", "session_path", "name")))
    folders = archived.filter(F.col("is_dir") & (F.col("relative_path") == F.col("name"))).select(
        "archived_path", F.expr(f"regexp_replace(session_path, '/{ARCHIVE_FOLDER}$', '')").alias("parent"), "name").distinct()
    rules = profiles.select("profile", globs_regex_udf("ignore_patterns").alias("ignored"))
    owners = folders.select("archived_path", F.explode(F.array_distinct(F.array(
        "archived_path", F.concat_ws("/", "parent", "name")))).alias("session_path")).join(
        ledger.select("session_path", "session_id", "profile", "status"), "session_path").join(
        broadcast_if_small(rules), "profile", "left")
    owned = folders.select("archived_path").join(
        owners.select("archived_path", "session_id", "status", "ignored"), "archived_path", "left")

    inside = F.expr("substring(relative_path, length(name) + 2)")
    files = (archived.filter((F.col("is_dir") == F.lit(False)) & (F.col("relative_path") != F.col("name")))
             .groupBy("archived_path", inside.alias("path"))
             .agg(F.max(F.col("error").isNotNull() | F.col("size").isNull()).alias("unread"),
                  F.min("size").alias("least"), F.max("size").alias("most")))
    dropped = F.coalesce(matches(F.substring_index("path", "/", -1), F.col("ignored"))
                         | matches(F.col("path"), F.col("ignored")), F.lit(False))
    key = F.when(F.col("session_id").isNotNull(), object_key(prefix, F.col("session_id"), F.col("path")))
    kept = join_spread(files, owned, ["archived_path"], ["path"]).filter(~dropped).withColumn("key", key)
    stored = objects.select("key", F.col("size").alias("stored"))
    missing = F.col("unread") | F.col("stored").isNull() | (F.col("least") != F.col("stored")) | (
        F.col("most") != F.col("stored"))
    counts = kept.join(stored, "key", "left").groupBy("archived_path", "session_id").agg(
        F.count("*").alias("n_files"), F.count_if(missing).alias("n_missing"))
    published = committed_sessions(objects, prefix).select("session_id", F.lit(True).alias("committed"))
    counts = counts.toDF("path", "id", "n_files", "n_missing")
    zero = F.lit(0).cast("long")
    return (owned.join(counts, (F.col("archived_path") == F.col("path")) & F.col("session_id").eqNullSafe(F.col("id")), "left")
            .select("archived_path", "session_id", "status",
                    F.coalesce("n_files", zero).alias("n_files"), F.coalesce("n_missing", zero).alias("n_missing"))
            .join(published, "session_id", "left")
            .select("archived_path", "session_id", "n_files", "n_missing", F.coalesce(
                (F.col("status") == STATUS_UPLOADED) & F.col("committed") & (F.col("n_missing") == 0),
                F.lit(False)).alias("deletable")))


def resume_uploads(ledger: DataFrame, profiles: DataFrame, entries: DataFrame, objects: DataFrame,
                   prefix: str | None, max_retries: int) -> DataFrame:
    """Every file of interrupted and failed sessions, with ``copy`` false where the store already holds it.

    An object counts as the file if it has the same size and is not older than
    the file. Sessions that could not be published safely are left out.
    """
    patterns = F.coalesce(F.col("ignore_patterns"), F.array().cast("array<string>"))
    rules = materialize(profiles.select("profile", patterns.alias("ignore_patterns")).select(
        "*", globs_regex_udf("ignore_patterns").alias("ignore_regex"),
        glob_regexes_udf("ignore_patterns").alias("ignore_regexes")))
    due = (F.col("status") == "uploading") | ((F.col("status") == "failed") & (F.col("retry_count") < max_retries))
    sessions = ledger.filter(due).select("session_id", "session_path", "profile").join(
        broadcast_if_small(rules), "profile")
    sessions = materialize(sessions.join(
        unsafe_session_ids(sessions, entries).select("session_id"), "session_id", "left_anti"))
    files = readable_files(entries, sessions, newest_version=True)
    ignored = matches(F.substring_index("relative_path", "/", -1), F.col("ignore_regex")) | matches(
        F.col("relative_path"), F.col("ignore_regex"))
    planned = join_spread(files.filter(~ignored).select("session_path", "profile", "relative_path", "size", "mtime"),
                          sessions.select("session_path", "profile", "session_id"), ["session_path", "profile"],
                          ["relative_path"]).withColumn(
        "key", object_key(prefix, F.col("session_id"), F.col("relative_path")))
    stored = objects.select("key", F.col("size").alias("stored_size"), "last_modified")
    held = (F.col("stored_size") == F.col("size")) & (F.col("last_modified") >= F.col("mtime"))
    return planned.join(stored, "key", "left").select(
        "session_id", "relative_path", F.concat_ws("/", "session_path", "relative_path").alias("source"), "key",
        "size", (~F.coalesce(held, F.lit(False))).alias("copy"))


# Checksums held by more sessions than this are joined by broadcast.
MANY_HOLDERS = 10_000


def join_holders(content: DataFrame, digests: DataFrame) -> DataFrame:
    """``content`` with the row of ``digests`` for its checksum; ``holders`` counts the checksum's rows.

    Most checksums have one holder, so the digests are about as many as the rows
    and are shuffled once, not repeated. The few that very many sessions hold are
    broadcast, so their rows never meet in one task.
    """
    digests = materialize(digests)
    common = broadcast_if_small(digests.filter(F.col("holders") > MANY_HOLDERS))
    rare = digests.filter(F.col("holders") <= MANY_HOLDERS)
    return content.join(common, "sha256").unionByName(
        content.join(common.select("sha256"), "sha256", "left_anti").join(rare, "sha256"))


def session_content_overlap(uploaded: DataFrame) -> DataFrame:
    """Per session: bytes of its content, bytes no other session holds, and a session that covers it.

    Content is the set of checksums of non-empty files. Most checksums have one
    holder. They count as exclusive bytes and rule out that their session is
    covered, so only checksums with several holders are looked at any further.
    Sessions with equal sets are first reduced to the one with the smallest id, so
    a folder copied many times is compared once. A set can only be covered by
    sessions that hold its rarest checksum; these are then compared checksum by checksum.
    """
    # Empty files have no size here: they are no content, but their sessions are reported too.
    logged = materialize(uploaded.filter(F.col("upload_status") == STATUS_UPLOADED).groupBy("session_id", "sha256").agg(
        F.max(F.when((F.col("size") > 0) & F.col("sha256").isNotNull(), F.col("size"))).alias("size")))
    content = logged.filter("size is not null")
    digests = content.groupBy("sha256").agg(F.max("size").alias("largest"), F.count("*").alias("holders"))
    shared = materialize(join_holders(content, digests.filter("holders > 1")))
    filled = F.col("size").isNotNull()
    own = materialize(logged.groupBy("session_id").agg(
        F.count("size").alias("n"), F.sum("size").alias("bytes"),
        # Two independent hashes of the set name it, whatever the order of its checksums.
        F.bit_xor(F.when(filled, F.xxhash64("sha256"))).alias("h1"),
        F.bit_xor(F.when(filled, F.xxhash64(F.lit(1), "sha256"))).alias("h2")))
    others = shared.groupBy("session_id").agg(
        F.count("*").alias("n_shared"), F.sum("size").alias("shared_bytes"), F.sum("largest").alias("shared_largest"))
    exclusive = F.col("bytes") - F.coalesce("shared_bytes", F.lit(0))
    same = ["n", "h1", "h2"]
    sets = materialize(own.join(others, "session_id", "left").select(
        "session_id", *same, exclusive.alias("exclusive"),
        (exclusive + F.coalesce("shared_largest", F.lit(0))).alias("total"),
        F.col("n").eqNullSafe(F.col("n_shared")).alias("all_shared")))
    first = materialize(sets.groupBy(*same).agg(F.min("session_id").alias("first"), F.max("all_shared").alias("all_shared")))

    held = materialize(shared.join(first.select(F.col("first").alias("session_id"), "n", "all_shared"), "session_id").select(
        "session_id", "n", "all_shared", "sha256"))
    counted = join_holders(held.filter("all_shared"), held.groupBy("sha256").agg(F.count("*").alias("holders")))
    rarest = counted.groupBy("session_id", "n").agg(F.min(F.struct("holders", "sha256")).alias("rarest")).filter(
        "rarest.holders > 1").select("session_id", "n", "rarest.sha256")
    larger = held.select(F.col("session_id").alias("other"), F.col("n").alias("other_n"), "sha256")
    pairs = rarest.join(larger, "sha256").filter("other_n > n").select("session_id", "n", "other", "other_n")
    covering = (pairs.join(held.select("session_id", "sha256"), "session_id")
                .join(larger.select("other", "sha256"), ["other", "sha256"])
                .groupBy("session_id", "n", "other", "other_n").agg(F.count("*").alias("common"))
                .filter("common = n").groupBy(F.col("session_id").alias("first"))
                .agg(F.min(F.struct(-F.col("other_n"), "other"))["other"].alias("larger")))
    judged = join_spread(sets, first.drop("all_shared").join(covering, "first", "left"), same, ["session_id"], "left")
    # Rows without a session id hold content that others can share, but have no figures of their own.
    named = F.col("session_id").isNotNull()
    return judged.select(
        "session_id", F.coalesce(F.when(named, F.col("total")), F.lit(0)).cast("long").alias("total_bytes"),
        F.coalesce(F.when(named, F.col("exclusive")), F.lit(0)).cast("long").alias("exclusive_bytes"),
        F.when(named, F.coalesce("larger", F.when(F.col("first") != F.col("session_id"), F.col("first")))).alias("covered_by"))
