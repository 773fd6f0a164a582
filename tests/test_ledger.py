"""Ledger updates: truth tables, and replay equal to applying the changes one by one."""

from __future__ import annotations

import datetime as dt
import random

from folderflow.operators import ledger as L
from folderflow.schemas import LEDGER_CHANGES, SESSION_LEDGER

T0 = dt.datetime(2024, 3, 1)
NOW = dt.datetime(2024, 5, 1)


def ledger_row(sid, status="waiting_for_stable", h="", retry=0, error=None, uploaded=None):
    return (sid, f"/s/{sid}", "p", h, status, 1, 10, retry, error, T0, T0, uploaded)


def by_id(df):
    return {r.session_id: r for r in df.collect()}


def test_upsert_inserts_and_keeps_history_fields(spark):
    ledger = spark.createDataFrame([ledger_row("a", "failed", retry=3, error="boom")], SESSION_LEDGER)
    batch = spark.createDataFrame(
        [("a", "/new/a", "q", "h1", "ready_to_upload", 5, 50), ("b", "/s/b", "p", "", "waiting", 0, 0)],
        "session_id string, session_path string, profile string, manifest_hash string, "
        "status string, file_count long, total_bytes long")
    out = by_id(L.upsert_sessions(ledger, batch, NOW))
    a, b = out["a"], out["b"]
    assert (a.session_path, a.status, a.retry_count, a.last_error, a.created_at, a.updated_at) == (
        "/new/a", "ready_to_upload", 3, "boom", T0, NOW)
    assert (b.retry_count, b.last_error, b.created_at, b.updated_at, b.uploaded_at) == (
        0, None, NOW, NOW, None)


def test_status_update_always_replaces_error(spark):
    ledger = spark.createDataFrame([ledger_row("a", "failed", error="old"), ledger_row("b")],
                                   SESSION_LEDGER)
    batch = spark.createDataFrame([("a", "uploaded", None), ("zz", "failed", "x")],
                                  "session_id string, status string, error string")
    out = by_id(L.update_statuses(ledger, batch, NOW))
    assert set(out) == {"a", "b"}
    assert (out["a"].status, out["a"].last_error, out["a"].uploaded_at) == ("uploaded", None, NOW)
    assert out["b"].updated_at == T0


def test_increment_twice(spark):
    ledger = spark.createDataFrame([ledger_row("a")], SESSION_LEDGER)
    ids = spark.createDataFrame([("a",), ("a",), ("ghost",)], "session_id string")
    once = L.increment_retries(ledger, ids, NOW)
    twice = L.increment_retries(once, ids, NOW)
    assert [r.retry_count for r in twice.collect()] == [2]


def test_duplicate_truth_table(spark):
    ledger = spark.createDataFrame(
        [ledger_row("up", "uploaded", "h", uploaded=T0), ledger_row("other", "uploaded", "h2"),
         ledger_row("fail", "failed", "h"), ledger_row("busy", "uploading", "h")], SESSION_LEDGER)
    versions = spark.createDataFrame([(s, "h") for s in ["none", "up", "other", "fail", "busy"]],
                                     "session_id string, manifest_hash string")
    out = {r.session_id: (r.is_duplicate, r.existing_status, r.existing_uploaded_at)
           for r in L.classify_duplicates(versions, ledger).collect()}
    assert out == {"none": (False, None, None), "up": (True, "uploaded", T0),
                   "other": (False, "uploaded", None), "fail": (False, "failed", None),
                   "busy": (False, "uploading", None)}


def sequential(changes):
    """Apply changes one at a time, in seq order, as a row-by-row ledger store would."""
    ledger = {}
    for c in sorted(set(changes), key=lambda c: c[1]):
        sid, _, at, op = c[0], c[1], c[2], c[3]
        row = ledger.get(sid)
        if op == "upsert":
            fields = dict(session_path=c[4], profile=c[5], manifest_hash=c[6], status=c[7],
                          file_count=c[8], total_bytes=c[9], updated_at=at)
            if row is None:
                ledger[sid] = dict(fields, retry_count=0, last_error=None, created_at=at,
                                   uploaded_at=None)
            else:
                row.update(fields)
        elif row is None:
            continue
        elif op == "status":
            row.update(status=c[7], last_error=c[10], updated_at=at)
            if c[7] == "uploaded":
                row["uploaded_at"] = at
        elif op == "retry":
            row.update(retry_count=row["retry_count"] + 1, updated_at=at)
    return ledger


def random_changes(seed, n):
    rng = random.Random(seed)
    out = []
    for seq in rng.sample(range(10 * n), n):
        sid = f"s{rng.randint(0, 9)}"
        at = T0 + dt.timedelta(seconds=seq)
        op = rng.choice(["upsert", "status", "status", "retry"])
        status = rng.choice(["waiting_for_stable", "uploading", "uploaded", "failed", None])
        error = rng.choice([None, "timeout", "disk full"])
        if op == "upsert":
            out.append((sid, seq, at, op, f"/s/{sid}", "p", f"h{seq}", status or "x", seq, seq * 2, None))
        elif op == "status":
            out.append((sid, seq, at, op, None, None, None, status, None, None, error))
        else:
            out.append((sid, seq, at, op, None, None, None, None, None, None, None))
    return out + out[:15]


def test_replay_equals_sequential_updates(spark):
    changes = random_changes(1, 400)
    rng = random.Random(2)
    shuffled = changes[:]
    rng.shuffle(shuffled)
    got = by_id(L.replay_ledger(spark.createDataFrame(shuffled, LEDGER_CHANGES)))
    expected = sequential(changes)
    assert set(got) == set(expected)
    for sid, row in expected.items():
        assert {k: getattr(got[sid], k) for k in row} == row, sid


def test_status_history_is_the_same_for_any_range_count(spark):
    changes = spark.createDataFrame(random_changes(4, 600), LEDGER_CHANGES)
    one = sorted(map(tuple, L.ledger_status_history(changes, n_ranges=1).collect()), key=repr)
    many = sorted(map(tuple, L.ledger_status_history(changes, n_ranges=64).collect()), key=repr)
    assert one == many and len(one) > 50


def test_continue_equals_replay_for_any_cut(spark):
    changes = random_changes(8, 500)
    ordered = sorted(set(changes), key=lambda c: c[1])
    cut = ordered[len(ordered) // 2][1]
    before = spark.createDataFrame([c for c in changes if c[1] < cut], LEDGER_CHANGES)
    after = spark.createDataFrame([c for c in changes if c[1] >= cut], LEDGER_CHANGES)
    got = by_id(L.continue_ledger(L.replay_ledger(before), after))
    expected = sequential(changes)
    assert set(got) == set(expected)
    for sid, row in expected.items():
        assert {k: getattr(got[sid], k) for k in row} == row, sid
