"""A plain-Python model of the history rules, used to check the Spark jobs.

It replays runs one row at a time, which is only feasible for test-sized tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

import pyarrow.parquet as pq

ZONE = re.compile(r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def parse_utc(text):
    if text is None:
        return None
    try:
        value = dt.datetime.fromisoformat(text if ZONE.search(text) else text + "+00:00")
    except ValueError:
        return None
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def micros(value: dt.datetime) -> int:
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def version_id(key: str, updated: dt.datetime) -> str:
    return hashlib.md5(f"{key}|{micros(updated)}".encode()).hexdigest()


def _freeze(value):
    return tuple(value) if isinstance(value, list) else value


def load_runs(path: str, key: str = "id", run_col: str = "extracted_at"):
    table = pq.read_table(path).to_pylist()
    runs: dict = {}
    for row in table:
        frozen = tuple(sorted((k, _freeze(v)) for k, v in row.items()))
        runs.setdefault(row[run_col], set()).add(frozen)
    return {run: [dict(r) for r in rows] for run, rows in sorted(runs.items())}


def replay(runs, key: str = "id", until=None):
    """Versions as dicts with id, version_id, valid_from, valid_to; plus the last run's changes."""
    versions: dict[str, dict] = {}
    open_by_key: dict[str, str] = {}
    changes = []
    for run_time, rows in runs.items():
        if until is not None and run_time > until:
            break
        changes = []
        by_key: dict = {}
        for row in rows:
            if row[key] is not None:
                by_key.setdefault(row[key], []).append(row)
        updates = {
            k: (parse_utc(rs[0]["modified"]) if len(rs) == 1 else None) for k, rs in by_key.items()
        }
        for k, vid in list(open_by_key.items()):
            current = versions[vid]
            if k not in by_key:
                current["valid_to"] = run_time
                changes.append((k, vid, "delete", current["valid_from"], run_time))
                del open_by_key[k]
            elif updates[k] is not None and updates[k] > current["valid_from"]:
                current["valid_to"] = updates[k]
                changes.append((k, vid, "close", current["valid_from"], updates[k]))
                del open_by_key[k]
                new = version_id(k, updates[k])
                if new not in versions:
                    versions[new] = {"id": k, "version_id": new, "valid_from": updates[k], "valid_to": None}
                    open_by_key[k] = new
                    changes.append((k, new, "insert", updates[k], None))
        for k, updated in updates.items():
            if updated is None or k in open_by_key or any(c[0] == k and c[2] == "close" for c in changes):
                continue
            new = version_id(k, updated)
            if new not in versions:
                versions[new] = {"id": k, "version_id": new, "valid_from": updated, "valid_to": None}
                open_by_key[k] = new
                changes.append((k, new, "insert", updated, None))
    return list(versions.values()), changes
