"""Helpers for building test feeds. All devices, users and orders are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

from tests.support import ARRIVAL_TIME, delivered
from weirhouse.sources.feeds import APP_LOG, BASE_DIC, DB_CHANGES, InputTable
from weirhouse.streaming.runner import Pace

ONE_FILE_PER_TRIGGER = Pace(max_files=1)
DAY_MS = 86_400_000


def view(
    mid: str, ts: int, last_page_id: str | None = None, page_id: str = "home", **common
) -> dict:
    page = {"page_id": page_id, "last_page_id": last_page_id}
    return {"common": {"mid": mid, **common}, "page": page, "ts": ts}


def make_change_event(
    table: str, kind: str = "insert", ts: int = 0, old: dict | None = None, **data
) -> dict:
    return {
        "database": "shop",
        "table": table,
        "type": kind,
        "ts": ts,
        "data": data,
        "old": old,
    }


def _serialize_body(body: dict | str | None) -> str | None:
    return json.dumps(body) if isinstance(body, dict) else body


def write_log_feed(data_dir: Path, bodies: Sequence, files: int = 1) -> str:
    rows = [
        (seq, ARRIVAL_TIME, 0, None, _serialize_body(body))
        for seq, body in enumerate(bodies)
    ]
    return delivered(APP_LOG, rows, data_dir, files)


def write_change_feed(data_dir: Path, bodies: Sequence, files: int = 1) -> str:
    rows = [
        (seq, ARRIVAL_TIME, 0, _serialize_body(body)) for seq, body in enumerate(bodies)
    ]
    return delivered(DB_CHANGES, rows, data_dir, files)


def write_image_feed(
    kind: InputTable, data_dir: Path, row_images: Sequence[tuple], files: int = 1
) -> str:
    bodies = [
        {"op": op, "before": before, "after": after} for op, before, after in row_images
    ]
    rows = [
        (seq, ARRIVAL_TIME, _serialize_body(body)) for seq, body in enumerate(bodies)
    ]
    return delivered(kind, rows, data_dir, files)


def dictionary(data_dir: Path, *codes: str) -> str:
    return delivered(BASE_DIC, [(code, f"name of {code}") for code in codes], data_dir)
