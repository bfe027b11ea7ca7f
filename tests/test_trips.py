"""Trip jobs against a plain-Python reading of the landed responses."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from civiclake.sinks import trips_table


def _flat(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return v.get("nome") or json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    return v


def _money(v):
    if v is None:
        return None
    text = str(v).replace(",", ".")
    return float(text) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", text) else None


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def python_occurrences(base: str):
    rows = pq.read_table(os.path.join(base, "trip_responses.parquet")).to_pylist()
    out = []
    for r in rows:
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, list):
            continue
        for pos, rec in enumerate(body):
            out.append((r, pos, rec))
    return out


def _day(text):
    if not isinstance(text, str) or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    except ValueError:
        return None


def _raw_text(v):
    if v is None:
        return None
    if isinstance(v, (dict, list)):
        return json.dumps(v, ensure_ascii=False, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v) if not isinstance(v, str) else v


def test_merging_a_batch_without_trips_gives_an_empty_table(spark, sf0001, tmp_path):
    responses = spark.read.parquet(f"{sf0001}/trip_responses.parquet").where("status <> 200")
    merged = trips_table.merge_batch(spark, str(tmp_path / "none"), responses)
    assert merged.columns == trips_table.TABLE_COLUMNS and merged.count() == 0
