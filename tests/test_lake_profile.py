"""Jobs over all columns of the lake against plain Python on the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from civiclake.plans import benefits, employment, lake_profile
from tests.compare import assert_same

DATE = re.compile(r"(\d{4})-(\d\d)-(\d\d)([T ][\d:.]+)?|(\d\d)/(\d\d)/(\d{4})")


def rows_of(folder: str, table: str) -> tuple[list[str], list[tuple]]:
    found = duckdb.sql(f"SELECT * FROM '{folder}/{table}.parquet'")
    return found.columns, found.fetchall()


def as_time(text: str) -> dt.datetime | None:
    m = DATE.fullmatch(text)
    if not m:
        return None
    try:
        return dt.datetime.fromisoformat(text) if m[1] else dt.datetime(int(m[7]), int(m[6]), int(m[5]))
    except ValueError:
        return None


def clean(values: list) -> tuple[str, list]:
    known = [v for v in values if v is not None]
    if known and isinstance(known[0], str):
        times = [v and as_time(v) for v in values]
        if any(times):
            return "timestamp", [t or None for t in times]
        return "text", [None if v in ("nan", "NaT", "<NA>", "None") else v for v in values]
    if known and isinstance(known[0], dt.date):
        return "timestamp", [v and dt.datetime(v.year, v.month, v.day, *((v.hour, v.minute, v.second, v.microsecond) if isinstance(v, dt.datetime) else ()))
                             for v in values]
    numbers = [None if v is None or math.isnan(v) else float(v) for v in values]
    return "float", numbers


def expected_shifts(folder: str) -> dict:
    out = {}
    for table, year_column in lake_profile.YEAR_COLUMNS.items():
        names, rows = rows_of(folder, table)
        by_year = defaultdict(list)
        for row in rows:
            year = row[names.index(year_column)]
            moment = as_time(year) if isinstance(year, str) and len(year) == 10 else None
            year = moment.year if moment else None if isinstance(year, str) else year
            if year is not None:
                by_year[year].append(row)
        years = sorted(by_year)
        for before, year in zip(years, years[1:]):
            for i, name in enumerate(names):
                present = [[r[i] for r in by_year[y] if r[i] is not None and r[i] == r[i]] for y in (year, before)]
                missing = [1 - len(p) / len(by_year[y]) for p, y in zip(present, (year, before))]
                shift = None
                if all(present):
                    now, then = (Counter(p) for p in present)
                    changes = [(v, now[v] / len(present[0]) - then[v] / len(present[1])) for v in set(now) | set(then)]
                    if isinstance(changes[0][0], (str, bool)):
                        shift = sum(abs(c) for _, c in changes) / 2
                    else:
                        shift = running = 0.0
                        for _, change in sorted(changes):
                            running += change
                            shift = max(shift, abs(running))
                out[table, name, year] = (before, *missing, shift)
    return out


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_shifts_between_years(spark, sf0001, size):
    folder = sf0001.replace("sf0.001", size)
    got = {(r.source, r.column, r.ano): tuple(r)[3:] for r in lake_profile.compare_years(spark, folder).collect()}
    expected = expected_shifts(folder)
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values, abs=1e-9), key


def test_values_of_both_years_are_counted_in_one_scan(spark, sf0001, capsys):
    compared = lake_profile.compare_years(spark, sf0001)
    capsys.readouterr()
    compared.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    for column in ("nis_favorecido", "tipo_veiculo", "cbo_2002", "id_documento"):
        assert sum(f"{column}#" in line for line in scans) == 1, column


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_reference_sql_of_flows_late_moves_and_join_columns(spark, sf001, size):
    folder = sf001.replace("sf0.01", size)
    assert_same(benefits.benefit_recipient_flows(spark, folder), benefits.RECIPIENT_FLOWS_SQL, folder)
    assert_same(employment.estimate_late_job_moves(spark, folder), employment.LATE_JOB_MOVES_SQL, folder)
    assert_same(lake_profile.find_join_columns(spark, folder), lake_profile.JOIN_COLUMNS_SQL, folder)
