"""The newest rows of a table, chosen by counting periods first."""

from __future__ import annotations

from collections import Counter

import pytest

from civiclake.operators.ordering import newest_rows

ROWS = ([(2024, 2, i) for i in range(5)] + [(2024, 1, i) for i in range(6)] + [(2024, None, i) for i in range(3)]
        + [(2023, 12, 7)] * 4 + [(None, 3, 1), (None, None, 2)])


@pytest.mark.parametrize("limit", [1, 5, 8, 11, 13, 14, 16, 18, 19, 20, 50])
def test_newer_periods_stay_whole_and_the_cut_one_fills_up(spark, limit):
    df = spark.createDataFrame(ROWS, "ano long, mes long, v long").repartition(5)
    kept = Counter(tuple(r) for r in newest_rows(df, limit, ["ano", "mes"]).collect())
    rank = lambda r: (r[0] is None, -(r[0] or 0), r[1] is None, -(r[1] or 0))
    wanted = Counter(rank(r) for r in sorted(ROWS, key=rank)[:limit])
    assert Counter(rank(r) for r in kept.elements()) == wanted
    assert not kept - Counter(ROWS)  # no row comes more often than it was stored


@pytest.mark.parametrize("copies", [False, True])
def test_a_period_far_above_the_limit_is_cut_exactly(spark, copies):
    df = spark.range(60_000).selectExpr("2024L as ano", "1L as mes", "0L as v" if copies else "id as v")
    kept = newest_rows(df, 2_500, ["ano", "mes"])
    assert kept.count() == 2_500
    assert kept.distinct().count() == (1 if copies else 2_500)
