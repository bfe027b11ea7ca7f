"""The growing payment profile stays right in any batches, after a stop, and when a batch is repeated."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civiclake.sources.tables import read_table
from civiclake.streaming.payment_profile import payment_profile, run_payment_profile, summarize


def expected(rows, columns):
    paid = [(dt.date(r.ano_referencia, r.mes_referencia, 1), r) for r in rows]
    for month in sorted({m for m, _ in paid}):
        until = [r for m, r in paid if m <= month]
        for c in columns:
            yield (c, month), [r[c] for r in until]


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_profile_of_rows_that_land_in_batches(spark, sf001, tmp_path, size):
    payments = read_table(spark, sf001.replace("sf0.01", size), "benefit_payments")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    payments.limit(0).write.parquet(landing)
    for part in range(3):
        payments.where(F.abs(F.hash(*payments.columns)) % 3 == part).write.mode("append").parquet(landing)
        run_payment_profile(spark.readStream.schema(payments.schema).parquet(landing), state + "/checkpoint", state + "/summaries")
    # As if the last batch had been repeated after a crash.
    again = spark.read.parquet(state + "/summaries").where("batch = 2").withColumn("stored_ns", F.col("stored_ns") + 1)
    again.write.parquet(str(tmp_path / "again"))
    spark.read.parquet(str(tmp_path / "again")).write.mode("append").parquet(state + "/summaries")
    got = {(r.column, r.mes_inicio): r for r in payment_profile(spark, state + "/summaries").collect()}
    wanted = dict(expected(payments.collect(), payments.columns))
    assert got.keys() == wanted.keys()
    for key, values in wanted.items():
        row, present = got[key], [v for v in values if v is not None]
        assert (row.rows, row.missing) == (len(values), len(values) - len(present))
        assert row.approx_distinct == pytest.approx(len(set(present)), rel=0.05)
        if isinstance(next(iter(present), ""), str):
            assert row.approx_median is None
        else:
            numbers = [float(v) for v in present]
            assert row.approx_median in numbers
            assert max(sum(v < row.approx_median for v in numbers), sum(v > row.approx_median for v in numbers)) <= 0.51 * len(numbers)


def test_no_rows_give_no_summaries(spark, sf0001):
    assert summarize(read_table(spark, sf0001, "benefit_payments").limit(0)).count() == 0
