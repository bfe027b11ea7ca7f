"""Keep the profile of the payment table current while rows land, without reading old ones again.

Each batch is reduced to one small summary per payment month and column: counts, and
sketches of its values that can be merged.  Summaries are stored; the profile is merged
from them, so it costs the same however many rows have ever arrived.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.dates import first_of_month
from civiclake.operators.profile import numeric_columns, stack_rows
from civiclake.session import job_dir
from civiclake.sources.tables import read_table_stream
from civiclake.streaming.common import start_stream

DISTINCT_BITS = 14  # distinct counts err by 0.8 % (one standard deviation)
MEDIAN_SIZE = 800  # medians err by less than half a per cent of the rows


def summarize(payments: DataFrame) -> DataFrame:
    """One row per payment month and column: rows, nulls, and sketches of the values."""
    numbers = set(numeric_columns(payments))
    month = first_of_month("ano_referencia", "mes_referencia")
    values = stack_rows(payments, [
        (month, c, F.col(f"`{c}`").cast("string"), F.col(f"`{c}`").cast("double") if c in numbers else F.lit(None).cast("double"))
        for c in payments.columns], ["mes_inicio", "column", "value", "number"])
    return values.groupBy("mes_inicio", "column").agg(
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("missing"), F.count("number").alias("numbers"),
        F.hll_sketch_agg("value", DISTINCT_BITS).alias("distinct"), F.kll_sketch_agg_double("number", MEDIAN_SIZE).alias("median"))


def run_payment_profile(payments_stream: DataFrame, checkpoint_dir: str, summary_dir: str, every: str | None = None):
    """Summarize all payments that landed since the last run; resumable from the checkpoint.

    A batch repeated after a failure stores its summary again under the same number, and
    only the latest one of each number counts.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        summarize(batch).select("*", F.lit(batch_id).cast("long").alias("batch"), F.lit(time.time_ns()).alias("stored_ns")) \
            .coalesce(1).write.mode("append").parquet(summary_dir)

    return start_stream(payments_stream.writeStream.foreachBatch(store), checkpoint_dir, every)


def payment_profile(spark: SparkSession, summary_dir: str) -> DataFrame:
    """Per column and payment month: the profile of all rows paid in that month or earlier."""
    stored = spark.read.parquet(summary_dir)
    valid = stored.join(F.broadcast(stored.groupBy("batch").agg(F.max("stored_ns").alias("stored_ns"))), ["batch", "stored_ns"])

    def merged(parts: DataFrame, month: str) -> DataFrame:
        return parts.groupBy("column", month).agg(
            *(F.sum(c).alias(c) for c in ("rows", "missing", "numbers")), F.hll_union_agg("distinct").alias("distinct"),
            F.kll_merge_agg_double("median").alias("median"))

    by_month = merged(valid, "mes_inicio")
    months = [r["mes_inicio"] for r in valid.select("mes_inicio").distinct().orderBy("mes_inicio").collect()]
    later = F.filter(F.array(*map(F.lit, months)), lambda m: m >= F.col("mes_inicio"))
    grown = merged(by_month.withColumn("until", F.explode(later)), "until")
    return grown.select(
        "column", F.col("until").alias("mes_inicio"), "rows", "missing", F.hll_sketch_estimate("distinct").alias("approx_distinct"),
        F.when(F.col("numbers") > 0, F.kll_sketch_get_quantile_double("median", F.lit(0.5))).alias("approx_median"))


def update_payment_profile(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """How the profile of the payment table grew month by month, after every landed row has been summarized."""
    root = state_dir or job_dir(spark, "payment_profile", base_dir=base_dir)
    run_payment_profile(read_table_stream(spark, base_dir, "benefit_payments"), root + "/checkpoint", root + "/summaries")
    return payment_profile(spark, root + "/summaries")
