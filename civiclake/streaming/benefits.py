"""Keep national benefit totals per accrual month current while payment rows land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civiclake.operators.aggregate import benefit_measures
from civiclake.session import job_dir
from civiclake.sinks.versions import read_latest
from civiclake.sources.tables import read_table_stream
from civiclake.streaming.common import snapshot_writer, start_stream


def national_totals(payments: DataFrame) -> DataFrame:
    """Money paid and recipient rows per accrual month (streaming or batch input).

    There is no watermark: rows for old months may land at any time and
    still update their month.  The state holds one row per accrual month.
    """
    return payments.groupBy("ano_competencia", "mes_competencia").agg(*benefit_measures())


def run_national_totals(payments_stream: DataFrame, checkpoint_dir: str, out_dir: str, every: str | None = None):
    """Process all landed payments and rewrite the totals table; resumable from the checkpoint."""
    writer = national_totals(payments_stream).writeStream.outputMode("complete") \
        .foreachBatch(snapshot_writer(out_dir))
    return start_stream(writer, checkpoint_dir, every)


def stream_benefits_national(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Totals per accrual month after every landed payment row has been processed."""
    # The state folder is keyed by the output layout too: a new layout needs a new checkpoint.
    root = state_dir or job_dir(spark, "stream_benefits_national", base_dir=base_dir, layout="versions")
    run_national_totals(read_table_stream(spark, base_dir, "benefit_payments"), root + "/checkpoint",
                        root + "/totals")
    return read_latest(spark, root + "/totals")


# Reference SQL (DuckDB): the totals once every row has arrived.
NATIONAL_TOTALS_SQL = """
SELECT ano_competencia, mes_competencia, SUM(valor_parcela) AS total_pago_reais,
       COUNT(cpf_favorecido) AS total_beneficiarios
FROM benefit_payments GROUP BY 1, 2"""
