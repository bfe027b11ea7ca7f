"""Jobs over all columns of several tables: what they hold, how they join, how they change.

Each table is read once and laid out as one row per column and value, which is counted
before any shuffle; all later steps work on distinct values.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiclake.functions.dates import parse_date_text
from civiclake.operators.profile import FRACTIONAL_TYPES, INTEGRAL_TYPES, stack_rows
from civiclake.operators.sanitize import sanitize_with_report
from civiclake.session import job_dir
from civiclake.sinks.versions import read_latest, write_version
from civiclake.sources.tables import read_table

log = logging.getLogger("civiclake")

SOURCES = ("benefit_payments", "fleet_counts", "job_moves", "vaccine_doses", "municipality_dir")
# The column that gives a row its year, per table with dated rows.
YEAR_COLUMNS = {"benefit_payments": "ano_competencia", "fleet_counts": "ano", "job_moves": "ano", "vaccine_doses": "data_aplicacao"}
RANGES = 64  # parts into which the values of a column are split for running sums; a power of two


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_clean_table(clean: DataFrame) -> DataFrame:
    """Per column of a cleaned table: type, present, missing and distinct values, and extremes."""
    kinds = {T.DoubleType: "float", T.TimestampNTZType: "timestamp"}
    records = []
    for f in clean.schema.fields:
        value = _col(f.name)
        if isinstance(f.dataType, T.DoubleType):
            value = F.when(~F.isnan(value), value + F.lit(0.0))  # adding zero makes -0.0 equal 0.0
        records.append((f.name, kinds.get(type(f.dataType), "text"), value.cast("string")))
    values = stack_rows(clean, records, ["column", "clean_type", "value"]) \
        .groupBy("column", "clean_type", "value").agg(F.count("*").alias("n"))
    present = F.col("value").isNotNull()
    number = F.when(F.col("clean_type") == "float", F.col("value").try_cast("double"))
    moment = F.when(F.col("clean_type") == "timestamp", F.col("value").try_cast("timestamp_ntz"))
    count = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    found = values.groupBy("column", "clean_type").agg(
        count(present).alias("present"), count(~present).alias("missing"), F.count("value").alias("distinct"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"), F.min(moment).alias("min_time"), F.max(moment).alias("max_time"))
    names = clean.sparkSession.createDataFrame([r[:2] for r in records], "column string, clean_type string")
    return names.join(found, ["column", "clean_type"], "left").fillna(0, ["present", "missing", "distinct"])


def profile_all_tables(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean every table of the lake, save it, and show per column what it holds.

    Cleaned tables keep their rows and column names. Which text columns were read as dates
    is recorded with each saved table, and the profile is saved beside them.
    """
    out_dir = out_dir or job_dir(spark, "lake_profile", base_dir=base_dir)
    profiles = []
    for name in SOURCES:
        clean, dates = sanitize_with_report(read_table(spark, base_dir, name))
        write_version(clean, f"{out_dir}/clean/{name}", date_columns=dates)
        profiles.append(profile_clean_table(read_latest(spark, f"{out_dir}/clean/{name}")).select(F.lit(name).alias("source"), "*"))
    return spark.read.parquet(write_version(_union(profiles), f"{out_dir}/profile"))


def find_join_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered pairs of text or whole-number columns of different tables that share values, and how well they match."""
    counted = []
    for name in SOURCES:
        table = read_table(spark, base_dir, name)
        keys = [f.name for f in table.schema.fields if isinstance(f.dataType, (T.StringType, T.LongType))]
        counted.append(stack_rows(table, [(name, k, _col(k).cast("string")) for k in keys], ["table", "column", "value"])
                       .where("value != ''").groupBy("table", "column", "value").agg(F.count("*").alias("n")))
    values = _union(counted)
    sizes = values.groupBy("table", "column").agg(F.count("*").alias("distinct_x"))
    # A value's holders are columns, so their number is bounded by the width of the lake.
    shared = values.groupBy("value").agg(F.collect_list(F.struct("table", "column", "n")).alias("ys")) \
        .where(F.size("ys") > 1).select(F.explode("ys").alias("x"), "ys").select("x", F.explode("ys").alias("y")).where("x.table != y.table")
    pairs = shared.groupBy(F.col("x.table").alias("table_x"), F.col("x.column").alias("column_x"), F.col("y.table").alias("table_y"),
                           F.col("y.column").alias("column_y")).agg(
        F.count("*").alias("shared"), F.sum("x.n").alias("matched_rows"), F.max("y.n").alias("max_matches"))
    sizes = sizes.withColumnsRenamed({"table": "table_x", "column": "column_x"})
    return pairs.join(sizes, ["table_x", "column_x"]).select(
        "table_x", "column_x", "table_y", "column_y", "distinct_x", "shared", "matched_rows", "max_matches")


def _ordered(f: T.StructField) -> tuple[Column, Column]:
    """A column's values as (whole number, fraction or text): exact, and in order for numbers and times."""
    c, none, t = _col(f.name), F.lit(None), f.dataType
    if isinstance(t, INTEGRAL_TYPES):
        return c.cast("long"), none
    if isinstance(t, T.DecimalType) and t.precision <= 18:
        return (c * F.lit(10 ** t.scale)).cast("long"), none
    if isinstance(t, FRACTIONAL_TYPES):
        return none, F.when(~F.isnan(c.cast("double")), c.cast("double") + F.lit(0.0))
    if isinstance(t, T.DateType):
        return F.unix_date(c).cast("long"), none
    return F.unix_micros(c.cast("timestamp")), none


def _with_year(table: DataFrame, source: str) -> DataFrame:
    """The rows of a table that have a year, which is added as ``__ano``."""
    year = _col(YEAR_COLUMNS[source])
    year = F.year(parse_date_text(year)) if isinstance(table.schema[YEAR_COLUMNS[source]].dataType, T.StringType) else year
    return table.withColumn("__ano", year.cast("long")).where("__ano is not null")


def _value(f: T.StructField) -> tuple[Column, ...]:
    """A column's values as text, or as whole number and fraction where they have an order."""
    if isinstance(f.dataType, (T.StringType, T.BooleanType)):
        return (_col(f.name).cast("string"),)
    whole, fraction = _ordered(f)
    return whole.cast("long"), fraction.cast("double")


def _year_totals(table: DataFrame, keys: dict[str, int]) -> DataFrame:
    """Rows per column and year of one table, and how many of them hold a value."""
    def held(name: str) -> Column:
        c = _col(name)
        return F.count(F.when(c.isNotNull() & ~F.isnan(c), 1) if isinstance(table.schema[name].dataType, (T.DoubleType, T.FloatType)) else c)

    years = table.groupBy("__ano").agg(F.count("*").alias("rows"), *(held(name).alias(f"held_{key}") for name, key in keys.items()))
    return stack_rows(years, [(key, F.col("__ano"), F.col("rows"), F.col(f"held_{key}")) for key in keys.values()],
                      ["key", "ano", "rows", "present"])


def _value_counts(tables: dict[str, DataFrame], keys: dict[str, dict[str, int]], value: list[str], following: DataFrame) -> DataFrame:
    """How often each value occurs in a year (``now``) and in the year before it that its table has (``before``).

    ``value`` names the parts of a value and so chooses the columns: text, or numbers and times.
    """
    present = F.coalesce(*(F.col(v).isNotNull() | F.lit(None) for v in value), F.lit(False))
    counted = []
    for source, table in tables.items():
        values = {keys[source][f.name]: _value(f) for f in table.schema.fields if f.name in keys[source]}
        if records := [(key, F.col("__ano"), *v) for key, v in values.items() if len(v) == len(value)]:
            counted.append(stack_rows(table, records, ["key", "ano", *value]).where(present).groupBy("key", "ano", *value).agg(F.count("*").alias("n")))
    # Each count serves its own year and, as the count before, the next one.
    count, nothing = F.col("n"), F.lit(0).cast("long")
    own = F.struct(F.col("ano").alias("of"), count.alias("now"), nothing.alias("before"))
    later = F.struct(F.col("next_ano").alias("of"), nothing.alias("now"), count.alias("before"))
    return _union(counted).join(F.broadcast(following), ["key", "ano"]) \
        .select("key", *value, F.explode(F.array(own, later)).alias("c")).where("c.of is not null") \
        .groupBy("key", *value, F.col("c.of").alias("ano")).agg(F.sum("c.now").alias("now"), F.sum("c.before").alias("before"))


def compare_years(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far each column's values moved from one year of a table to the next one it has.

    For text and booleans the shift is half the sum of the changes of all values' shares;
    for numbers and times, the greatest difference between the two running shares. The counts
    of numbers and times are needed several times, so they are saved under ``out_dir`` first.
    """
    out_dir = out_dir or job_dir(spark, "year_values", base_dir=base_dir)
    tables = {name: read_table(spark, base_dir, name) for name in YEAR_COLUMNS}
    # Columns go by number until the end: every value is grouped with its column.
    names = [(key, source, column) for key, (source, column) in enumerate((s, c) for s, table in tables.items() for c in table.columns)]
    keys = {source: {column: key for key, s, column in names if s == source} for source in tables}
    tables = {name: _with_year(table, name) for name, table in tables.items()}
    group = ["key", "ano"]
    counted = _union([_year_totals(table, keys[name]) for name, table in tables.items()])
    totals = spark.createDataFrame(counted.collect(), "key int, ano long, rows long, present long")  # one row per column and year
    years = Window.partitionBy("key").orderBy("ano")
    before = lambda c: F.lag(c).over(years).alias(f"previous_{c}")
    following = totals.select(*group, F.lead("ano").over(years).alias("next_ano"))
    pairs = totals.select("*", before("ano"), before("rows"), before("present")).where("previous_ano is not null")

    held = F.broadcast(pairs.select(*group, "present", "previous_present"))
    change = F.try_divide("now", "present") - F.try_divide("before", "previous_present")
    unordered = _value_counts(tables, keys, ["text"], following).join(held, group).groupBy(*group).agg((F.sum(F.abs(change)) / 2).alias("shift"))
    ordered = spark.read.parquet(write_version(_value_counts(tables, keys, ["whole", "fraction"], following), out_dir))
    shift = unordered.unionByName(_largest_gap(ordered.join(held, group), group))
    share = lambda rows, held: F.try_divide(F.col(rows) - F.col(held), F.col(rows))
    return pairs.join(shift, group, "left").join(F.broadcast(spark.createDataFrame(names, "key int, source string, column string")), "key").select(
        "source", "column", "ano", "previous_ano", share("rows", "present").alias("missing_share"),
        share("previous_rows", "previous_present").alias("previous_missing_share"),
        F.when((F.col("present") > 0) & (F.col("previous_present") > 0), F.col("shift")).alias("shift"))


def _largest_gap(counts: DataFrame, group: list[str]) -> DataFrame:
    """The greatest difference between the running shares of both years.

    Running counts are whole numbers, so they are exact. A column's values are split into
    ranges first: each range is summed on its own and starts from the totals of those
    before, so no task has to order all values of a column.
    """
    place = F.coalesce(F.col("whole").cast("double"), F.col("fraction"))
    steps = [i / RANGES for i in range(1, RANGES)]
    cuts = counts.groupBy("key").agg(F.percentile_approx(place, steps, 1000).alias("cuts"))
    ranged = counts.join(F.broadcast(cuts), "key").withColumn("range", F.lit(0))
    half = RANGES // 2
    while half:  # the range is the number of cuts below the value, found by halving
        ranged = ranged.withColumn("range", F.col("range") + F.when(F.get("cuts", F.col("range") + (half - 1)) < place, half).otherwise(0))
        half //= 2
    ranged = ranged.drop("cuts")
    before = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*group, "range").agg(F.sum("now").alias("n"), F.sum("before").alias("b")).select(
        *group, "range", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("n", "b")))
    within = Window.partitionBy(*group, "range").orderBy("whole", "fraction").rowsBetween(Window.unboundedPreceding, 0)
    running = lambda column, offset: F.sum(column).over(within) + F.col(offset)
    gap = F.abs(F.try_divide(F.col("up"), F.col("present")) - F.try_divide(F.col("up_before"), F.col("previous_present")))
    return ranged.join(F.broadcast(offsets), [*group, "range"]) \
        .select(*group, "present", "previous_present", running("now", "n_before").alias("up"), running("before", "b_before").alias("up_before")) \
        .groupBy(*group).agg(F.max(gap).alias("shift"))


# Reference SQL (DuckDB, tables registered as views under their names).

def _key_counts(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS t, '{c}' AS c, {c}::VARCHAR AS v, COUNT(*) AS n FROM {table} WHERE {c}::VARCHAR <> '' GROUP BY {c}" for c in columns)


_KEY_COLUMNS = {
    "benefit_payments": ("ano_competencia", "mes_competencia", "ano_referencia", "mes_referencia", "sigla_uf", "id_municipio",
                         "cpf_favorecido", "nis_favorecido", "nome_favorecido"),
    "fleet_counts": ("ano", "mes", "sigla_uf", "id_municipio", "tipo_veiculo", "quantidade"),
    "job_moves": ("ano", "mes", "sigla_uf", "id_municipio", "secao", "cbo_2002", "categoria", "grau_instrucao", "idade", "sexo",
                  "raca_cor", "tipo_movimentacao", "saldo_movimentacao", "competencia_declaracao"),
    "vaccine_doses": ("id_documento", "paciente_idade", "paciente_sexo", "paciente_raca_cor", "id_municipio_estabelecimento", "sigla_uf",
                      "vacina_nome", "vacina_dose", "data_aplicacao", "lote", "id_sistema_origem", "observacao"),
    "municipality_dir": ("id_municipio", "id_municipio_6", "nome", "sigla_uf", "nome_regiao"),
}

JOIN_COLUMNS_SQL = f"""
WITH v AS ({" UNION ALL ".join(_key_counts(t, c) for t, c in _KEY_COLUMNS.items())}),
d AS (SELECT t, c, COUNT(*) AS distinct_x FROM v GROUP BY ALL)
SELECT x.t AS table_x, x.c AS column_x, y.t AS table_y, y.c AS column_y, ANY_VALUE(distinct_x) AS distinct_x, COUNT(*) AS shared,
       SUM(x.n)::BIGINT AS matched_rows, MAX(y.n) AS max_matches
FROM v x JOIN v y ON x.v = y.v AND x.t <> y.t JOIN d ON d.t = x.t AND d.c = x.c GROUP BY ALL"""
