"""Helpline call-volume jobs over ``monthly_calls``.

Monthly rows carry month labels in several spellings, some junk, repeated
rows and the occasional null count. :func:`clean_months` repairs the
labels and drops stored copies; the reports total calls by calendar month,
by year, by type, list totals that disagree with their parts, and fill
null counts by interpolating neighbouring months.

``total_calls`` is reported by the source and is never re-derived from the
five parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import month_name, month_number
from quarry.operators.interpolation import fill_gaps
from quarry.session import state_dir
from quarry.sources.tables import load_table

TABLE = "monthly_calls"
PARTS = ["doctor_consultancy", "health_information", "ambulance_information",
         "complaints", "service_information"]
YEARS = list(range(2015, 2025))


def clean_months(raw: DataFrame) -> DataFrame:
    """Distinct rows with a parsed ``month_no``; unparsable labels are left out."""
    return (raw.distinct().withColumn("month_no", month_number("month"))
            .filter(F.col("month_no").isNotNull()))


def unparsable_months(raw: DataFrame) -> DataFrame:
    """Month labels that do not parse, with the number of rows carrying each."""
    return (raw.filter(month_number("month").isNull())
            .groupBy("month").agg(F.count("*").alias("n")))


def _sums(cols: list[str]) -> list:
    return [F.sum(c).alias(c) for c in cols]


def helpline_seasonality_report(spark: SparkSession, root: str,
                                excluded_years: list[int] | None = None,
                                output: str | None = None) -> DataFrame:
    """Totals by calendar month across helplines and kept years.

    The unparsable month labels and their counts are written to
    ``<output>/unparsable_months`` as headed CSV; ``output`` is a new folder,
    by default one of the job's own under the shared state.
    """
    excluded = [2020] if excluded_years is None else excluded_years
    raw = load_table(spark, root, TABLE)
    output = output or state_dir(spark, "helpline-seasonality")
    unparsable_months(raw).write.option("header", True).csv(f"{output}/unparsable_months")
    kept = clean_months(raw)
    if excluded:
        kept = kept.filter(~F.col("year").isin(excluded))
    return (kept.groupBy(F.col("month_no").alias("month"))
            .agg(*_sums(["total_calls", *PARTS]))
            .select("month", month_name("month").alias("month_name"), "total_calls", *PARTS))


def helpline_month_year_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Month-by-year matrix of total calls (years 2015-2024); absent cells are 0."""
    rows = clean_months(load_table(spark, root, TABLE))
    cells = [F.coalesce(F.sum(F.when(F.col("year") == y, F.col("total_calls"))), F.lit(0))
             .cast("long").alias(f"y{y}") for y in YEARS]
    return rows.groupBy(F.col("month_no").alias("month")).agg(*cells)


def helpline_yearly_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Yearly totals per type and information requests per complaint."""
    rows = clean_months(load_table(spark, root, TABLE))
    yearly = rows.groupBy("year").agg(*_sums(["total_calls", *PARTS]))
    info = F.col("health_information") + F.col("service_information")
    return yearly.withColumn("info_per_complaint",
                             F.try_divide(info.cast("double"), F.col("complaints")))


def helpline_type_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each call type's share of the total of the five parts (junk months included)."""
    totals = load_table(spark, root, TABLE).distinct().agg(*_sums(PARTS))
    grand = sum((F.coalesce(F.col(c), F.lit(0)) for c in PARTS), F.lit(0))
    entries = F.array(*[F.struct(F.lit(c).alias("call_type"), F.col(c).alias("total"),
                                 F.try_divide(F.col(c).cast("double"), grand).alias("share"))
                        for c in PARTS])
    return totals.select(F.inline(entries))


def helpline_total_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Helpline months whose reported total differs from the sum of its five parts."""
    rows = clean_months(load_table(spark, root, TABLE))
    parts_sum = sum((F.col(c) for c in PARTS[1:]), F.col(PARTS[0]))
    complete = F.lit(True)
    for c in PARTS:
        complete = complete & F.col(c).isNotNull()
    return (rows.filter(complete & (F.col("total_calls") != parts_sum))
            .select("helpline_id", "year", F.col("month_no").alias("month"),
                    (F.col("total_calls") - parts_sum).alias("difference"))
            .distinct())


def helpline_gap_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Fill null monthly counts from the polynomial through nearby months of the series.

    A series is one helpline and one part column; knots are up to two
    known months on each side of the gap. A month stored more than once
    counts as known when any of its rows has a value.
    """
    rows = clean_months(load_table(spark, root, TABLE))
    long = rows.select(
        "helpline_id", "year", F.col("month_no").alias("month"),
        (F.col("year") * 12 + F.col("month_no")).alias("month_index"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"),
                                    F.col(c).cast("double").alias("value")) for c in PARTS])))
    # One value per series and month: a month stored more than once takes the
    # mean of its known values, and only months with no known value are gaps.
    per_month = long.groupBy("helpline_id", "column", "month_index").agg(
        F.avg("value").alias("value"))
    filled = fill_gaps(per_month, ["helpline_id", "column"], "month_index", "value")
    return filled.select(
        "helpline_id", "column",
        F.floor((F.col("month_index") - 1) / 12).cast("int").alias("year"),
        (((F.col("month_index") - 1) % 12) + 1).cast("int").alias("month"),
        "value", F.col("knots").cast("int").alias("knots"))


def helpline_forecast(spark: SparkSession, root: str, excluded_years: list[int] | None = None, horizon: int = 12) -> DataFrame:
    """Calls that each helpline's trend and season give for the months after its last one.

    Least squares fits one level per calendar month and one slope per helpline to
    all its months outside ``excluded_years`` (2020 if not given). Taking each
    calendar month's means away leaves the slope alone, so sums per helpline and
    calendar month are enough. Helplines that never had a calendar month in two
    years have no slope and give no rows.
    """
    excluded = [2020] if excluded_years is None else excluded_years
    rows = clean_months(load_table(spark, root, TABLE)).where(~F.col("year").isin(excluded))
    at = (F.col("year") * 12 + F.col("month_no")).alias("at")
    # Copies of a month count once, differing ones with their mean.
    months = (rows.select("helpline_id", "month_no", at, "total_calls").distinct()
              .groupBy("helpline_id", "month_no", "at").agg(F.avg("total_calls").alias("calls")))
    seasons = months.groupBy("helpline_id", "month_no").agg(
        F.avg("at").alias("mean_at"), F.avg("calls").alias("mean_calls"), F.max("at").alias("last"),
        (F.covar_pop("at", "calls") * F.count("*")).alias("products"), (F.var_pop("at") * F.count("*")).alias("squares"))
    lines = seasons.groupBy("helpline_id").agg(
        F.max("last").alias("last"), F.sum("squares").alias("squares"), F.sum("products").alias("products"),
        F.map_from_entries(F.collect_list(F.struct("month_no", F.struct("mean_at", "mean_calls")))).alias("levels"))
    ahead = lines.where("squares > 0").select(
        "helpline_id", "levels", (F.col("products") / F.col("squares")).alias("slope"),
        F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("at"))
    month = ((F.col("at") - 1) % 12 + 1).cast("int")
    level = F.try_element_at("levels", month)
    return ahead.where(level.isNotNull()).select(
        "helpline_id", F.floor((F.col("at") - 1) / 12).cast("int").alias("year"), month.alias("month"),
        (level["mean_calls"] + F.col("slope") * (F.col("at") - level["mean_at"])).alias("calls"))
