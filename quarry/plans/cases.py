"""Case-report jobs over ``case_reports`` and the ``province_coords`` gazetteer.

Cases arrive in numbered delivery files; a case can reappear in a later
file with changed status or dates, and the latest file wins. The jobs
prepare a clean geocoded case table with narrow keyed extracts, count
cases per province and month, and profile missing values and categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import coordinate_pair, is_blank
from quarry.operators.joins import broadcast_if_small
from quarry.operators.ordering import latest_per_key, sample_rows
from quarry.operators.stats import missing_patterns, sparse_columns, value_counts
from quarry.sources.files import union_batches, write_projections
from quarry.session import state_dir
from quarry.sources.tables import load_table

TABLE = "case_reports"
GAZETTEER = "province_coords"
KEPT = ["case_code", "age_group", "sex", "prov_res", "city_mun_res", "age", "date_rep_conf"]
CATEGORICAL = ["sex", "age_group", "removal_type", "admitted", "health_status", "region_res"]
EXTRACTS = {
    "demographics": ["age", "age_group", "sex"],
    "location": ["prov_res", "city_mun_res", "lat", "lon"],
    "dates": ["date_rep_conf"],
}


def province_key(c) -> F.Column:
    """Province name trimmed and upper-cased, the key used to match the gazetteer."""
    return F.upper(F.trim(c))


def latest_per_case(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per ``case_code``: the row with the largest (batch_no, *order).

    Remaining ties go to the largest values of the other columns (a null
    ranks lowest), so the choice never depends on partitioning. The
    reduction is a map-side-combined aggregate, not a window per case.
    """
    return latest_per_key(df, ["case_code"], [F.col(c) for c in ["batch_no", *(order or [])]])


def resolve_provinces(cases: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Distinct case provinces with the coordinates of the matching gazetteer row.

    The lookup runs once per distinct province, not once per case. The
    gazetteer is a reference list of provinces; it is broadcast after its
    size is checked.
    """
    places = cases.select(province_key(F.col("prov_res")).alias("_prov")).distinct()
    coords = gazetteer.select(province_key(F.col("prov_res")).alias("_prov"),
                              coordinate_pair("prov_coord").alias("_c"))
    return (places.join(broadcast_if_small(coords), "_prov", "left")
            .select("_prov", F.col("_c.lat").alias("lat"), F.col("_c.lon").alias("lon")))


def missing_provinces(cases: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Case provinces with no gazetteer entry, with case counts."""
    known = gazetteer.select(province_key(F.col("prov_res")).alias("_prov"))
    return (cases.select(province_key(F.col("prov_res")).alias("_prov"))
            .filter(F.col("_prov").isNotNull() & (F.col("_prov") != ""))
            .join(broadcast_if_small(known), "_prov", "left_anti")
            .groupBy(F.col("_prov").alias("prov_res")).agg(F.count("*").alias("cases")))


def clean_cases(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Latest row per case, complete in the kept columns, 2020-2022, geocoded."""
    latest = latest_per_case(raw.select(*KEPT, "batch_no"))
    complete = F.lit(True)
    for c in KEPT:
        complete = complete & ~(is_blank(c) if dict(raw.dtypes)[c] == "string"
                                else F.col(c).isNull())
    kept = (latest.filter(complete)
            .filter((F.col("date_rep_conf") >= F.lit("2020-01-01").cast("date"))
                    & (F.col("date_rep_conf") <= F.lit("2022-12-31").cast("date")))
            .withColumn("sex", F.initcap(F.trim("sex")))
            .withColumn("prov_res", province_key(F.col("prov_res"))))
    # Provinces come from the raw rows (one cheap distinct), so the latest-row
    # aggregate above is computed once; unused provinces find no case.
    places = resolve_provinces(raw, gazetteer)
    return (kept.join(places, kept["prov_res"] == places["_prov"], "left")
            .select("case_code", "age", "age_group", "sex", "prov_res", "city_mun_res",
                    "date_rep_conf", "lat", "lon"))


def prepare_cases(spark: SparkSession, root: str, delivery_paths: list[str] | None = None,
                  output: str | None = None) -> DataFrame:
    """Append delivery files, drop sparse columns, clean, geocode and export extracts.

    ``delivery_paths`` lists separate delivery files to append by column
    name; by default the combined ``case_reports`` table is read. Writes
    ``<output>/cases`` (all columns), one folder per keyed extract, and
    ``<output>/missing_provinces``; ``output`` is a new folder, by default one
    of the job's own under the shared state.
    """
    if delivery_paths:
        raw = union_batches([spark.read.parquet(p) for p in delivery_paths])
    else:
        raw = load_table(spark, root, TABLE)
    sparse = [c for c in sparse_columns(raw, 0.9) if c not in KEPT]
    raw = raw.drop(*sparse)
    gazetteer = load_table(spark, root, GAZETTEER)
    output = output or state_dir(spark, "prepared-cases")
    clean_cases(raw, gazetteer).write.parquet(f"{output}/cases")
    cases = spark.read.parquet(f"{output}/cases")
    write_projections(cases, "case_code", EXTRACTS, output)
    missing_provinces(raw, gazetteer).write.option("header", True).csv(f"{output}/missing_provinces")
    return cases


def cases_by_province_month(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed cases per province and month with the running share of the province total."""
    latest = latest_per_case(load_table(spark, root, TABLE)
                             .select("case_code", "batch_no", "prov_res", "date_rep_conf"))
    counts = (latest.filter(F.col("date_rep_conf").isNotNull() & ~is_blank("prov_res"))
              .groupBy(province_key(F.col("prov_res")).alias("prov_res"),
                       F.date_format("date_rep_conf", "yyyy-MM").alias("month"))
              .agg(F.count("*").alias("cases")))
    running = Window.partitionBy("prov_res").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    total = Window.partitionBy("prov_res")
    return counts.withColumn("cum_share",
                             F.sum("cases").over(running) / F.sum("cases").over(total))


def case_missing_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Sets of case columns missing together (null or blank text), with counts and shares."""
    return missing_patterns(load_table(spark, root, TABLE))


def case_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each non-null value of the categorical case columns."""
    return value_counts(load_table(spark, root, TABLE), CATEGORICAL)


def case_distinct_cities_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Rows and approximate distinct cities per province (HyperLogLog++, partial per task)."""
    rows = load_table(spark, root, TABLE)
    return (rows.filter(~is_blank("prov_res"))
            .groupBy(province_key(F.col("prov_res")).alias("prov_res"))
            .agg(F.count("*").alias("rows"),
                 F.approx_count_distinct("city_mun_res", rsd).alias("cities")))


def case_sample(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` case rows drawn without replacement."""
    rows = load_table(spark, root, TABLE)
    return sample_rows(rows, n, seed).select("case_code", "batch_no")


DELAYS = {
    "specimen_to_report": ("date_specimen", "date_rep_conf"),
    "report_to_recovery": ("date_rep_conf", "date_recover"),
    "report_to_death": ("date_rep_conf", "date_died"),
}


def case_reporting_delays(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest days per region between specimen, report and recovery or death.

    A case delivered more than once counts once per region and stage, with its
    largest delay, so delivering a file again changes nothing.
    """
    per_case = load_table(spark, root, TABLE).groupBy("region_res", "case_code").agg(
        *[F.max(F.date_diff(end, start)).alias(stage) for stage, (start, end) in DELAYS.items()])
    stages = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("days")) for stage in DELAYS])
    return (per_case.select("region_res", F.inline(stages)).where("days is not null").groupBy("region_res", "stage")
            .agg(F.count("*").alias("cases"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days")))


CURVE_DAYS = ("2020-01-01", "2022-12-31")
CURVE_EVENTS = {"cases": "date_rep_conf", "recoveries": "date_recover", "deaths": "date_died"}


def case_daily_curve(spark: SparkSession, root: str) -> DataFrame:
    """Epidemic curve per region: new cases, recoveries and deaths on each day of 2020 to 2022.

    A case counts once per region and kind of event, on its earliest date in these
    years, so delivering a file again changes nothing. Days without events are
    there too; the seven-day mean takes days before the first as 0.
    """
    first, last = (F.lit(d).cast("date") for d in CURVE_DAYS)
    per_case = load_table(spark, root, TABLE).groupBy("region_res", "case_code").agg(
        *[F.min(F.when(F.col(c).between(first, last), F.col(c))).alias(name) for name, c in CURVE_EVENTS.items()])
    events = F.array(*[F.struct(F.col(name).alias("day"), *[F.lit(int(name == other)).alias(other) for other in CURVE_EVENTS])
                       for name in CURVE_EVENTS])
    daily = (per_case.select("region_res", F.inline(events)).where("day is not null")
             .groupBy("region_res", "day").agg(*[F.sum(name).alias(name) for name in CURVE_EVENTS]))
    days = daily.select("region_res").distinct().select("region_res", F.explode(F.sequence(first, last)).alias("day"))
    # One row per region and day from here on: 1,096 rows a region.
    curve = days.join(daily, ["region_res", "day"], "left").na.fill(0, list(CURVE_EVENTS))
    so_far = Window.partitionBy("region_res").orderBy("day")
    return curve.select("region_res", "day", *CURVE_EVENTS,
                        (F.sum("cases").over(so_far.rowsBetween(-6, 0)) / 7).alias("cases_7day"),
                        F.sum("cases").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).alias("total_cases"))
