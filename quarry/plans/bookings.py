"""Hotel-booking jobs over ``hotel_bookings``.

:func:`prepare_bookings` cleans one hotel's bookings and derives the
categorical attributes used for pattern mining; the other jobs profile the
raw table, cross-tabulate cancellations, summarise rates, split
stratified by cancellation, mine association rules and interpolate the
monthly rate series.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import MONTH_NAMES, month_number
from quarry.operators.interpolation import fill_gaps
from quarry.operators.ordering import stratified_split
from quarry.operators.stats import box_stats, lower_quantiles, profile_columns
from quarry.session import state_dir
from quarry.sources.tables import load_table

TABLE = "hotel_bookings"
OPTIONAL_COLUMNS = ["agent", "company"]

# Right-closed bins: each edge belongs to the bin below it. Edges and
# labels of the seven measures, as (column, output, edges, labels).
BINS = [
    ("lead_time", "lead_time_bin", [7, 30, 90, 180],
     ["Very Short", "Short", "Medium", "Long", "Very Long"]),
    ("previous_cancellations", "previous_cancellations_bin", [0, 1],
     ["Not Cancelled", "One Cancelled", "Multiple Cancelled"]),
    ("booking_changes", "booking_changes_bin", [0, 1],
     ["No Changes", "One Change", "Multiple Changes"]),
    ("days_in_waiting_list", "waiting_bin", [0, 7, 30],
     ["Instant", "Short Wait", "Medium Wait", "Long Wait"]),
    ("adr", "adr_bin", [50, 150], ["Low", "Medium", "High"]),
    ("total_of_special_requests", "special_requests_bin", [0, 2],
     ["No Request", "Some Requests", "Many Requests"]),
    ("stay_duration", "stay_duration_bin", [2, 5], ["Short Stay", "Medium Stay", "Long Stay"]),
]

DERIVED = ["stay_nights", "room_upgrade", "occupants"] + [b[1] for b in BINS]


def right_closed_bin(c: Column, edges: list[float], labels: list[str]) -> Column:
    """Label of the right-closed bin holding ``c``; open at both ends; null stays null."""
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(c <= edge, label) if expr is None else expr.when(c <= edge, label)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(labels[-1]))


def presence_label(parts: list[tuple[str, Column]], sep: str = "/",
                   empty: str = "Unknown") -> Column:
    """Names of the positive counts joined by ``sep`` in order, or ``empty``."""
    joined = F.concat_ws(sep, *[F.when(c > 0, F.lit(name)) for name, c in parts])
    return F.coalesce(F.nullif(joined, F.lit("")), F.lit(empty))


def derive_booking_attributes(df: DataFrame) -> DataFrame:
    """Stay pattern, room upgrade, occupants and the seven binned measures."""
    weekend, week = F.col("stays_in_weekend_nights"), F.col("stays_in_week_nights")
    out = df.withColumn("stay_duration", weekend + week).select(
        "*",
        F.when((weekend > 0) & (week > 0), "Mixed").when(week > 0, "Weekdays")
        .otherwise("Weekend").alias("stay_nights"),
        F.when(F.col("assigned_room_type") != F.col("reserved_room_type"), "Yes")
        .otherwise("No").alias("room_upgrade"),
        presence_label([("Adults", F.col("adults")), ("Children", F.col("children")),
                        ("Babies", F.col("babies"))]).alias("occupants"),
        *[right_closed_bin(F.col(src), edges, labels).alias(dst)
          for src, dst, edges, labels in BINS])
    return out


def clean_bookings(raw: DataFrame, hotel: str = "City Hotel") -> DataFrame:
    """One hotel's bookings with adults and no missing value outside agent/company."""
    required = [c for c in raw.columns if c not in OPTIONAL_COLUMNS]
    return (raw.filter((F.col("hotel") == hotel) & (F.col("adults") > 0))
            .na.drop(subset=required))


def prepared_bookings(raw: DataFrame, hotel: str = "City Hotel") -> DataFrame:
    return derive_booking_attributes(clean_bookings(raw, hotel))


def prepare_bookings(spark: SparkSession, root: str, hotel: str = "City Hotel",
                     output: str | None = None) -> DataFrame:
    """Prepared bookings of one hotel, also written as headed CSV.

    ``output`` is a new folder, by default one of the job's own under the shared state.
    """
    prepared = prepared_bookings(load_table(spark, root, TABLE), hotel).select(
        "booking_id", *DERIVED)
    prepared.write.option("header", True).csv(output or state_dir(spark, "prepared-bookings"))
    return prepared


def booking_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, present, missing and distinct values of every raw column."""
    return profile_columns(load_table(spark, root, TABLE))


def booking_cancellation_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Bookings, cancellations and cancellation share per hotel and market segment."""
    return (load_table(spark, root, TABLE).groupBy("hotel", "market_segment")
            .agg(F.count("*").alias("bookings"),
                 F.count_if(F.col("is_canceled") == 1).alias("canceled"))
            .withColumn("cancel_share", F.col("canceled") / F.col("bookings")))


def booking_adr_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the daily rate per hotel and reserved room type."""
    return box_stats(load_table(spark, root, TABLE), ["hotel", "reserved_room_type"], "adr")


def booking_stratified_split(spark: SparkSession, root: str, test_fraction: float = 0.2,
                             seed: int = 42) -> DataFrame:
    """Train/test split keeping the cancellation share: ceil(0.2 n) per class to test."""
    rows = load_table(spark, root, TABLE).select("booking_id", "is_canceled")
    return (stratified_split(rows, "booking_id", "is_canceled", test_fraction, seed)
            .select("booking_id", "is_canceled", "split"))


def _item(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}="), value.cast("string")))


def rule_transactions(df: DataFrame, categorical: list[str], numeric: list[str],
                      id_col: str) -> DataFrame:
    """Item lists ``column=value``; numbers cut at their lower 1/3 and 2/3 quantiles.

    Bins are left-closed: low below the first cut, mid up to below the
    second, high from the second. Nulls give no item.
    """
    staged = df
    for c in numeric:
        cuts = lower_quantiles(df, c, [1 / 3, 2 / 3]).first()
        c1, c2 = cuts["q0"], cuts["q1"]
        x = F.col(c)
        label = F.when(x.isNull(), None).when(x < F.lit(c1), "low") \
            .when(x < F.lit(c2), "mid").otherwise("high")
        staged = staged.withColumn(f"_bin_{c}", label)
    items = [_item(c, F.col(c)) for c in categorical] + \
        [_item(c, F.col(f"_bin_{c}")) for c in numeric]
    return staged.select(id_col, F.filter(F.array(*items), lambda i: i.isNotNull()).alias("items"))


def booking_rule_transactions(spark: SparkSession, root: str) -> DataFrame:
    """City Hotel bookings with adults as item lists for rule mining."""
    rows = load_table(spark, root, TABLE).filter(
        (F.col("hotel") == "City Hotel") & (F.col("adults") > 0))
    return rule_transactions(rows, ["market_segment", "meal", "customer_type"],
                             ["lead_time", "adr"], "booking_id")


RULE_COLUMNS = DERIVED + ["market_segment", "distribution_channel", "deposit_type"]


def association_rules(transactions: DataFrame, items: str = "items",
                      min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent rules with support, confidence and lift (parallel FP-growth)."""
    tasks = transactions.sparkSession.sparkContext.defaultParallelism
    model = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence,
                     numPartitions=tasks).fit(transactions)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "support", "confidence", "lift")


def booking_association_rules(spark: SparkSession, root: str, min_support: float = 0.01,
                              min_confidence: float = 0.8) -> DataFrame:
    """Rules among prepared City Hotel booking attributes, ranked by lift."""
    prepared = prepared_bookings(load_table(spark, root, TABLE))
    tx = prepared.select(F.array_distinct(F.filter(
        F.array(*[_item(c, F.col(c)) for c in RULE_COLUMNS]),
        lambda i: i.isNotNull())).alias("items"))
    return association_rules(tx, "items", min_support, min_confidence)


def booking_rate_interpolation(spark: SparkSession, root: str) -> DataFrame:
    """Mean monthly rate of each hotel interpolated at months without bookings."""
    rows = load_table(spark, root, TABLE).filter(F.col("is_canceled") == 0)
    index = (F.col("arrival_date_year") * 12 + month_number("arrival_date_month")).cast("int")
    knots = (rows.groupBy("hotel", index.alias("month_index"))
             .agg(F.avg("adr").alias("adr")).filter(F.col("month_index").isNotNull()))
    spans = knots.groupBy("hotel").agg(F.min("month_index").alias("lo"),
                                       F.max("month_index").alias("hi"))
    months = spans.select("hotel", F.explode(F.sequence("lo", "hi")).alias("month_index"))
    series = months.join(knots, ["hotel", "month_index"], "left")
    filled = fill_gaps(series, ["hotel"], "month_index", "adr")
    return filled.select("hotel", F.col("month_index").cast("int"), "adr")


def arrival_date() -> Column:
    """Arrival as a date; null when year, full month name and day name no calendar date."""
    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(F.trim("arrival_date_month")))
    return F.format_string("%04d-%02d-%02d", "arrival_date_year", month, "arrival_date_day_of_month").try_cast("date")


def booking_nightly_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """Rooms, guests and revenue per hotel and night, each kept booking spread over its stay.

    Bookings with the same hotel, arrival and length are added up first, so only
    their sums are repeated for each night.
    """
    kept = load_table(spark, root, TABLE).where("is_canceled = 0").select(
        "hotel", "adr", arrival_date().alias("arrival"), (F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")).alias("nights"),
        sum((F.coalesce(F.col(c), F.lit(0)) for c in ("adults", "children", "babies")), F.lit(0)).alias("guests"))
    stays = (kept.where("arrival is not null and nights > 0").groupBy("hotel", "arrival", "nights")
             .agg(F.count("*").alias("rooms"), F.sum("guests").alias("guests"), F.sum("adr").alias("revenue")))
    nights = F.sequence("arrival", F.date_add("arrival", F.col("nights") - 1))
    return (stays.select("hotel", F.explode(nights).alias("night"), "rooms", "guests", "revenue").groupBy("hotel", "night")
            .agg(*[F.sum(c).alias(c) for c in ("rooms", "guests", "revenue")])
            .withColumn("avg_rate", F.col("revenue") / F.col("rooms")))
