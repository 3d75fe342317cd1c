"""Call-centre jobs over ``agent_calls``.

Raw call records arrive with repeated deliveries, loose Y/N flags, missing
or malformed durations and late rows. These jobs type the records once
(:func:`typed_calls`) and build KPI reports per agent and calendar grain,
per topic and per hour, plus validation and distribution reports.

Shape of every report: one shuffle to drop repeated deliveries by
``call_id`` (a high-cardinality key), then partial aggregation on the map
side before the shuffle on the report key, so a dominant agent costs one
pre-aggregated row per map task, not a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import (
    clock_hour, hms_seconds, is_hms, is_yes, iso_week_label, month_label,
    normalized_flag, quarter_label, sunday_week)
from quarry.operators.features import rescale
from quarry.session import ensure_checkpoint_dir, state_dir
from quarry.sources.tables import load_table

TABLE = "agent_calls"

KPI_COLUMNS = ["answered", "not_answered", "resolved", "not_resolved",
               "avg_speed_of_answer_s", "avg_talk_duration_s", "avg_satisfaction_rating"]


def distinct_calls(raw: DataFrame) -> DataFrame:
    """One row per ``call_id``.

    Repeated deliveries are exact copies, so a hash distinct over the
    projected columns (partial on the map side) is the same as keeping one
    row per ``call_id`` and avoids a sort-based first() aggregate.
    """
    return raw.distinct()


def typed_calls(raw: DataFrame) -> DataFrame:
    """Normalised flags and numeric measures, one row per input row.

    Missing speed and malformed or missing talk time count as 0 (the
    report convention); the rating stays null when absent.
    """
    return raw.select(
        "call_id", "agent", "call_date", "call_time", "topic",
        is_yes("answered").alias("is_answered"),
        is_yes("resolved").alias("is_resolved"),
        F.coalesce(F.col("speed_of_answer_s"), F.lit(0.0)).alias("speed_s"),
        F.coalesce(hms_seconds("avg_talk_duration"), F.lit(0)).alias("talk_s"),
        F.col("satisfaction_rating").alias("rating"),
        clock_hour("call_time").alias("hour"),
    )


def kpi_aggregates() -> list[Column]:
    """Answered/resolved counts and the three means of the KPI reports."""
    answered = F.col("is_answered")
    resolved = F.col("is_resolved")
    return [
        F.count_if(answered).alias("answered"),
        F.count_if(~answered).alias("not_answered"),
        F.count_if(resolved).alias("resolved"),
        F.count_if(~resolved).alias("not_resolved"),
        F.avg("speed_s").alias("avg_speed_of_answer_s"),
        F.avg("talk_s").alias("avg_talk_duration_s"),
        F.avg("rating").alias("avg_satisfaction_rating"),
    ]


RAW_COLUMNS = ["call_id", "agent", "call_date", "call_time", "topic", "answered", "resolved",
               "speed_of_answer_s", "avg_talk_duration", "satisfaction_rating"]


def _calls(spark: SparkSession, root: str) -> DataFrame:
    # Copies of a call are identical, so dropping the arrival time before the
    # distinct keeps one row per call and shuffles one column less.
    return typed_calls(distinct_calls(load_table(spark, root, TABLE).select(*RAW_COLUMNS)))


# ---------------------------------------------------------------- reports

GRAINS = ("overall", "month", "week", "weekday", "hour")


def agent_kpis(calls: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Per-agent KPIs for several calendar grains in one scan and one shuffle.

    Each call is expanded into one (grain, period) row per grain, the way a
    grouping-sets plan would, and all grains aggregate together. Calls
    without a valid clock time are left out of the hour grain only.
    """
    period_of = {
        "overall": F.lit(None).cast("string"),
        "month": F.date_format("call_date", "MMM"),
        "week": sunday_week("call_date").cast("string"),
        "weekday": F.date_format("call_date", "EEE"),
        "hour": F.col("hour").cast("string"),
    }
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_of[g].alias("period"))
                        for g in grains])
    expanded = (calls.select("*", F.inline(periods))
                .filter((F.col("grain") != "hour") | F.col("period").isNotNull()))
    return (expanded.groupBy("grain", "agent", "period").agg(*kpi_aggregates())
            .select("grain", "agent", "period", *KPI_COLUMNS))


def write_report(report: DataFrame, path: str, partition_col: str = "grain") -> None:
    """Write a report as headed CSV, one folder per value of ``partition_col``."""
    (report.write.partitionBy(partition_col)
     .option("header", True).csv(path))


def call_center_report(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Raw calls to per-agent KPIs overall and by month, week, weekday and hour.

    The report is also written as headed CSV to ``output``, a new folder, by
    default one of the job's own under the shared state.
    """
    ensure_checkpoint_dir(spark)
    report = agent_kpis(_calls(spark, root)).checkpoint()
    write_report(report, output or state_dir(spark, "call-report"))
    return report


def _with_ratios(df: DataFrame, answered_total: Column, resolved_total: Column) -> DataFrame:
    return (df.withColumn("unanswer_ratio", F.try_divide(F.col("not_answered"), answered_total))
            .withColumn("unresolved_ratio", F.try_divide(F.col("not_resolved"), resolved_total)))


def call_topic_report(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per topic with unanswered and unresolved ratios."""
    by_topic = _calls(spark, root).groupBy("topic").agg(*kpi_aggregates())
    return _with_ratios(by_topic,
                        F.col("answered") + F.col("not_answered"),
                        F.col("resolved") + F.col("not_resolved"))


def call_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """KPIs per hour of day (calls without a time left out), with ratios."""
    by_hour = (_calls(spark, root).filter(F.col("hour").isNotNull())
               .groupBy("hour").agg(*kpi_aggregates(), F.count("*").alias("_calls")))
    return _with_ratios(by_hour, F.col("_calls"), F.col("_calls")).drop("_calls")


def call_hourly_chart(spark: SparkSession, root: str, low: float = 0.1, high: float = 0.3) -> DataFrame:
    """Unanswered and unresolved ratios and the mean rating per hour, the rating rescaled to the ratios' range.

    One row per hour and series: ``unanswered``, ``unresolved`` and ``scaled_satisfaction``.
    """
    ensure_checkpoint_dir(spark)
    report = call_hourly_report(spark, root).checkpoint()
    series = {"unanswered": F.col("unanswer_ratio"), "unresolved": F.col("unresolved_ratio"),
              "scaled_satisfaction": rescale(report, "avg_satisfaction_rating", low, high)}
    return report.select("hour", F.inline(F.array(
        *[F.struct(F.lit(name).alias("series"), value.alias("value")) for name, value in series.items()])))


def agent_top_hours(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """For each agent, the ``n`` hours of day with the most answered calls.

    The window runs over the (agent, hour) aggregate, at most 24 rows per
    agent, so a dominant agent does not create a large window partition.
    """
    counts = (_calls(spark, root)
              .filter(F.col("is_answered") & F.col("hour").isNotNull())
              .groupBy("agent", "hour").agg(F.count("*").alias("answered")))
    w = Window.partitionBy("agent").orderBy(F.desc("answered"), F.asc("hour"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("agent", "rank", "hour", "answered"))


def call_rating_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Calls per agent and rating, with the rating's share of the agent's rated calls."""
    counts = (_calls(spark, root).filter(F.col("rating").isNotNull())
              .groupBy("agent", "rating").agg(F.count("*").alias("n")))
    w = Window.partitionBy("agent")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w))


def agent_talk_quantiles_approx(spark: SparkSession, root: str,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate talk-time quartiles and 95th percentile per agent.

    ``percentile_approx`` keeps a mergeable sketch per agent, so the
    aggregate is partial on the map side and memory stays bounded for a
    dominant agent; relative rank error is about ``1/accuracy``.
    """
    raw = distinct_calls(load_table(spark, root, TABLE).select("call_id", "agent", "answered", "avg_talk_duration"))
    talk = (raw.select("agent", is_yes("answered").alias("is_answered"),
                       hms_seconds("avg_talk_duration").cast("double").alias("talk_s"))
            .filter(F.col("is_answered") & F.col("talk_s").isNotNull()))
    q = F.percentile_approx("talk_s", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (talk.groupBy("agent").agg(F.count("*").alias("n"), q.alias("q"))
            .select("agent", "n", *[F.col("q")[i].alias(name) for i, name in
                                    enumerate(["q25", "q50", "q75", "q95"])]))


def call_period_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct calls per ISO-week, month, quarter and year label of call_date."""
    calls = distinct_calls(load_table(spark, root, TABLE).select("call_id", "call_date"))
    labels = F.array(
        F.struct(F.lit("week").alias("kind"), iso_week_label("call_date").alias("label")),
        F.struct(F.lit("month").alias("kind"), month_label("call_date").alias("label")),
        F.struct(F.lit("quarter").alias("kind"), quarter_label("call_date").alias("label")),
        F.struct(F.lit("year").alias("kind"), F.year("call_date").cast("string").alias("label")),
    )
    return (calls.select(F.inline(labels)).groupBy("kind", "label")
            .agg(F.count("*").alias("calls")))


def call_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw values that fail to convert, per column, with row counts.

    Every delivered row counts (copies included); null values are not failures.
    """
    raw = load_table(spark, root, TABLE)
    checks = F.array(
        F.struct(F.lit("call_time").alias("column"), F.col("call_time").alias("raw_value"),
                 is_hms("call_time", clock=True).alias("ok")),
        F.struct(F.lit("avg_talk_duration").alias("column"),
                 F.col("avg_talk_duration").alias("raw_value"),
                 is_hms("avg_talk_duration").alias("ok")),
        F.struct(F.lit("answered").alias("column"), F.col("answered").alias("raw_value"),
                 F.col("answered").isin("Y", "N").alias("ok")),
        F.struct(F.lit("resolved").alias("column"), F.col("resolved").alias("raw_value"),
                 F.col("resolved").isin("Y", "N").alias("ok")),
    )
    return (raw.select(F.inline(checks))
            .filter(F.col("raw_value").isNotNull() & ~F.col("ok"))
            .groupBy("column", "raw_value").agg(F.count("*").alias("n")))


# ---------------------------------------------------------------- validation

def validate_calls(raw: DataFrame) -> DataFrame:
    """Type every delivered row and name the first failing check.

    Checks, in order: answered and resolved must read Y or N after trimming
    and upper-casing; call_time must be a valid clock time; an answered call
    needs a valid talk duration and a rating within 1-5 when one is given.
    """
    answered = normalized_flag("answered")
    resolved = normalized_flag("resolved")
    is_answered = F.coalesce(answered == "Y", F.lit(False))
    talk_s = hms_seconds("avg_talk_duration")
    rating = F.col("satisfaction_rating")
    reason = (F.when(~F.coalesce(answered.isin("Y", "N"), F.lit(False)), "answered")
              .when(~F.coalesce(resolved.isin("Y", "N"), F.lit(False)), "resolved")
              .when(~F.coalesce(is_hms("call_time", clock=True), F.lit(False)), "call_time")
              .when(is_answered & talk_s.isNull(), "talk_duration")
              .when(is_answered & rating.isNotNull() & ~rating.between(1, 5), "rating"))
    call_ts = F.try_to_timestamp(
        F.concat(F.date_format("call_date", "yyyy-MM-dd"), F.lit(" "), F.col("call_time")),
        F.lit("yyyy-MM-dd HH:mm:ss"))
    return raw.select(
        "call_id",
        F.when(is_hms("call_time", clock=True), call_ts).alias("call_ts"),
        answered.alias("answered"),
        talk_s.alias("talk_s"),
        reason.alias("reason"),
        "agent", "topic", resolved.alias("resolved"),
        F.col("speed_of_answer_s"), rating.alias("satisfaction_rating"), "loaded_at",
    )


VALIDATION_COLUMNS = ["call_id", "call_ts", "answered", "talk_s", "reason"]


def call_ingest_validation(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load raw calls, keep valid typed rows and quarantine the rest with a reason.

    Good rows go to ``<output>/calls`` as Parquet and bad rows with their
    reason to ``<output>/quarantine``. ``output`` is a new folder, by default
    one of the job's own under the shared state.
    """
    output = output or state_dir(spark, "checked-calls")
    checked = validate_calls(load_table(spark, root, TABLE))
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(f"{output}/calls")
    checked.filter(F.col("reason").isNotNull()).write.parquet(f"{output}/quarantine")
    return checked.select(*VALIDATION_COLUMNS)


def calls_in_progress(calls: DataFrame) -> DataFrame:
    """Most calls at one moment and the mean load, per date and hour in which any call runs.

    ``calls`` has ``call_date``, ``start_s`` (second of that day) and ``talk_s``. A
    call is cut at full hours, and starts and ends are counted per second before
    they are put in order, so an hour never sorts more than 3,601 rows.
    """
    hours = F.sequence(F.floor(F.col("start_s") / 3600), F.floor((F.col("start_s") + F.col("talk_s") - 1) / 3600))
    pieces = calls.where("talk_s > 0").select("call_date", "start_s", "talk_s", F.explode(hours).alias("h")).select(
        F.date_add("call_date", F.floor(F.col("h") / 24).cast("int")).alias("day"), (F.col("h") % 24).cast("int").alias("hour"),
        F.greatest(F.col("start_s") - F.col("h") * 3600, F.lit(0)).alias("begin"),
        F.least(F.col("start_s") + F.col("talk_s") - F.col("h") * 3600, F.lit(3600)).alias("end"))
    changes = F.array(F.struct(F.col("begin").alias("second"), F.lit(1).alias("change"), (F.col("end") - F.col("begin")).alias("load")),
                      F.struct(F.col("end").alias("second"), F.lit(-1).alias("change"), F.lit(0).alias("load")))
    per_second = pieces.select("day", "hour", F.inline(changes)).groupBy("day", "hour", "second").agg(
        F.sum("change").alias("change"), F.sum("load").alias("load"))
    so_far = Window.partitionBy("day", "hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    return (per_second.withColumn("running", F.sum("change").over(so_far)).groupBy("day", "hour")
            .agg(F.max("running").alias("peak"), (F.sum("load") / 3600).alias("mean_load")))


def call_staffing_load(spark: SparkSession, root: str) -> DataFrame:
    """How many agents each hour needs: answered calls in progress at the same time.

    Calls without a valid time or duration are left out; a call that ends at the
    second another one starts does not overlap it.
    """
    raw = load_table(spark, root, TABLE).where(is_yes("answered"))
    timed = raw.select("call_id", "call_date", hms_seconds("call_time", clock=True).alias("start_s"),
                       hms_seconds("avg_talk_duration").alias("talk_s"))
    return calls_in_progress(timed.where("start_s is not null and talk_s is not null").distinct())
