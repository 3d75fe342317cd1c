"""Incremental call jobs: a keyed upsert by ``loaded_at`` and a streaming KPI table.

Both keep their state under a folder on the shared file system (by default
under ``spark.checkpoint.dir``) so that a stopped job resumes where it
left off and a rerun changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.ordering import latest_per_key
from quarry.plans.calls import RAW_COLUMNS, TABLE, kpi_aggregates, typed_calls
from quarry.session import state_dir
from quarry.sources.tables import load_table, table_path
from quarry.streaming.store import (
    batch_path, committed_rows, read_commits, write_batch)

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _ts_text(c) -> F.Column:
    return F.date_format(c, TS_FORMAT)


def loaded_at_cuts(source: DataFrame, batches: int, ts_col: str = "loaded_at") -> list[str]:
    """Upper bounds of about ``batches`` batches of equal size, as timestamp text.

    One aggregate pass (approximate quantiles and the maximum); only the
    cut points reach the driver.
    """
    micros = F.unix_micros(F.col(ts_col).cast("timestamp"))
    probs = [i / batches for i in range(1, batches)]
    row = source.agg(F.percentile_approx(micros, probs, 10000).alias("q"),
                     F.max(micros).alias("hi")).first()
    if row["hi"] is None:
        return []
    cuts = sorted(set([int(v) for v in (row["q"] or [])] + [int(row["hi"])]))
    spark = source.sparkSession
    texts = spark.createDataFrame([(c,) for c in cuts], "m long") \
        .select(_ts_text(F.timestamp_micros("m").cast("timestamp_ntz")).alias("t")).collect()
    return sorted(r["t"] for r in texts)


def upsert_by_loaded_at(spark: SparkSession, source: DataFrame, store: str, cuts: list[str],
                        key: str = "call_id", ts_col: str = "loaded_at") -> DataFrame:
    """Merge ``source`` into the keyed table at ``store`` in batches ending at ``cuts``.

    The store records the highest ``loaded_at`` merged, and a restart
    continues after it. Rows at or below it that the table lacks, such as a
    delivery that comes late, are merged first; a rerun finds none. Each
    batch keeps the latest row per key; the table keeps the latest over batches.
    """
    done = max((c["high"] for c in read_commits(spark, store)), default=None)
    if done is not None:
        merged = committed_rows(spark, store).select(key, ts_col)
        before = source.filter(F.col(ts_col) <= F.lit(done).cast("timestamp_ntz"))
        late = latest_per_key(before, [key], [F.col(ts_col)]).join(merged, [key, ts_col], "left_anti").select(*source.columns)
        if not late.isEmpty():
            write_batch(spark, store, f"late-{uuid.uuid4().hex}", late, None, done)
    low = done
    for high in sorted(cuts):
        if done is not None and high <= done:
            continue
        ts = F.col(ts_col)
        cond = ts <= F.lit(high).cast("timestamp_ntz")
        if low is not None:
            cond = cond & (ts > F.lit(low).cast("timestamp_ntz"))
        batch = latest_per_key(source.filter(cond), [key], [F.col(ts_col)])
        write_batch(spark, store, high, batch, low, high)
        low = high
    return read_keyed_calls(spark, store, source.schema, key, ts_col)


def read_keyed_calls(spark: SparkSession, store: str, schema: StructType,
                     key: str = "call_id", ts_col: str = "loaded_at") -> DataFrame:
    """The keyed table at ``store``: latest committed row per key."""
    rows = committed_rows(spark, store)
    if rows is None:
        return spark.createDataFrame([], schema)
    return latest_per_key(rows, [key], [F.col(ts_col)]).select(*schema.fieldNames())


def call_incremental_upsert(spark: SparkSession, root: str, store: str | None = None,
                            batches: int = 8) -> DataFrame:
    """Merge call records into a table keyed by ``call_id`` in ``loaded_at`` batches.

    The final table holds, per ``call_id``, the row with the latest
    ``loaded_at``; it equals one pass over the whole input whatever the
    batch plan, number of runs or restarts.
    """
    source = load_table(spark, root, TABLE)
    store = store or state_dir(spark, "call_incremental_upsert")
    table = upsert_by_loaded_at(spark, source, store, loaded_at_cuts(source, batches))
    # Arrival times are zone-less in the files; the table reports them as
    # session-zone timestamps (UTC in the default session).
    return table.withColumn("loaded_at", F.col("loaded_at").cast("timestamp"))


# ---------------------------------------------------------------- streaming KPIs

STREAM_KEY = ["agent", "call_date"]


def merge_calls(spark: SparkSession, store: str, name: str, batch: DataFrame) -> None:
    """Add the calls of ``batch`` that the store lacks and renew the KPIs of their agents' days.

    New calls go to ``<store>/calls/<name>`` and the changed groups to
    ``<store>/batches/<name>``; both count once the batch is committed, and a
    batch that was committed before is passed over.
    """
    if name in {c["batch"] for c in read_commits(spark, store)}:
        return
    known = committed_rows(spark, store, "calls")
    new = batch.select(*RAW_COLUMNS).dropDuplicates(["call_id"])
    if known is not None:
        new = new.join(known.select(F.col("call_id").alias("known_id")), F.col("call_id").eqNullSafe(F.col("known_id")), "left_anti")
    path = batch_path(store, name, "calls")
    new.write.mode("overwrite").parquet(path)
    new = spark.read.parquet(path)
    calls = new if known is None else known.unionByName(new)
    touched = new.select(F.col("agent").alias("own_agent"), F.col("call_date").alias("own_date")).distinct()
    calls = calls.join(touched, F.col("agent").eqNullSafe(F.col("own_agent"))
                       & F.col("call_date").eqNullSafe(F.col("own_date")), "left_semi")
    kpis = typed_calls(calls).groupBy(*STREAM_KEY).agg(F.count("*").alias("calls"), *kpi_aggregates())
    write_batch(spark, store, name, kpis.withColumn("_batch", F.lit(name)), None, name)


def run_call_kpi_stream(spark: SparkSession, source: str, store: str, files_per_trigger: int = 64) -> DataFrame:
    """Run the KPI stream over the Parquet file or folder ``source`` until caught up.

    Uses an available-now trigger: every file present is processed in
    micro-batches of ``files_per_trigger`` files, then the query stops. The
    streaming checkpoint, the calls seen and the KPIs live under ``store``, so
    running again later processes only new files. No call is too late: files
    may come in any order, and a call that comes twice counts once.
    """
    # A plain path must be a folder for a stream; a pattern that matches only this path may be a file as well.
    pattern = f"{source[:-1]}[{source[-1]}]"
    stream = (spark.readStream.schema(spark.read.parquet(source).schema)
              .option("maxFilesPerTrigger", files_per_trigger).parquet(pattern))
    query = (stream.writeStream.foreachBatch(lambda batch, number: merge_calls(spark, store, f"{number:012d}", batch))
             .option("checkpointLocation", f"{store}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_call_kpis(spark, store)


def read_call_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The current KPI table kept by :func:`run_call_kpi_stream` at ``store``."""
    rows = committed_rows(spark, store)
    columns = [*STREAM_KEY, "calls", "answered", "not_answered", "resolved", "not_resolved",
               "avg_speed_of_answer_s", "avg_talk_duration_s", "avg_satisfaction_rating"]
    if rows is None:
        raise ValueError(f"no committed KPI batches under {store}")
    return latest_per_key(rows, STREAM_KEY, [F.col("_batch")]).select(*columns)


def call_kpi_stream(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Per-agent daily call KPIs, maintained by a stream over the call records."""
    store = store or state_dir(spark, "call_kpi_stream")
    return run_call_kpi_stream(spark, table_path(root, TABLE), store)


# ---------------------------------------------------------------- reference SQL

# The keyed table after all batches, as one DuckDB query over agent_calls.
CALL_INCREMENTAL_UPSERT_SQL = """
SELECT call_id, agent, call_date, call_time, topic, answered, resolved, speed_of_answer_s,
       avg_talk_duration, satisfaction_rating, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY loaded_at DESC) AS rn
      FROM agent_calls)
WHERE rn = 1
"""

# The KPI table after the whole stream, as one DuckDB query over agent_calls.
CALL_KPI_STREAM_SQL = """
WITH calls AS (SELECT DISTINCT * FROM agent_calls),
typed AS (
  SELECT agent, call_date,
    coalesce(upper(trim(answered)) = 'Y', false) AS a,
    coalesce(upper(trim(resolved)) = 'Y', false) AS r,
    coalesce(speed_of_answer_s, 0) AS speed,
    coalesce(CASE WHEN regexp_full_match(avg_talk_duration, '[0-9]{2}:[0-5][0-9]:[0-5][0-9]')
      THEN CAST(split_part(avg_talk_duration, ':', 1) AS BIGINT) * 3600
         + CAST(split_part(avg_talk_duration, ':', 2) AS BIGINT) * 60
         + CAST(split_part(avg_talk_duration, ':', 3) AS BIGINT) END, 0) AS talk,
    satisfaction_rating AS rating
  FROM calls)
SELECT agent, call_date, CAST(count(*) AS BIGINT) AS calls,
  CAST(count(*) FILTER (WHERE a) AS BIGINT) AS answered,
  CAST(count(*) FILTER (WHERE NOT a) AS BIGINT) AS not_answered,
  CAST(count(*) FILTER (WHERE r) AS BIGINT) AS resolved,
  CAST(count(*) FILTER (WHERE NOT r) AS BIGINT) AS not_resolved,
  avg(speed) AS avg_speed_of_answer_s,
  avg(talk) AS avg_talk_duration_s,
  avg(rating) AS avg_satisfaction_rating
FROM typed
GROUP BY agent, call_date
"""
