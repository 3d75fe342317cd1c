"""Quality rules for documents: text statistics and robust outliers among them.

Fixed rules reject very short and self-repeating texts. The rest are judged
against their own language and source: a minimum-covariance-determinant estimate
describes the densest three quarters of each group's statistics, and documents
too far from it by Mahalanobis distance are rejected. Every group's estimate is
drawn towards that of its language, and every language's towards the corpus, the
less the more documents it has. All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.joins import broadcast_if_small
from quarry.session import ensure_checkpoint_dir
from quarry.sources.tables import load_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Share of a group that the estimate describes.
CORE_SHARE = 0.75
# The estimate that a group or language is drawn to weighs as much as this many documents.
PRIOR_DOCUMENTS = 10.0
# Squared distance, in units where the median of a clean group is that of a chi-squared variable.
MAX_DISTANCE = 40.0
CHI_SQUARED_MEDIAN = 2.366
# Smallest standard deviation of a statistic, so that constant ones do not turn trifles into outliers.
MIN_DEVIATION = 0.25
# A group is settled when a step lowers its log determinant by less than this.
SETTLED = 0.01

STATISTICS = ("symbol_rate", "word_length", "capital_rate")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of each whole text in a struct ``counts``; a null text has no words.

    Windows of five words are compared by sorted hashes that carry their place
    in the low bits, and equal hashes are confirmed on the words.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.struct("*").alias("row"), text.alias("text"),
                       F.array_remove(F.split(text, SPACE), "").alias("words"),
                       F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("words")
    low = F.expr("shiftleft(1L, cast(ceil(log2(size(words) + 1)) as int)) - 1")
    windows = F.transform(F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(
        *[F.get("words", i + k) for k in range(WINDOW)]).bitwiseAND(F.bitwise_not(F.col("low"))).bitwiseOR(i.cast("long")))
    coded = base.withColumn("low", low).withColumn("codes", F.when(n > WINDOW, F.sort_array(windows)))

    def place(i: Column) -> Column:
        return F.get("codes", i).bitwiseAND(F.col("low")).cast("int")

    def same(i: Column) -> Column:
        equal = F.get("codes", i).bitwiseXOR(F.get("codes", i - 1)).between(F.lit(0), F.col("low"))
        return equal & (F.slice("words", place(i) + 1, WINDOW) == F.slice("words", place(i - 1) + 1, WINDOW))

    pairs = F.filter(F.sequence(F.lit(1), F.size("codes") - 1), same)
    starts = F.sort_array(F.array_distinct(F.flatten(F.transform(pairs, lambda i: F.array(place(i - 1), place(i))))))
    repeated = F.when(F.size("codes") > 1, starts)
    covered = F.aggregate("repeated", F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end")), lambda done, at: F.struct(
        (done["sum"] + at + WINDOW - F.greatest(at, done["end"])).alias("sum"), (at + WINDOW).alias("end")))["sum"]
    return coded.withColumn("repeated", repeated).select("row", F.struct(
        n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        F.length(F.regexp_replace("text", r"[^\p{Ll}]+", "")).cast("long").alias("n_small")).alias("counts"))


def _distance(group: str) -> Column:
    """Squared Mahalanobis distance from the centre and covariance in struct ``group``.

    The lower triangle L with L L' = covariance is written out term by term;
    z solves L z = x - centre, so the distance is z'z.
    """
    low: dict[tuple[int, int], Column] = {}
    z: list[Column] = []
    for i, name in enumerate(STATISTICS):
        for j in range(i + 1):
            rest = F.col(f"{group}.c{j}{i}")
            for k in range(j):
                rest = rest - low[i, k] * low[j, k]
            low[i, j] = F.sqrt(rest) if i == j else rest / low[j, j]
        gap = F.col(name) - F.col(f"{group}.m{i}")
        for k in range(i):
            gap = gap - low[i, k] * z[k]
        z.append(gap / low[i, i])
    return sum((v * v for v in z[1:]), z[0] * z[0])


def _determinant() -> Column:
    c = {(i, j): F.col(f"estimate.c{min(i, j)}{max(i, j)}") for i in range(3) for j in range(3)}
    return (c[0, 0] * (c[1, 1] * c[2, 2] - c[1, 2] * c[1, 2]) - c[0, 1] * (c[0, 1] * c[2, 2] - c[1, 2] * c[0, 2])
            + c[0, 2] * (c[0, 1] * c[1, 2] - c[1, 1] * c[0, 2]))


def _drawn(own: Column, other: Column, n: Column) -> Column:
    return (n * own + PRIOR_DOCUMENTS * other) / (n + PRIOR_DOCUMENTS)


def _steadied(estimate: DataFrame) -> DataFrame:
    """(lang, source, n, estimate): means and covariances drawn towards the language's, and those towards the corpus's.

    A wider estimate is the average of the narrower ones by their documents.
    """
    parts = estimate.schema["estimate"].dataType.names
    average = [(F.sum(F.col("n") * F.col(f"estimate.{c}")) / F.sum("n")).alias(c) for c in parts]
    corpus = estimate.agg(*average).first()
    languages = (estimate.groupBy("lang").agg(*average, F.sum("n").alias("held"))
                 .select("lang", F.struct(*[_drawn(F.col(c), F.lit(corpus[c]), F.col("held")).alias(c) for c in parts]).alias("wider")))
    drawn = F.struct(*[_drawn(F.col(f"estimate.{c}"), F.col(f"wider.{c}"), F.col("n")).alias(c) for c in parts])
    return estimate.join(broadcast_if_small(languages), "lang").select("lang", "source", "n", drawn.alias("estimate"))


def robust_distances(rows: DataFrame) -> DataFrame:
    """``rows`` with ``distance``: squared distance of STATISTICS from the core of their language and source.

    Starts from medians and median deviations, then alternates between the
    covariance of the closest CORE_SHARE of each group and the distances it
    gives. Each step lowers the determinant, so the loop ends when no group's
    falls any more. Groups are summed before they are shuffled, and their
    estimates are broadcast while they are few.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    keys = ["lang", "source"]

    def with_groups(groups: DataFrame) -> DataFrame:
        return rows.join(broadcast_if_small(groups.checkpoint()), keys)

    rows = with_groups(rows.groupBy(*keys).agg(F.struct(*[F.percentile_approx(c, 0.5).alias(c) for c in STATISTICS]).alias("middle")))
    rows = with_groups(rows.groupBy(*keys).agg(F.struct(*[
        F.percentile_approx(F.abs(F.col(c) - F.col(f"middle.{c}")), 0.5).alias(c) for c in STATISTICS]).alias("spread")))
    rows = rows.withColumn("distance", sum(
        (F.pow((F.col(c) - F.col(f"middle.{c}")) / (F.col(f"spread.{c}") + MIN_DEVIATION), 2) for c in STATISTICS), F.lit(0.0)))
    rows = rows.drop("middle", "spread").checkpoint()
    before = None
    while True:
        limit = rows.groupBy(*keys).agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit"))
        numbers = range(len(STATISTICS))
        floor = MIN_DEVIATION ** 2
        estimate = with_groups(limit).where("distance <= limit").groupBy(*keys).agg(F.count("*").alias("n"), F.struct(
            *[F.avg(STATISTICS[i]).alias(f"m{i}") for i in numbers],
            *[(F.covar_pop(STATISTICS[i], STATISTICS[j]) + F.lit(floor if i == j else 0.0)).alias(f"c{i}{j}")
              for i in numbers for j in numbers if i <= j]).alias("estimate"))
        estimate = estimate.withColumn("size", F.log(_determinant())).checkpoint()
        settled = before is not None and estimate.join(before.select(*keys, F.col("size").alias("old")), keys).where(
            F.col("old") - F.col("size") > SETTLED).isEmpty()
        lines = _steadied(estimate) if settled else estimate.drop("n", "size")
        rows = rows.drop("distance")
        rows = with_groups(lines).withColumn("distance", _distance("estimate")).drop("estimate").checkpoint()
        if settled:
            break
        before = estimate
    # Groups with long tails are measured by their own median, the more so the more documents they have.
    rows = with_groups(rows.groupBy(*keys).agg(F.percentile_approx("distance", 0.5, 1000).alias("middle")))
    scale = F.pow(F.greatest(F.lit(1.0), F.col("middle") / CHI_SQUARED_MEDIAN), F.col("n") / (F.col("n") + PRIOR_DOCUMENTS))
    return rows.withColumn("distance", F.col("distance") / scale).drop("middle", "n")


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source") -> DataFrame:
    """Counts and verdict of each document.

    ``base_failed``: fewer than MIN_WORDS words, or more than
    MAX_REPEAT_PERCENT of the words in repeated five-word windows. ``kept`` is
    false for these and for outliers of their language and source (nulls form a
    group of their own). Rows that repeat an id are judged one by one.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = (text_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                                        F.coalesce(F.col(lang_col), F.lit("")).alias("lang"),
                                        F.coalesce(F.col(source_col), F.lit("")).alias("source")))
            .select("row.id", "row.lang", "row.source", "counts.*"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    # Counts are smoothed, so that a short text's chance capitals weigh little. Capitals are counted among letters
    # that have case, so that in scripts without capitals the length of a text plays no part.
    rows = rows.withColumns({
        "base_failed": failed,
        "symbol_rate": F.log((F.col("n_symbols") + 2) / (F.col("word_chars") + 200)),
        "word_length": F.log((F.col("word_chars") + 50) / (F.col("n_words") + 10)),
        "capital_rate": F.log((F.col("n_capitals") + 5) / (F.col("n_capitals") + F.col("n_small") + 200))}).checkpoint()
    passed = rows.where(~F.col("base_failed"))
    judged = robust_distances(passed).withColumn("kept", F.col("distance") <= MAX_DISTANCE)
    rest = rows.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return judged.unionByName(rest).select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "distance")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and quality verdict of every text in ``documents``."""
    return judge_documents(load_table(spark, root, "documents"))
