"""Telecom churn jobs over ``subscribers``.

:func:`churn_frame` repairs ``total_charges``; features are the z-scored
numeric columns (mean-imputed) plus one-hot flags of every categorical
column, kept when their correlation with churn is above 0.1. Models are
fitted on a stratified 80/20 split with the preprocessing fitted on the
training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import is_plain_decimal, plain_decimal
from quarry.operators.classify import (
    estimator, fourier_feature_map, rbf_gamma, sized_for_training, with_vector)
from quarry.operators.features import (
    fit_preprocessor, select_by_correlation, target_correlations)
from quarry.operators.metrics import accuracy_kappa, binary_metrics, confusion_counts
from quarry.operators.neighbours import nearest_neighbours, silhouettes
from quarry.operators.ordering import hash_positions, latest_per_key, number_rows, stratified_folds, stratified_split
from quarry.session import ensure_checkpoint_dir, state_dir
from quarry.sources.tables import load_table

TABLE = "subscribers"
NUMERIC = ["tenure", "monthly_charges", "total_charges", "num_admin_tickets",
           "num_tech_tickets", "senior_citizen"]
CATEGORICAL = ["gender", "partner", "dependents", "phone_service", "multiple_lines",
               "internet_service", "online_security", "online_backup", "device_protection",
               "tech_support", "streaming_tv", "streaming_movies", "contract",
               "paperless_billing", "payment_method"]


def churn_frame(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers with ``total_charges`` as a number and ``target`` = 1 for churn Yes."""
    rows = load_table(spark, root, TABLE)
    return (rows.withColumn("total_charges", plain_decimal("total_charges"))
            .withColumn("target", F.when(F.col("churn") == "Yes", 1.0).otherwise(0.0)))


def churn_charges_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Raw total_charges values that are not plain decimals, with counts and zero-tenure counts."""
    rows = load_table(spark, root, TABLE)
    return (rows.filter(~is_plain_decimal("total_charges"))
            .groupBy(F.col("total_charges").alias("raw_value"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("tenure") == 0).alias("zero_tenure")))


def fit_features(train: DataFrame, threshold: float = 0.1):
    """Fit the preprocessor on ``train`` and keep features correlated with the target."""
    prep = fit_preprocessor(train, NUMERIC, CATEGORICAL)
    feats = prep.transform(train, ["target"])
    corr = target_correlations(feats, prep.feature_names, F.col("target"))
    return prep, corr, select_by_correlation(corr, threshold)


def churn_feature_table(spark: SparkSession, root: str, threshold: float = 0.1) -> DataFrame:
    """Features whose absolute correlation with churn is strictly above 0.1."""
    _, corr, kept = fit_features(churn_frame(spark, root), threshold)
    return spark.createDataFrame([(f, float(corr[f])) for f in kept],
                                 "feature string, correlation double")


def split_frame(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Churn frame with a stratified 80/20 ``split`` column (persisted)."""
    rows = churn_frame(spark, root)
    return sized_for_training(stratified_split(rows, "customer_id", "churn", 0.2, seed))


def _prepared(split: DataFrame):
    train = split.filter(F.col("split") == "train")
    prep, _, kept = fit_features(train)
    frame = prep.transform(split, ["customer_id", "churn", "target", "split"])
    return with_vector(frame, kept).withColumnRenamed("target", "label"), kept


def churn_classifier_comparison(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Logistic, RBF-kernel SVM and random forest on a stratified split; test metrics."""
    data, kept = _prepared(split_frame(spark, root, seed))
    data = data.persist()
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    n_train = train.count()
    results = []
    for name in ["logistic", "random_forest"]:
        model = estimator(name, n_train, seed, trees=100).fit(train)
        scored = model.transform(test)
        results.append(binary_metrics(scored, "label", "prediction", 1.0)
                       .select(F.lit(name).alias("model"), "*"))
    gamma = rbf_gamma(train, kept)
    rff = fourier_feature_map(len(kept), 300, gamma, seed)
    # Materialize the mapped features once; the SVM iterates over them.
    mapped = data.withColumn("features", array_to_vector(rff(vector_to_array("features")))) \
        .select("split", "label", "features").persist()
    svm = estimator("rbf_svm", n_train, seed).fit(mapped.filter(F.col("split") == "train"))
    scored = svm.transform(mapped.filter(F.col("split") == "test"))
    results.append(binary_metrics(scored, "label", "prediction", 1.0)
                   .select(F.lit("rbf_svm").alias("model"), "*"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("model", F.col("rows").alias("test_rows"), "accuracy", "precision",
                      "recall", "f1")


C_GRID = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def churn_model_tuning(spark: SparkSession, root: str, seed: int = 42, folds: int = 5) -> DataFrame:
    """Grid search of logistic penalty and C with stratified 5-fold validation; refit the best."""
    split = split_frame(spark, root, seed)
    data, _ = _prepared(split)
    train = stratified_folds(data.filter(F.col("split") == "train"), "customer_id", "churn",
                             folds, seed).persist()
    test = data.filter(F.col("split") == "test")
    n_fit = int(train.count() * (folds - 1) / folds)
    base = estimator("logistic", n_fit)
    settings = [(p, c) for p in ["l1", "l2"] for c in C_GRID]
    grid = []
    for p, c in settings:
        grid.append({base.regParam: 1.0 / (c * n_fit), base.elasticNetParam: 1.0 if p == "l1" else 0.0})
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    cv = CrossValidator(estimator=base, estimatorParamMaps=grid, evaluator=evaluator,
                        numFolds=folds, foldCol="fold", parallelism=4, seed=seed)
    cv_model = cv.fit(train)
    scores = list(cv_model.avgMetrics)
    best_i = min(range(len(settings)),
                 key=lambda i: (-round(scores[i], 12), settings[i][1], settings[i][0] != "l2"))
    p, c = settings[best_i]
    n_train = train.count()
    refit = estimator("logistic", n_train, C=c, penalty=p).fit(train)
    test_acc = binary_metrics(refit.transform(test), "label", "prediction", 1.0) \
        .first()["accuracy"]
    rows = [(p_, c_, float(scores[i]), i == best_i, float(test_acc) if i == best_i else None)
            for i, (p_, c_) in enumerate(settings)]
    return spark.createDataFrame(
        rows, "penalty string, c double, mean_cv_accuracy double, best boolean, "
              "test_accuracy double")


def churn_segments(spark: SparkSession, root: str, ks: range = range(2, 11), seed: int = 42,
                   output: str | None = None) -> DataFrame:
    """k-means segments of all subscribers; k chosen by mean Euclidean silhouette.

    Silhouettes of every k come from one blocked all-pairs distance pass.
    The silhouette of each k is written as headed CSV to ``output``, a new
    folder, by default one of the job's own under the shared state.
    """
    # Every fit reads all rows again and again, so large tables are spread over the cores.
    frame = sized_for_training(churn_frame(spark, root), rows_per_partition=20_000)
    prep, _, kept = fit_features(frame)
    originals = ["tenure", "monthly_charges", "total_charges"]
    frame = frame.select("*", *[F.col(c).alias(f"_orig_{c}") for c in originals])
    data = with_vector(prep.transform(frame, ["customer_id", "churn",
                                              *[f"_orig_{c}" for c in originals]]), kept)
    data = data.withColumn("_x", F.array(*[F.col(f) for f in kept])).persist()
    labelled = data
    with ThreadPoolExecutor(4) as pool:
        models = list(pool.map(lambda k: KMeans(k=k, seed=seed, featuresCol="features", predictionCol=f"_k{k}").fit(data), ks))
    for model in models:
        labelled = model.transform(labelled)
    labelled = labelled.withColumn("_labels", F.array(*[F.col(f"_k{k}").cast("int") for k in ks]))
    labelled = labelled.persist()
    sil = silhouettes(labelled, "customer_id", "_x", "_labels")
    sil_rows = sorted(sil.collect(), key=lambda r: r["labelling"])
    per_k = [(list(ks)[r["labelling"]], r["silhouette"]) for r in sil_rows]
    (spark.createDataFrame(per_k, "k int, silhouette double").write.option("header", True)
     .csv(output or state_dir(spark, "churn-segments")))
    best_k = max(per_k, key=lambda t: (t[1] if t[1] is not None else float("-inf"), -t[0]))[0]
    return (labelled.groupBy(F.col(f"_k{best_k}").cast("int").alias("segment"))
            .agg(F.count("*").alias("size"),
                 F.avg(F.when(F.col("churn") == "Yes", 1.0).otherwise(0.0)).alias("churn_rate"),
                 F.avg("_orig_tenure").alias("avg_tenure"),
                 F.avg("_orig_monthly_charges").alias("avg_monthly_charges"),
                 F.avg("_orig_total_charges").alias("avg_total_charges"))
            .select("segment", F.lit(best_k).alias("k"), "size", "churn_rate", "avg_tenure",
                    "avg_monthly_charges", "avg_total_charges"))


def churn_feature_importance(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Test accuracy lost when each feature is permuted, for a 100-tree forest.

    The permutation pairs test rows through two seeded random orders: the
    row at position i of the first order takes the feature value of the
    row at position i of the second. Positions are computed in hash
    buckets (no single-partition window), and values move by an equi-join.
    """
    data, kept = _prepared(split_frame(spark, root, seed))
    data = data.persist()
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test").select("customer_id", "label", *kept).persist()
    model = estimator("random_forest", 0, seed, trees=100).fit(train)
    base_acc = binary_metrics(model.transform(with_vector(test, kept)), "label", "prediction",
                              1.0).first()["accuracy"]
    first = hash_positions(test.select("customer_id"), "customer_id", seed, name="_pos")
    second = hash_positions(test.select("customer_id"), "customer_id", seed + 1, name="_pos")
    donors = second.join(test, "customer_id")
    receivers = first.join(test, "customer_id")
    rows = []
    for f in kept:
        moved = donors.select("_pos", F.col(f).alias("_shuffled"))
        permuted = (receivers.join(moved, "_pos").drop(f, "_pos")
                    .withColumnRenamed("_shuffled", f))
        acc = binary_metrics(model.transform(with_vector(permuted, kept)), "label",
                             "prediction", 1.0).first()["accuracy"]
        rows.append((f, float(base_acc - acc)))
    out = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def nearest_others(rows: DataFrame, id_col: str, features: str, k: int,
                   known: DataFrame | None = None) -> DataFrame:
    """``(query_id, rank, ref_id, distance)``: the ``k`` nearest other rows of each row.

    ``known`` may hold such neighbours among more rows. What is left of them
    without the missing rows is exact where at least ``k`` stay; only the
    other rows are searched again. Ids must then be unique.
    """
    w = Window.partitionBy("query_id").orderBy("rank")

    def ranked(near: DataFrame) -> DataFrame:
        return (near.filter(F.col("query_id") != F.col("ref_id"))
                .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k))

    if known is None:
        return ranked(nearest_neighbours(rows, rows, id_col, features, k + 1))
    ids = rows.select(F.col(id_col).alias("_id"))
    near = ranked(known.join(ids, F.col("query_id") == F.col("_id"), "left_semi")
                  .join(ids, F.col("ref_id") == F.col("_id"), "left_semi"))
    full = near.filter(F.col("rank") == k).select(F.col("query_id").alias("_id"))
    short = rows.join(full, F.col(id_col) == F.col("_id"), "left_anti")
    if short.isEmpty():
        return near
    again = ranked(nearest_neighbours(short, rows, id_col, features, k + 1))
    return near.join(full, F.col("query_id") == F.col("_id"), "left_semi").unionByName(again)


def smote(train: DataFrame, id_col: str, features: str, minority: DataFrame, k: int,
          synthetic: int, seed: int, minority_rows: int | None = None,
          known: DataFrame | None = None) -> DataFrame:
    """About ``synthetic`` new minority rows between minority rows and their neighbours.

    Each minority row gets ``synthetic // m`` new rows, and rows whose seeded
    hash falls below ``synthetic % m`` one more (m minority rows). A new row
    lies at a hashed uniform gap on the segment to one of the row's ``k``
    nearest minority rows (also chosen by hash), found by the blocked exact
    neighbour search or taken from ``known`` (see :func:`nearest_others`).
    Returns ``(features)`` rows.
    """
    m = minority.count() if minority_rows is None else minority_rows
    if m < 2 or synthetic <= 0:
        return train.sparkSession.createDataFrame([], f"{features} array<double>")
    k = min(k, m - 1)
    near = nearest_others(minority, id_col, features, k, known)
    base, extra = divmod(synthetic, m)
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    copies = F.lit(base) + F.when(F.pmod(h, F.lit(m)) < extra, 1).otherwise(0)
    draws = (minority.select(id_col, F.col(features).alias("_x"),
                             F.explode(F.sequence(F.lit(1), copies)).alias("_j"))
             .filter(copies > 0))
    pick = (F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("_j")), F.lit(k)) + 1)
    gap = (F.pmod(F.xxhash64(F.lit(seed + 2), F.col(id_col), F.col("_j")), F.lit(1 << 30))
           / F.lit(float(1 << 30)))
    refs = minority.select(F.col(id_col).alias("ref_id"), F.col(features).alias("_y"))
    joined = (draws.withColumn("rank", pick.cast("int")).withColumn("_gap", gap)
              .join(near.select(F.col("query_id").alias(id_col), "rank", "ref_id"),
                    [id_col, "rank"])
              .join(refs, "ref_id"))
    return joined.select(F.zip_with("_x", "_y", lambda a, b: a + F.col("_gap") * (b - a))
                         .alias(features))


def churn_cross_validated_smote(spark: SparkSession, root: str, folds: int = 10,
                                repeats: int = 3, k: int = 5, seed: int = 42,
                                parallelism: int = 6) -> DataFrame:
    """Logistic churn model in stratified 10-fold validation repeated 3 times, with SMOTE.

    Features are the churn feature table's (fitted once on all rows). In
    each fold the minority class of the training rows is oversampled with
    SMOTE up to the majority count; the held-out fold is scored as it is.
    Neighbours are searched once among all minority rows, with some to spare
    for those that a fold holds out.
    Folds are independent, so up to ``parallelism`` of them run as
    concurrent Spark jobs. One row per repeat and fold with row counts,
    accuracy and kappa.
    """
    frame = churn_frame(spark, root)
    prep, _, kept = fit_features(frame)
    data = prep.transform(frame, ["customer_id", "target"]).select(
        "customer_id", F.col("target").alias("label"),
        F.array(*[F.col(f).cast("double") for f in kept]).alias("x"))
    for r in range(repeats):
        data = stratified_folds(data, "customer_id", "label", folds, seed + r, f"fold{r}")
    data = sized_for_training(data)
    # Class sizes per repeat and fold in one aggregate.
    sizes = {}
    for r in range(repeats):
        for row in data.groupBy(f"fold{r}", "label").count().collect():
            sizes[(r, row[f"fold{r}"], row["label"])] = row["count"]
    totals = {}
    for (r, _, label), n in sizes.items():
        totals[(r, label)] = totals.get((r, label), 0) + n
    labels = sorted({label for (_, _, label) in sizes})
    overall = {label: totals[(0, label)] for label in labels}
    minority_label = min(overall, key=lambda c: (overall[c], c))
    rare = data.filter(F.col("label") == minority_label)
    # Copies of a subscriber may lie in different folds, so repeated ids are searched fold by fold.
    unique = rare.agg(F.count_distinct("customer_id")).first()[0] == overall[minority_label]
    known = nearest_others(rare, "customer_id", "x", 3 * k).checkpoint() if unique else None

    def run_fold(r: int, f: int) -> tuple:
        held = {label: sizes.get((r, f, label), 0) for label in labels}
        n_min = totals[(r, minority_label)] - held[minority_label]
        n_train = sum(totals[(r, label)] - held[label] for label in labels)
        in_train = F.col(f"fold{r}") != f
        train = data.filter(in_train).select("customer_id", "label", "x")
        test = data.filter(~in_train).select("label", "x")
        minority = train.filter(F.col("label") == minority_label)
        extra = smote(train, "customer_id", "x", minority, k, n_train - 2 * n_min,
                      seed * 1000 + r * folds + f, minority_rows=n_min, known=known)
        extra = extra.select(F.lit(float(minority_label)).alias("label"), "x")
        fitted_on = sized_for_training(
            train.select("label", "x").unionByName(extra)
            .withColumn("features", array_to_vector("x")))
        n_fit = fitted_on.count()
        model = estimator("logistic", n_fit, seed).fit(fitted_on)
        scored = model.transform(test.withColumn("features", array_to_vector("x")))
        accuracy, kappa = accuracy_kappa(confusion_counts(scored, "label", "prediction"))
        fitted_on.unpersist()
        return (r + 1, f + 1, n_train, n_fit - n_train, sum(held.values()), accuracy, kappa)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        rows = list(pool.map(lambda rf: run_fold(*rf),
                             [(r, f) for r in range(repeats) for f in range(folds)]))
    return spark.createDataFrame(
        sorted(rows), "repeat int, fold int, train_rows long, synthetic_rows long, "
                      "test_rows long, accuracy double, kappa double")


def churn_risk_scores(spark: SparkSession, root: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Every subscriber's risk of leaving, from a logistic model that never saw the subscriber.

    Features are fitted and selected anew on the other folds, so nothing of a
    subscriber reaches its own model. ``rank`` 1 has the highest risk, ``decile``
    cuts the ranking into tenths, and ``lift`` compares the churners in a tenth
    with those among all. A subscriber stored more than once counts once.
    """
    ensure_checkpoint_dir(spark)
    one_each = latest_per_key(churn_frame(spark, root), ["customer_id"], [])
    data = stratified_folds(one_each, "customer_id", "target", folds, seed).checkpoint()

    def score(fold: int) -> DataFrame:
        train, held_out = data.where(F.col("fold") != fold), data.where(F.col("fold") == fold)
        own = ["customer_id", "target"]
        prep, _, kept = fit_features(train)
        rate, rows = train.agg(F.avg("target"), F.count("*")).first()
        if not kept or rate in (None, 0.0, 1.0):
            # Nothing tells subscribers apart: all have the share of churners.
            return held_out.select(*own, F.lit(rate or 0.0).alias("probability"))
        ready = sized_for_training(with_vector(prep.transform(train, own), kept).withColumnRenamed("target", "label"), rows)
        model = estimator("logistic", rows, seed).fit(ready)
        ready.unpersist()
        scored = model.transform(with_vector(prep.transform(held_out, own), kept))
        return scored.select(*own, vector_to_array("probability")[1].alias("probability"))

    with ThreadPoolExecutor(folds) as pool:
        scored = reduce(DataFrame.unionByName, pool.map(score, range(folds))).checkpoint()
    n, churners = scored.agg(F.count("*"), F.sum("target")).first()
    ranked = number_rows(scored.withColumn("safety", -F.col("probability")), ["safety", "customer_id"], "rank")
    ranked = ranked.withColumn("decile", (F.floor(10 * (F.col("rank") - 1) / F.lit(max(n, 1))) + 1).cast("int"))
    lifts = ranked.groupBy("decile").agg((F.avg("target") / F.lit(churners / n if churners else None).cast("double")).alias("lift"))
    return ranked.join(F.broadcast(lifts), "decile").select("customer_id", "probability", "rank", "decile", "lift")
