"""Feature-vector checks and model fitting over ``samples``.

Valid samples have a 12-element feature array of finite values. Statistics
are computed with one distributed aggregation each; only model parameters
(means, a 12x12 covariance, fitted coefficients, centers) reach Spark's driver,
and scoring is applied back on the executors as column expressions or
MLlib transformers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.vectors import FEATURE_DIMENSIONS, invalid_reason, valid_features
from millrace.operators.lineage import cut
from millrace.session import fresh_dir
from millrace.sources import read_table

DIMS = FEATURE_DIMENSIONS


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


def checked(samples: DataFrame) -> DataFrame:
    """(sample_id, valid, reason, labelled) for every sample."""
    reason = invalid_reason(F.col("features"), F.col("label"))
    return samples.select(
        "sample_id",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        F.col("label").isNotNull().alias("labelled"),
    )


def valid(samples: DataFrame) -> DataFrame:
    return samples.where(valid_features(F.col("features")))


def write_checked(samples: DataFrame, output: str) -> None:
    """Valid samples to ``output/valid``; the rest with a reason to ``output/quarantine``."""
    reason = invalid_reason(F.col("features"), F.col("label"))
    tagged = samples.withColumn("reason", reason)
    tagged.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{output}/valid")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{output}/quarantine")


def dimension_summary(samples: DataFrame) -> DataFrame:
    v = valid(samples).select(F.posexplode("features").alias("dim", "x"))
    return v.groupBy(F.col("dim").cast("int").alias("dim")).agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("stddev"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )


def _moments(v: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean vector, sample covariance matrix) from one aggregation.

    Spark sums products of distances from the mean, so values far from zero keep their digits.
    """
    x = [F.get(F.col("features"), i) for i in range(DIMS)]
    pairs = [(i, j) for i in range(DIMS) for j in range(i, DIMS)]
    n, *found = v.agg(F.count(F.lit(1)), *[F.avg(c) for c in x], *[F.covar_samp(x[i], x[j]) for i, j in pairs]).first()
    mean = np.array([m or 0.0 for m in found[:DIMS]])
    cov = np.zeros((DIMS, DIMS))
    for (i, j), c in zip(pairs, found[DIMS:]):
        cov[i, j] = cov[j, i] = float("nan") if c is None else c
    return n, mean, cov


def standardized(samples: DataFrame) -> DataFrame:
    v = valid(samples)
    stats = dimension_summary(samples).collect()
    means = [0.0] * DIMS
    sds = [0.0] * DIMS
    for r in stats:
        means[r["dim"]] = r["mean"]
        sds[r["dim"]] = r["stddev"] or 0.0
    m = F.array(*[F.lit(float(x)) for x in means])
    s = F.array(*[F.lit(float(x)) for x in sds])
    scaled = F.transform(
        "features", lambda x, i: F.when(F.get(s, i) == 0, F.lit(0.0)).otherwise((x - F.get(m, i)) / F.get(s, i))
    )
    return v.select("sample_id", "label", scaled.alias("scaled"))


def principal_components(samples: DataFrame, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """(mean, components as rows) of the top-k eigenvectors of the covariance.

    Each component is signed so its largest-magnitude element is positive.
    """
    _, mean, cov = _moments(valid(samples))
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = []
    for idx in order:
        c = vecs[:, idx]
        if c[np.argmax(np.abs(c))] < 0:
            c = -c
        comps.append(c)
    return mean, np.array(comps)


def _dot_centered(features: Column, mean: np.ndarray, comp: np.ndarray) -> Column:
    terms = [(F.get(features, i) - F.lit(float(mean[i]))) * F.lit(float(comp[i])) for i in range(len(mean))]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def projected(samples: DataFrame) -> DataFrame:
    mean, comps = principal_components(samples, 2)
    f = F.col("features")
    return valid(samples).select(
        "sample_id", _dot_centered(f, mean, comps[0]).alias("pc1"), _dot_centered(f, mean, comps[1]).alias("pc2")
    )


def _vectors(df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("vec", array_to_vector("features"))


def _require_converged(iterations: int, limit: int, what: str) -> None:
    if iterations >= limit:
        raise RuntimeError(f"{what} has not converged within {limit} iterations")


def kmeans_assign(samples: DataFrame, k: int = 6, seeds=(1, 2, 3), centers_path: str | None = None) -> DataFrame:
    """Converged k-means (Lloyd iterations to a fixed point) with k-means|| starts.

    Several seeds are fitted and the lowest within-cluster sum of squares is
    kept. Centers are written to ``centers_path`` when given.
    """
    from pyspark.ml.clustering import KMeans

    data = cut(_vectors(valid(samples)).select("sample_id", "vec"))
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-12, featuresCol="vec", predictionCol="cluster").fit(data)
        _require_converged(model.summary.numIter, model.getMaxIter(), "k-means")
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, model)
    model = best[1]
    if centers_path:
        spark = samples.sparkSession
        rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        spark.createDataFrame(rows, "cluster int, center array<double>").write.mode("overwrite").parquet(centers_path)
    return model.transform(data).select("sample_id", F.col("cluster").cast("int"))


def _cross_validated_accuracy(estimator, train: DataFrame, evaluator, folds: int, seed: int) -> float:
    """Mean held-out accuracy over ``folds`` random folds; folds are fitted concurrently
    (each fit is its own set of Spark jobs)."""
    from concurrent.futures import ThreadPoolExecutor

    parts = [p.persist() for p in train.randomSplit([1.0] * folds, seed=seed)]

    def score(i: int) -> float:
        rest = None
        for j, p in enumerate(parts):
            if j != i:
                rest = p if rest is None else rest.unionByName(p)
        return evaluator.evaluate(estimator.fit(rest).transform(parts[i]))

    with ThreadPoolExecutor(max_workers=folds) as pool:
        scores = list(pool.map(score, range(folds)))
    for p in parts:
        p.unpersist()
    return float(sum(scores) / len(scores))


def logistic_scores(samples: DataFrame, model_path: str | None = None, folds: int = 5, seed: int = 11):
    """Fit on labelled valid samples, score every valid sample.

    Returns (scores, training accuracy, cross-validated accuracy).
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    data = cut(_vectors(valid(samples)))
    train = data.where(F.col("label").isin(0, 1)).withColumn("label_d", F.col("label").cast("double"))
    lr = LogisticRegression(featuresCol="vec", labelCol="label_d", maxIter=500, regParam=0.0)
    model = lr.fit(train)
    _require_converged(model.summary.totalIterations, lr.getMaxIter(), "logistic regression")
    if model_path:
        model.write().overwrite().save(model_path)
    acc = MulticlassClassificationEvaluator(labelCol="label_d", predictionCol="prediction", metricName="accuracy")
    train_acc = acc.evaluate(model.transform(train))
    cv_acc = _cross_validated_accuracy(lr, train.select("vec", "label_d"), acc, folds, seed)
    scored = model.transform(data).select(
        "sample_id", vector_to_array("probability")[1].alias("probability")
    )
    out = scored.select("sample_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))
    return out, float(train_acc), cv_acc


# ---------------------------------------------------------------- jobs over a data folder

def validate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = _samples(spark, data_dir)
    write_checked(samples, fresh_dir(spark, "checked-samples"))
    return checked(samples)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_summary(_samples(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardized(_samples(spark, data_dir))


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    return kmeans_assign(_samples(spark, data_dir), k, centers_path=fresh_dir(spark, "kmeans-centers"))


def logistic_regression_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores, train_acc, cv_acc = logistic_scores(_samples(spark, data_dir), fresh_dir(spark, "logistic-model"))
    print(f"logistic_regression_scores: training accuracy {train_acc:.4f}, 5-fold accuracy {cv_acc:.4f}")
    return scores


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return projected(_samples(spark, data_dir))


# ---------------------------------------------------------------- exact k nearest neighbours

def knn_vote(labelled: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Majority label of the k nearest labelled samples (exact search, see
    ``millrace.operators.neighbours``). Columns: sample_id, votes, prediction."""
    from millrace.operators.neighbours import nearest

    points = labelled.select(F.col("sample_id").alias("id"), F.col("features").alias("vec"), "label")
    q = queries.select(F.col("sample_id").alias("qid"), F.col("features").alias("qvec"))
    top = nearest(points, q, k)
    votes = top.groupBy(F.col("qid").alias("sample_id")).agg(F.sum("label").cast("int").alias("votes"))
    out = queries.select("sample_id").join(votes, "sample_id", "left").withColumn(
        "votes", F.coalesce("votes", F.lit(0)).cast("int")
    )
    return out.select("sample_id", "votes", (F.col("votes") > F.lit(k / 2.0)).cast("int").alias("prediction"))


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    v = valid(_samples(spark, data_dir))
    labelled = v.where(F.col("label").isin(0, 1))
    unlabelled = v.where(F.col("label").isNull())
    return knn_vote(labelled, unlabelled, k)
