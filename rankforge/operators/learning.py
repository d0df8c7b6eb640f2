"""Linear rankers: one per fold, evaluated by NDCG at 10 on the test split, and one
for scoring new candidates."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.operators.ranking import top_k


def _dcg(ranked: DataFrame, name: str) -> DataFrame:
    gain = F.pow(F.lit(2.0), F.greatest(F.col("relevance"), F.lit(0))) - 1
    return ranked.groupBy("query_id").agg(F.sum(gain / F.log2(F.col("rank") + 1)).alias(name))


def ndcg_at(scored: DataFrame, k: int = 10) -> DataFrame:
    """NDCG at ``k`` per query of rows with ``prediction`` and ``relevance``;
    null when the ideal DCG is 0."""
    by_model = top_k(scored, ["query_id"], [F.desc("prediction"), F.asc("doc_id"), F.desc("relevance")], k)
    ideal = top_k(scored, ["query_id"], [F.desc("relevance"), F.asc("doc_id")], k)
    return (_dcg(by_model, "dcg").join(_dcg(ideal, "idcg"), "query_id")
            .select("query_id", F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")).alias("ndcg")))


def train_linear_ranker(folds: DataFrame, k: int = 10, reg: float = 0.01) -> DataFrame:
    """Per fold: fit a least-squares model of the grade on the features of the
    training split and report mean test NDCG at ``k`` over test queries."""
    data = folds.withColumn("fv", array_to_vector("features")).withColumn("label", F.col("relevance").cast("double"))
    fold_ids = [r.fold for r in folds.select("fold").distinct().orderBy("fold").collect()]
    rows = []
    for fold in fold_ids:
        train = data.filter((F.col("fold") == fold) & (F.col("split") == "train"))
        test = data.filter((F.col("fold") == fold) & (F.col("split") == "test"))
        model = LinearRegression(featuresCol="fv", labelCol="label", regParam=reg).fit(train)
        scored = model.transform(test).select("query_id", "doc_id", "relevance", "prediction")
        per_query = ndcg_at(scored, k)
        stats = per_query.agg(F.avg("ndcg").alias("ndcg"), F.count("ndcg").alias("n_queries"))
        rows.append(stats.select(F.lit(fold).alias("fold"), "n_queries", "ndcg",
                                 F.lit(train.count()).alias("n_train")))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result.select(
        F.col("fold").cast("int"), F.col("n_train").cast("bigint"),
        F.col("n_queries").cast("bigint").alias("n_test_queries"),
        F.col("ndcg").alias("test_ndcg_at_10"))


def ridge_score(rows: DataFrame, columns: list[str], label: str, penalty: float = 1.0) -> Column | None:
    """The linear score ``b + w.x`` of ``columns`` that fits ``label`` over ``rows`` with
    the least sum of squared errors plus ``penalty`` times the squares of ``w``.

    One aggregation gives means and covariances; only those few numbers reach
    the driver, which solves for ``w``.  None without rows.
    """
    names = [*columns, label]
    cells = list(combinations_with_replacement(range(len(names)), 2))
    found = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in names],
                     *[F.covar_pop(F.col(names[i]).cast("double"), F.col(names[j]).cast("double")) for i, j in cells]).first()
    n, means, covariances = found[0], found[1:len(names) + 1], found[len(names) + 1:]
    if not n:
        return None
    scatter = np.zeros((len(names), len(names)))
    for (i, j), value in zip(cells, covariances):
        scatter[i, j] = scatter[j, i] = n * value
    weights = np.linalg.solve(scatter[:-1, :-1] + penalty * np.eye(len(columns)), scatter[:-1, -1])
    score = F.lit(float(means[-1] - np.dot(weights, means[:-1])))
    for name, weight in zip(columns, weights):
        score = score + F.lit(float(weight)) * F.col(name)
    return score
