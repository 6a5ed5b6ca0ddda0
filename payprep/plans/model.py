"""Fraud models on the prepared features, trained and scored with Spark ML.

The baseline learns from the four tabular features (age, gender and
category codes, standardised amount). The graph-enhanced model adds
features of each payment's customer and merchant in the payment graph:
distinct counterparties and payment counts. Neither uses labels of test rows:
test rows are an exact stratified split of the cleaned rows, taken before any
resampling, and graph features count payments, never labels.

Trees are trained with Spark ML's gradient-boosted trees, which scan their
training rows once per tree level. They see a feature only as one of at most
MAX_BINS bins, so training rows that share all bins and the label are the same
to them. Such rows are first combined into one that weighs as much as they do
together: every row counts, but the many scans read combinations, not
payments. Class imbalance is handled with weights as well (each class weighs
the same in total), which gives the effect of balancing without copying rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from payprep.config import DEFAULT_ROLES, DEFAULT_SEED, DEFAULT_TEST_SIZE, Roles
from payprep.operators import graph
from payprep.operators import sampling as smp

# Values that the trees tell apart in each feature.
MAX_BINS = 64
# Rank error of the bins' borders, as a share of 1.
BIN_ACCURACY = 10_000

GRAPH_FEATURES = ("customer_degree", "merchant_degree", "customer_n", "merchant_n")


@dataclass
class TrainedModel:
    model: PipelineModel
    features: list[str]
    scored_test: DataFrame
    metrics: DataFrame


def _class_weights(counts: dict[object, int]) -> dict[object, float]:
    total = sum(counts.values())
    return {c: total / (len(counts) * n) for c, n in counts.items()}


def _borders(train: DataFrame, features: list[str], label: str, n_classes: int) -> dict[str, list[float]]:
    """Borders between the bins of each feature.

    Whole numbers that span at most MAX_BINS values, such as category codes,
    are all kept apart. Other features are cut at quantiles of each class, so
    that a rare class has as many borders as a common one.
    """
    borders: dict[str, list[float]] = {}
    whole = [c for c in features if isinstance(train.schema[c].dataType, IntegralType)]
    if whole:
        ends = train.agg(*[F.struct(F.min(c), F.max(c)) for c in whole]).first()
        for c, (lo, hi) in zip(whole, ends, strict=True):
            if lo is None or hi - lo < MAX_BINS:
                borders[c] = [] if lo is None else [v + 0.5 for v in range(lo, hi)]
    wide = [c for c in features if c not in borders]
    if wide:
        per_class = max(2, MAX_BINS // n_classes)
        shares = [i / per_class for i in range(1, per_class)]
        x = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in wide}
        cuts = train.groupBy(label).agg(*[F.percentile_approx(x[c], shares, BIN_ACCURACY) for c in wide]).collect()
        for i, c in enumerate(wide, 1):
            borders[c] = sorted({q for row in cuts for q in row[i] or () if math.isfinite(q)})
    # One border at least is asked for; where all values are equal, any will do.
    return {c: borders[c] or [0.0] for c in features}


def fit_trees(
    train: DataFrame, features: list[str], counts: dict[object, int], label: str = "fraud", seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Gradient-boosted trees on ``train``, whose classes have ``counts`` rows."""
    borders = _borders(train, features, label, len(counts))
    bins = [f"_bin_{c}" for c in features]
    binning = Bucketizer(
        inputCols=features,
        outputCols=bins,
        splitsArray=[[-math.inf, *borders[c], math.inf] for c in features],
        handleInvalid="keep",
    )
    weights = _class_weights(counts)
    weight = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(w)) for c, w in weights.items()])
    combined = combine_equal(binning.transform(train), [*bins, label]).withColumn("_weight", weight * F.col("_n"))
    assembler = VectorAssembler(inputCols=bins, outputCol="_features", handleInvalid="keep")
    trees = GBTClassifier(
        featuresCol="_features",
        labelCol=label,
        weightCol="_weight",
        maxIter=20,
        maxDepth=5,
        stepSize=0.2,
        maxBins=MAX_BINS,
        seed=seed,
    )
    # The trees read the combined rows many times; keep them.
    combined = combined.persist()
    fitted = trees.fit(assembler.transform(combined))
    combined.unpersist()
    return PipelineModel(stages=[binning, assembler, fitted])


def combine_equal(rows: DataFrame, cols: list[str]) -> DataFrame:
    """Each combination of ``cols`` once, with the number of its rows as ``_n``."""
    return rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score``, the predicted probability of fraud."""
    scored = model.transform(rows)
    return scored.select(*rows.columns, vector_to_array(F.col("probability"))[1].alias("score"))


def evaluate(scored: DataFrame, label: str = "fraud", name: str = "model") -> DataFrame:
    """(model, n_test, auc, precision, recall) with precision and recall at 0.5."""
    spark = scored.sparkSession
    labelled = scored.select(F.col(label).cast("double").alias("label"), F.col("score"))
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="label", metricName="areaUnderROC"
    ).evaluate(labelled)
    counts = labelled.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("score") >= 0.5) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("score") >= 0.5) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("score") < 0.5) & (F.col("label") == 1)).alias("fn"),
    ).first()
    tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
    precision = tp / (tp + fp) if tp + fp else None
    recall = tp / (tp + fn) if tp + fn else None
    return spark.createDataFrame(
        [(name, int(counts["n"]), float(auc), precision, recall)],
        "model string, n_test bigint, auc double, precision double, recall double",
    )


def train_and_test(
    rows: DataFrame,
    features: list[str],
    roles: Roles = DEFAULT_ROLES,
    seed: int = DEFAULT_SEED,
    test_size: float = DEFAULT_TEST_SIZE,
    name: str = "model",
    model_dir: str | None = None,
) -> TrainedModel:
    """Split ``rows`` (keyed by ``roles.key``) exactly and stratified, train on
    the training side, score the test side."""
    counts = smp.class_counts(rows, roles.label)
    split = smp.stratified_split(rows, roles.label, [roles.key], test_size, seed, counts=counts)
    quotas, _, _ = smp.split_quotas(counts, test_size)
    test = split.where(F.col("split") == "test")
    model = fit_trees(split.where(F.col("split") == "train"), features, quotas, roles.label, seed)
    if model_dir:
        model.save(model_dir)
    scored = score(model, test).select(roles.key, roles.label, "score").persist()
    return TrainedModel(model, features, scored, evaluate(scored, roles.label, name))


def train_full(
    rows: DataFrame, features: list[str], roles: Roles = DEFAULT_ROLES, seed: int = DEFAULT_SEED
) -> PipelineModel:
    """Train on every row (class-weighted), for scoring rows that arrive later."""
    return fit_trees(rows, features, smp.class_counts(rows, roles.label), roles.label, seed)


def with_graph_features(rows: DataFrame, customer: str = "customer", merchant: str = "merchant") -> DataFrame:
    return graph.attach_node_features(rows, customer, merchant)


def fill_features(rows: DataFrame, features: list[str]) -> DataFrame:
    """Missing feature values as model inputs: code -1, standardised amount 0.

    Scoring never stops on a gap: an unknown or missing category becomes its
    own value, and a missing amount is taken at the mean.
    """
    out = []
    for c in rows.columns:
        if c in features:
            dtype = dict(rows.dtypes)[c]
            fill = F.lit(0.0) if dtype in ("double", "float") else F.lit(-1).cast(dtype)
            value = F.when(~F.isnan(F.col(c)), F.col(c)) if dtype in ("double", "float") else F.col(c)
            out.append(F.coalesce(value, fill).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)
