"""A feed-forward binary classifier: MLlib's multilayer perceptron, trained on weighted instances.

Rows with identical predictors are aggregated into one instance, which leaves the loss unchanged.
MLlib's trainer does not support sample weights, so MLlib handles only initialization and scoring.
Tasks compute full-batch gradients for L-BFGS, and the networks of all folds share each pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tablelab.execution import run_concurrently
from tablelab.frames import aggregate, derive, project
from tablelab.functions.numbers import is_binary
from tablelab.functions.sql import double, quoted
from tablelab.models import network_steps
from tablelab.models.census import SummaryStats
from tablelab.models.design import Design
from tablelab.models.formula import Formula
from tablelab.models.lbfgs import LossAndGradient, minimize_batch
from tablelab.operators.sampling import DEFAULT_SEED
from tablelab.workspace import materialize

_MIN_ROWS_PER_TASK = 10_000
# Above this size, gradients are partially aggregated on the executors before being collected.
_MAX_COLLECTED_BYTES = 32 * 2**20


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer sizes, maximum L-BFGS iterations, and the weight initialization seed."""

    hidden: Sequence[int] = (64, 64)
    iterations: int = 100
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Network:
    """A fitted network and its feature encoding. ``model`` is None if training data was empty."""

    predictors: tuple[str, ...]
    design: Design
    model: MultilayerPerceptronClassificationModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Return the encodable rows of ``df`` with their ``probability`` of class 1."""
        if self.model is None:
            return derive(df.where("false"), probability=double(None))
        input_df, _ = _add_input_columns(df, self.predictors)
        scored_df = self.model.transform(self.design.vectorize(input_df))
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(scored_df.probability)[1]
        )
        return project(scored_df, [*df.columns, "probability"])


def fit_network(
    df: DataFrame, formula: str, settings: NetworkSettings = NetworkSettings()
) -> Network:
    """Fit on complete rows, scaling numeric inputs. Input size depends on categorical levels."""
    parsed = Formula.parse(formula, df.columns)
    input_df, input_cols = _add_input_columns(
        df.where(is_binary(parsed.label)), parsed.predictors
    )
    return _fit_networks(
        {0: input_df}, {0: SummaryStats.take(input_df, input_cols)}, parsed, settings
    )[0]


def score_out_of_fold(
    df: DataFrame,
    formula: str,
    n_folds: int,
    settings: NetworkSettings = NetworkSettings(),
    fold_col: str = "fold",
) -> DataFrame:
    """Return out-of-fold predictions for folds 1 to ``n_folds`` of a materialized DataFrame."""
    parsed = Formula.parse(formula, df.columns)
    labelled_df = df.where(is_binary(parsed.label))
    input_df, input_cols = _add_input_columns(labelled_df, parsed.predictors)
    stats = SummaryStats.take(input_df, input_cols, fold_col)
    splits = {
        k: input_df.where(f"{quoted(fold_col)} != {k}") for k in range(1, n_folds + 1)
    }
    networks = _fit_networks(
        splits, {k: stats.without(k) for k in splits}, parsed, settings
    )
    scored_dfs = [
        networks[k].score(labelled_df.where(f"{quoted(fold_col)} = {k}"))
        for k in splits
    ]
    return materialize(reduce(DataFrame.unionByName, scored_dfs))


def _add_input_columns(
    df: DataFrame, predictors: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Add signed log transforms of numeric predictors, returning the DataFrame and input columns.

    Without the transform, a few outliers would inflate the standard deviation and make all other
    values indistinguishable after scaling.
    """
    numeric_cols = [
        c for c in predictors if isinstance(df.schema[c].dataType, NumericType)
    ]
    log_exprs = {
        f"_log_{c}": f"sign({quoted(c)}) * log1p(abs({quoted(c)} + 0D))"
        for c in numeric_cols
    }
    return derive(df, **log_exprs), [
        *log_exprs,
        *(c for c in predictors if c not in numeric_cols),
    ]


def _fit_networks(
    splits: Mapping[int, DataFrame],
    split_stats: Mapping[int, SummaryStats],
    formula: Formula,
    settings: NetworkSettings,
) -> dict[int, Network]:
    """Fit one network per training split, with scaling and levels from that split's statistics."""
    designs = {k: _design(stats) for k, stats in split_stats.items()}
    sizes = {k: stats.count for k, stats in split_stats.items() if stats.count}
    layers = {k: [len(designs[k].names), *settings.hidden, 2] for k in sizes}
    models = {}
    if sizes:
        dfs = [
            derive(_build_instances(splits[k], formula, designs[k]), network=str(k))
            for k in sizes
        ]
        instances_df = reduce(DataFrame.unionByName, dfs)
        initial_models = _build_mllib_models(
            instances_df.sparkSession, layers, settings.seed, {}
        )
        weights = {k: model.weights.toArray() for k, model in initial_models.items()}
        blocks = _build_blocks(instances_df, sum(sizes.values())).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            objective = partial(_compute_loss_and_gradient, blocks, layers, sizes)
            weights = minimize_batch(objective, weights, settings.iterations)
        finally:
            blocks.unpersist()
        models = _build_mllib_models(
            instances_df.sparkSession, layers, settings.seed, weights
        )
    return {k: Network(formula.predictors, designs[k], models.get(k)) for k in splits}


def _design(stats: SummaryStats) -> Design:
    scalers = [stats.scaler(column) for column in stats.numbers]
    return stats.design(stats.numbers + stats.categories, scalers).for_fitting()


def _build_instances(df: DataFrame, formula: Formula, design: Design) -> DataFrame:
    """Build each instance's ``values``: its features, then its negative and positive counts."""
    label = quoted(formula.label)
    counts_expr = f"array(count_if({label} = 0), count_if({label} = 1))"
    aggregated_df = aggregate(
        df, [term.column for term in design.terms], _counts=counts_expr
    )
    values_expr = "concat(features, CAST(_counts AS array<double>))"
    return project(design.encode(aggregated_df), [], values=values_expr)


def _build_blocks(instances_df: DataFrame, n_rows: int) -> RDD:
    """Hash-partition instances evenly across cores and pack them in a deterministic order."""
    n_cores = instances_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, 1 + n_rows // _MIN_ROWS_PER_TASK)
    partitioned_df = derive(instances_df, _hash="xxhash64(values)").repartition(
        n_tasks, "_hash"
    )
    sorted_df = partitioned_df.sortWithinPartitions("network", "_hash").drop("_hash")
    return sorted_df.mapInArrow(
        network_steps.into_blocks, "network int, block binary"
    ).rdd


def _compute_loss_and_gradient(
    blocks: RDD,
    layers: Mapping[int, Sequence[int]],
    sizes: Mapping[int, int],
    weights: Mapping[int, np.ndarray],
) -> dict[int, LossAndGradient]:
    """Compute each network's mean loss and gradient over all its rows in a single pass."""
    weights_f32 = {k: w.astype(np.float32) for k, w in weights.items()}
    result_bytes = blocks.getNumPartitions() * sum(w.nbytes for w in weights.values())
    task_sums = blocks.mapPartitions(
        partial(network_steps.sum_blocks, layers, weights_f32)
    )
    sums = task_sums.treeReduce(
        network_steps.add_sums, 1 if result_bytes <= _MAX_COLLECTED_BYTES else 3
    )
    return {k: (sums[k][0] / sizes[k], sums[k][1:] / sizes[k]) for k in weights}


def _build_mllib_models(
    spark: SparkSession,
    layers: Mapping[int, Sequence[int]],
    seed: int,
    weights: Mapping[int, np.ndarray],
) -> dict[int, MultilayerPerceptronClassificationModel]:
    """Build MLlib models from the given weights, falling back to random initialization.

    MLlib only creates models through ``fit``, so each runs zero iterations on a dummy row of zeros.
    """

    def build_model(k: int) -> MultilayerPerceptronClassificationModel:
        classifier = MultilayerPerceptronClassifier(
            predictionCol="",
            rawPredictionCol="",
            layers=layers[k],
            maxIter=0,
            seed=seed,
        )
        if k in weights:
            classifier.setInitialWeights(weights[k])
        zeros = array_to_vector(F.array_repeat(F.lit(0.0), layers[k][0]))
        return classifier.fit(
            spark.sql("SELECT 0D AS label").withColumn("features", zeros)
        )

    return dict(
        zip(layers, run_concurrently(spark, [partial(build_model, k) for k in layers]))
    )
