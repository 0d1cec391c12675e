"""Fit a penalised regression model for every group of a table in parallel.

Each iteration aggregates every group's loss, gradient and Hessian, then takes one Newton step per group. The partial
sums are mergeable, so a group can span many tasks and is never collected into one. Model state stays in a DataFrame,
so the number of groups is unbounded. Converged groups are excluded from later iterations.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    monotonically_increasing_id,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from caudal.functions.values import array_total, null_to_false
from caudal.operators.bounded import collect_distinct_values
from caudal.operators.combine import lookup, union_by_name
from caudal.sources.storage import materialize

_STATE_SCHEMA = """
    group bigint, trial array<double>, coefficients array<double>, loss double, converged boolean, passes int
"""
_ROUNDING_TOLERANCE = 1e-10


@dataclass(frozen=True)
class ModelFamily:
    """An inverse link function and a per-row loss with its first and second derivatives in the linear score."""

    predict: Callable[[Column], Column]
    loss: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _squared_error(
    score: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (score - target) ** 2 / 2, score - target, np.ones_like(score)


def _log_loss(
    score: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    probability = np.exp(-np.logaddexp(0, -score))
    return (
        np.logaddexp(0, score) - target * score,
        probability - target,
        probability * (1 - probability),
    )


def _poisson_loss(
    score: np.ndarray, target: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mean = np.exp(score)
    return mean - target * score, mean - target, mean


# To support another convex loss, register it here under a new name.
MODEL_FAMILIES = {
    "linear": ModelFamily(lambda score: score, _squared_error),
    "logistic": ModelFamily(lambda score: 1 / (1 + exp(-score)), _log_loss),
    "poisson": ModelFamily(exp, _poisson_loss),
}


@dataclass(frozen=True)
class ModelSpec:
    """Specification of the model to fit per group. Predictions are written to the column ``name``.

    The features are an intercept, a one-hot flag for each value in ``indicators``, and the ``numeric`` columns,
    standardised within the group. Fitting minimises the total loss plus an L2 term: ``penalty`` times half the sum of
    squared coefficients, including the intercept. The optimum is thus unique even for single-row or single-class groups.
    """

    name: str
    kind: str
    target: str
    numeric: Sequence[str] = ()
    indicators: Mapping[str, Sequence[str]] = field(default_factory=dict)
    penalty: float = 1.0
    tolerance: float = 1e-5
    most_passes: int = 60

    def __post_init__(self):
        if (
            self.kind not in MODEL_FAMILIES
            or not self.penalty > 0
            or self.most_passes < 1
        ):
            raise ValueError(
                f"a model needs a kind out of {sorted(MODEL_FAMILIES)}, a penalty above 0 and at least one pass"
            )

    def _levels(self) -> list[tuple[str, str]]:
        return [
            (column, value)
            for column, values in self.indicators.items()
            for value in values
        ]

    def input_names(self) -> list[str]:
        return [
            "constant",
            *(f"{column}={value}" for column, value in self._levels()),
            *self.numeric,
        ]

    def inputs(self, scaling_stats: Column) -> list[Column]:
        """Build the feature columns. Numeric features that are missing or constant within their group become 0."""
        flags = [
            null_to_false(col(column) == value).cast("double")
            for column, value in self._levels()
        ]
        standardised = [
            coalesce(
                try_divide(
                    _finite_or_null(column) - scaling_stats[i]["mean"],
                    scaling_stats[i]["deviation"],
                ),
                lit(0.0),
            )
            for i, column in enumerate(self.numeric)
        ]
        return [lit(1.0), *flags, *standardised]


def _finite_or_null(column: str) -> Column:
    value = col(column).cast("double")
    return when(F.abs(value) < float("inf"), value)


def _scaling_stats(column: str) -> Column:
    value = _finite_or_null(column)
    stddev = when(F.min(value) < F.max(value), stddev_pop(value))
    return struct(avg(value).alias("mean"), stddev.alias("deviation"))


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _compute_derivatives(
    design_df: DataFrame, state_df: DataFrame, family: ModelFamily
) -> DataFrame:
    """Compute each group's loss, gradient and Hessian at its ``trial`` coefficients, concatenated into ``sums``."""
    loss_fn = family.loss

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("group")
            features = _to_matrix(batch["inputs"])
            group_ids, offsets = np.unique(batch["group"].to_numpy(), return_index=True)
            # Trial coefficients that overflow produce an infinite loss and are rejected.
            with np.errstate(over="ignore", invalid="ignore"):
                loss, grad, hess = loss_fn(
                    np.vecdot(features, _to_matrix(batch["trial"])),
                    batch["target"].to_numpy(),
                )
                loss_and_gradients = np.add.reduceat(
                    np.column_stack([loss, features * grad[:, None]]), offsets
                )
                group_blocks = zip(
                    np.split(features, offsets[1:]),
                    np.split(hess, offsets[1:]),
                    strict=True,
                )
                hessians = [
                    ((block.T * weights) @ block).ravel()
                    for block, weights in group_blocks
                ]
            yield pa.record_batch(
                {
                    "group": group_ids,
                    "sums": _lists(np.hstack([loss_and_gradients, hessians])),
                }
            )

    joined_df = lookup(design_df, state_df.select("group", "trial"), ["group"], "inner")
    partial_sums_df = joined_df.mapInArrow(
        compute_partial_sums, "group bigint, sums array<double>"
    )
    return partial_sums_df.groupBy("group").agg(
        vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")
    )


def _newton_step(
    state_df: DataFrame, derivatives_df: DataFrame, model: ModelSpec
) -> DataFrame:
    """Take a Newton step for groups whose trial reduced the loss, and backtrack by halving the step for the rest."""
    penalty = model.penalty
    tolerance = model.tolerance

    def update_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trial, best, sums = (
                _to_matrix(batch[name]).copy()
                for name in ("trial", "coefficients", "sums")
            )
            n_features = trial.shape[1]
            best_loss = batch["loss"].to_numpy()
            loss = sums[:, 0] + penalty * np.vecdot(trial, trial) / 2
            accepted = np.isfinite(sums).all(axis=1) & (
                loss <= best_loss + _ROUNDING_TOLERANCE * np.abs(best_loss)
            )
            gradients = sums[accepted, 1 : n_features + 1] + penalty * trial[accepted]
            hessians = sums[accepted, n_features + 1 :].reshape(
                -1, n_features, n_features
            ) + penalty * np.eye(n_features)
            next_trial = (best + trial) / 2
            next_trial[accepted] = (
                trial[accepted]
                - np.linalg.solve(hessians, gradients[..., None])[..., 0]
            )
            converged = accepted & (
                np.abs(next_trial - trial) <= tolerance * (1 + np.abs(trial))
            ).all(axis=1)
            best[accepted] = trial[accepted]
            best[converged] = next_trial[converged]
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "trial": _lists(next_trial),
                    "coefficients": _lists(best),
                    "loss": np.where(accepted, loss, best_loss),
                    "converged": converged,
                    "passes": batch["passes"].to_numpy() + 1,
                }
            )

    return derivatives_df.join(state_df, "group").mapInArrow(
        update_state, _STATE_SCHEMA
    )


def fit_by_group(
    df: DataFrame, group_cols: Sequence[str], model: ModelSpec
) -> DataFrame:
    """Fit one model per group and return everything needed for prediction. Null keys form their own group.

    Each output row has ``group_cols``, the ``model`` name and ``settings``, the feature names (``inputs``), the
    ``coefficients``, the numeric feature ``scales``, the training row count (``rows``), the ``loss``, the iteration
    count (``passes``) and a ``converged`` flag. Null, NaN and infinite values are treated as missing, and rows with a
    missing target are dropped. Groups are fitted independently.
    """
    df = df.filter(_finite_or_null(model.target).isNotNull())
    scaling_stats = array(*map(_scaling_stats, model.numeric)).cast(
        "array<struct<mean: double, deviation: double>>"
    )
    group_stats_df = df.groupBy(*group_cols).agg(
        count("*").alias("rows"), scaling_stats.alias("scales")
    )
    groups_df = materialize(
        group_stats_df.withColumn("group", monotonically_increasing_id())
    )
    joined_df = _with_group_fit(df, groups_df, group_cols, struct("group", "scales"))
    features = array(*model.inputs(col("_fit.scales")))
    design_df = materialize(
        joined_df.select(
            "_fit.group",
            features.alias("inputs"),
            _finite_or_null(model.target).alias("target"),
        )
    )

    zeros = array_repeat(lit(0.0), len(model.input_names()))
    initial_state = {
        "trial": zeros,
        "coefficients": zeros,
        "loss": lit(float("inf")),
        "passes": lit(0),
    }
    active_df = groups_df.select("group").withColumns(initial_state)
    finished_dfs = []
    while not finished_dfs or not active_df.isEmpty():
        state_df = materialize(
            _newton_step(
                active_df,
                _compute_derivatives(design_df, active_df, MODEL_FAMILIES[model.kind]),
                model,
            )
        )
        is_finished = col("converged") | (col("passes") == model.most_passes)
        finished_dfs.append(state_df.filter(is_finished))
        active_df = state_df.filter(~is_finished)

    return groups_df.join(union_by_name(finished_dfs), "group").select(
        *group_cols,
        lit(model.name).alias("model"),
        lit(json.dumps(asdict(model))).alias("settings"),
        lit(model.input_names()).alias("inputs"),
        *["coefficients", "scales", "rows", "loss", "passes", "converged"],
    )


def _with_group_fit(
    df: DataFrame, groups_df: DataFrame, group_cols: Sequence[str], fit_struct: Column
) -> DataFrame:
    """Join each group's ``fit_struct`` onto its rows as ``_fit``. A constant join key handles empty ``group_cols``."""
    constant_key = {"_whole": lit(0)}
    lookup_df = groups_df.select(*group_cols, fit_struct.alias("_fit")).withColumns(
        constant_key
    )
    return lookup(
        df.withColumns(constant_key),
        lookup_df,
        [*group_cols, *constant_key],
        nulls_match=True,
    ).drop(*constant_key)


def predict_by_group(
    df: DataFrame, group_cols: Sequence[str], models_df: DataFrame
) -> DataFrame:
    """Add a prediction column for each model in ``models_df``, or null where the row's group has no fitted model.

    Fitted models include their settings, so they can be loaded from another job's output. No fitting happens here.
    """
    for settings in collect_distinct_values(models_df, "settings"):
        model = ModelSpec(**json.loads(settings))
        joined_df = _with_group_fit(
            df,
            models_df.filter(col("settings") == settings),
            group_cols,
            struct("scales", "coefficients"),
        )
        terms = [
            feature * col("_fit.coefficients")[i]
            for i, feature in enumerate(model.inputs(col("_fit.scales")))
        ]
        df = joined_df.withColumn(
            model.name, MODEL_FAMILIES[model.kind].predict(array_total(array(*terms)))
        ).drop("_fit")
    return df
