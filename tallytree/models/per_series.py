"""One boosted-tree model per series, fitted and scored for all series in parallel.

Each task loads one series at a time, with at most one row per day. Input should already be
partitioned with `tallytree.operators.features.repartition_by_series`, as model inputs are.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallytree.functions.periods import TEST, TRAIN
from tallytree.models.boosting import MODEL_TYPES, BoostingConfig, fit, predict
from tallytree.sources.csv_files import to_schema_ddl

_REPORT_TYPES = {
    "level": "string",
    "n_train": "bigint",
    "n_validation": "bigint",
    "rounds": "int",
    "train_rmse": "double",
    "validation_rmse": "double",
    "mean_rmse": "double",
}
REPORT_COLUMNS = tuple(_REPORT_TYPES)

# Round inputs so that run-to-run floating-point noise in distributed sums cannot change a split.
_DECIMALS = 9


def fit_models(
    rows: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str],
    settings: BoostingConfig,
) -> DataFrame:
    """Fit a model for each `level` that has training rows and return it with its error metrics.

    Test rows are excluded. Each series is sorted by date and the seed is fixed, so results are
    deterministic across reruns and task retries.
    """
    features = list(features)
    is_categorical = [name in categorical for name in features]
    schema = StructType.fromDDL(to_schema_ddl(_REPORT_TYPES | MODEL_TYPES))
    arrow_schema = to_arrow_schema(schema)

    def fit_series(series: pa.Table) -> pa.Table:
        series = series.sort_by([("is_train", "descending"), ("date", "ascending")])
        n_train = int(series["is_train"].to_numpy().sum())
        if not n_train:
            return arrow_schema.empty_table()
        inputs = _to_numeric_matrix(series, features)
        target = _to_numeric_matrix(series, ["unit_sales"])[:, 0]
        model = fit(inputs, target, n_train, is_categorical, settings)
        residuals = target - predict(model, inputs)
        report = {
            "level": series["level"][0].as_py(),
            "n_train": n_train,
            "n_validation": len(series) - n_train,
            "rounds": len(model["root"]),
            "train_rmse": _rmse(residuals[:n_train]),
            "validation_rmse": _rmse(residuals[n_train:]),
            "mean_rmse": _rmse(target[:n_train] - model["start"]),
        }
        return pa.Table.from_pylist([report | model], arrow_schema)

    is_train = (col("split") == TRAIN).alias("is_train")
    train_val_df = rows.where(col("split") != TEST)
    train_val_df = train_val_df.select(
        "level", "date", is_train, "unit_sales", *features
    )
    return train_val_df.groupBy("level").applyInArrow(fit_series, schema)


def score_rows(
    rows: DataFrame, models: DataFrame, features: Sequence[str], kept: Sequence[str]
) -> DataFrame:
    """Return the `kept` columns plus `predictions`, which is null for levels without a model."""
    features, kept = list(features), list(kept)

    def score_series(series: pa.Table, model_table: pa.Table) -> pa.Table:
        predictions = pa.nulls(len(series), pa.float64())
        if len(model_table) and len(series):
            model = {name: model_table[name].to_numpy()[0] for name in MODEL_TYPES}
            predictions = pa.array(predict(model, _to_numeric_matrix(series, features)))
        return series.select(kept).append_column("predictions", predictions)

    schema = rows.select(*kept).schema.toNullable().add("predictions", "double")
    grouped = rows.select(*dict.fromkeys(kept + features)).groupBy("level")
    cogrouped = grouped.cogroup(models.select("level", *MODEL_TYPES).groupBy("level"))
    return cogrouped.applyInArrow(score_series, schema)


def _to_numeric_matrix(series: pa.Table, columns: Sequence[str]) -> np.ndarray:
    values = [
        series[name].cast(pa.float64(), safe=False).to_numpy() for name in columns
    ]
    return np.column_stack(values).round(_DECIMALS)


def _rmse(residuals: np.ndarray) -> float | None:
    return float(np.sqrt(np.mean(residuals**2))) if len(residuals) else None
