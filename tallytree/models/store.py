"""Storage for per-series models and the metadata needed to score with them later."""

import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date
from math import ceil
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, pmod, xxhash64

from tallytree.errors import ConfigurationError, InputError
from tallytree.functions.periods import DateSplits
from tallytree.models.boosting import BoostingConfig
from tallytree.models.per_series import fit_models, score_rows
from tallytree.operators.added_columns import AddedColumn
from tallytree.operators.encoding import fit_category_codes
from tallytree.operators.features import (
    CALENDAR_FEATURES,
    CATEGORIES,
    FEATURES,
    LAGS,
    encode_series,
    is_modelled,
    build_model_input,
    series_status,
)
from tallytree.operators.joins import stack
from tallytree.operators.preparation import HOLIDAY_FIELDS
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import materialize, store_with_metrics

# Models are written in batches (waves), so an interrupted run loses at most one batch. The default
# batch size is this many series per cluster core, which takes a few minutes to fit.
SERIES_PER_CORE = 1_000


@dataclass(frozen=True)
class FeatureSet:
    """The standard features, plus optional calendar and user-defined features."""

    calendar: bool = False
    added: Sequence[AddedColumn] = ()

    @property
    def columns(self) -> list[str]:
        """The names of all feature columns."""
        return [*self._built_in, *(col.feature for col in self.added)]

    @property
    def categories(self) -> list[str]:
        """The names of the categorical feature columns."""
        return [*CATEGORIES, *(col.feature for col in self.added if col.is_category)]

    def marks(self) -> dict[str, Any]:
        """Return the feature metadata to store with the models."""
        names = [*self._built_in, *(col.name for col in self.added)]
        return {
            "features": names,
            "calendar": self.calendar,
            "added": [*map(asdict, self.added)],
        }

    def with_numbers(self, df: DataFrame) -> DataFrame:
        """Add the numeric encoding of each user-defined column."""
        return df.withColumns({col.feature: col.number for col in self.added})

    @property
    def _built_in(self) -> tuple[str, ...]:
        return FEATURES + CALENDAR_FEATURES if self.calendar else FEATURES


class SeriesModelStore:
    """Manages the `models` table (one row per series), its feature names and category codes."""

    def __init__(self, outputs: OutputStore):
        self._outputs = outputs
        self._table = outputs.table("models")

    def read(self) -> DataFrame:
        """Read the stored models and their error metrics."""
        return self._table.read()

    def are_complete(self) -> bool:
        """Return whether the final batch of models has been written."""
        return self._table.marks().get("waves_left") == 0

    def splits(self) -> DateSplits:
        """Return the date splits used to fit the stored models."""
        return DateSplits(*map(date.fromisoformat, self._stored_marks()["splits"]))

    def fit(
        self,
        panel: DataFrame,
        splits: DateSplits,
        made_from: Any,
        settings: BoostingConfig = BoostingConfig(),
        series_per_wave: int | None = None,
        features: FeatureSet = FeatureSet(),
    ) -> None:
        """Fit each series that has training and test rows in a materialized covariate panel.

        `made_from` is any JSON value that identifies the input data. Stored models with the same
        data and settings are reused, so an interrupted run resumes. Any others are overwritten.
        """
        run_config = {
            **features.marks(),
            "splits": [str(splits.validation_start), str(splits.test_start)],
            "settings": asdict(settings),
            "made_from": made_from,
        }
        metadata = self._table.marks()
        is_resuming = all(
            metadata.get(name) == value for name, value in run_config.items()
        )
        status_df = series_status(panel, splits)
        if is_resuming:
            status_df = status_df.join(self.read(), "level", "left_anti")
        else:
            metadata = run_config | {"codes": f"models/codes-{uuid.uuid4().hex}"}
            added_codes = [
                col.codes(panel) for col in features.added if col.is_category
            ]
            self._outputs.save(
                metadata["codes"],
                stack([fit_category_codes(panel, HOLIDAY_FIELDS), *added_codes]),
            )
        status_df, metrics = store_with_metrics(
            materialize, status_df, pending=count_if(is_modelled())
        )
        n_cores = panel.sparkSession.sparkContext.defaultParallelism
        n_batches = ceil(
            metrics["pending"] / (series_per_wave or SERIES_PER_CORE * n_cores)
        )
        n_batches = max(n_batches, 0 if is_resuming and self.are_complete() else 1)
        pending_df = status_df.filter(is_modelled())
        codes = self._codes(metadata)

        def fit_batches() -> None:
            for batch_id in range(n_batches):
                levels = pending_df.filter(
                    pmod(xxhash64("level"), n_batches) == batch_id
                )
                batch_df = build_model_input(
                    panel.join(levels, "level", "left_semi"), codes, splits
                )
                write = (
                    self._table.append
                    if is_resuming or batch_id
                    else self._table.overwrite
                )
                batch_df = features.with_numbers(batch_df)
                models = fit_models(
                    batch_df, features.columns, features.categories, settings
                )
                write(models, **metadata | {"waves_left": n_batches - 1 - batch_id})

        self._outputs.beside_reports(
            fit_batches, skipped_levels=status_df.filter(~is_modelled())
        )

    def score(self, panel: DataFrame) -> DataFrame:
        """Forecast a covariate panel's test rows one step ahead, using only stored artifacts."""
        splits = self.splits()
        codes = self._codes(self._stored_marks())
        test_df = panel.filter(F.col("date") >= splits.test_start)
        return self._scored(
            build_model_input(test_df, codes, splits), ["date", "level", "unit_sales"]
        )

    def score_lagged(self, df: DataFrame) -> DataFrame:
        """Score covariate rows that already include lag features."""
        encoded_df = encode_series(df, self._codes(self._stored_marks()))
        return self._scored(encoded_df, ["date", "level", *LAGS])

    def _scored(self, df: DataFrame, kept: list[str]) -> DataFrame:
        metadata = self._stored_marks()
        features = FeatureSet(
            metadata["calendar"], [AddedColumn(**spec) for spec in metadata["added"]]
        )
        required = {name: name for name in FEATURES} | {
            col.column: col.name for col in features.added
        }
        if missing := [
            name for column, name in required.items() if column not in df.columns
        ]:
            raise ConfigurationError(f"The models also need {', '.join(missing)}")
        kept = [*kept, *(col.column for col in features.added)]
        return score_rows(
            features.with_numbers(df), self.read(), features.columns, kept
        )

    def _stored_marks(self) -> dict[str, Any]:
        if not self._table.exists():
            raise InputError(f"{self._table.path} holds no table")
        return self._table.marks()

    def _codes(self, marks: dict) -> DataFrame:
        return self._outputs.spark.read.parquet(self._outputs.path(marks["codes"]))
