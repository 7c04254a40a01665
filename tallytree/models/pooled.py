"""Distributed training of one boosted-tree model per tier, pooled over all of its series.

Features are binned at fixed edges, and splits are chosen from histograms aggregated by Spark.
The sums are integers, so the model does not depend on how the rows are partitioned.

A pass over the data is expensive, so each pass is shared by all tiers and settings, and training is
pipelined: every model has one tree in progress at each depth. A pass grows each tree by one level
and completes the oldest, so its leaf values fit the exact residuals of the completed trees.

Rows with identical bins are indistinguishable to a tree. For large inputs, they are aggregated into
one example with a row count and mean residual, so a pass scales only with the number of distinct
bin combinations.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    bool_or,
    col,
    collect_list,
    create_map,
    floor,
    lit,
    log2,
    rint,
    signum,
    sort_array,
    struct,
    when,
)

from tallytree.functions.labels import TIERS
from tallytree.functions.numbers import root_mean_square
from tallytree.functions.periods import TEST, TRAIN, VALIDATION
from tallytree.models.boosting import BoostingConfig
from tallytree.models.histograms import BinTree, SplitMaskCache, build_joint_histograms
from tallytree.operators.accuracy import forecast_error
from tallytree.operators.features import CATEGORIES, FEATURES
from tallytree.operators.joins import stack
from tallytree.operators.tallies import array_row, row_arrays, tally
from tallytree.sources.outputs import OutputStore
from tallytree.sources.scratch import checkpoint, iterate

# Each round is a full pass, so early stopping uses a lower patience than for per-series models.
POOLED_BOOSTING = BoostingConfig(patience=10, rounds_without_validation=50)
TIER_FEATURES = dict.fromkeys(TIERS, FEATURES)

# Passes between residual checkpoints. In between, tasks apply the newer trees on the fly.
_CHECKPOINT_INTERVAL = 16
# Approximate number of examples per block. Blocks avoid Spark's per-row overhead.
_BLOCK_ROWS = 1 << 17
# Aggregate rows with identical bins above this row count. Below it, Spark overhead dominates.
_MERGE_ROWS = 4 * _BLOCK_ROWS
# Residuals are summed in fixed point, in units of the target's range divided by this scale.
_FIXED_POINT_SCALE = 2**32
# Bin edges are chosen from a log-scale histogram with this many buckets per power of two.
_BUCKETS_PER_OCTAVE = 1024


@dataclass(frozen=True)
class TierModel:
    """A tier's tree ensemble. `gains` holds each feature's reduction in squared training error.

    `cuts` holds each feature's upper bin edges, or the categories that have their own bin. These
    bins are followed by one for all other values. The last bin is reserved for missing values.
    """

    tier: str
    settings: BoostingConfig
    features: Sequence[str]
    cuts: Sequence[np.ndarray]
    train_mean: float
    trees: Sequence[BinTree] = ()
    gains: Sequence[float] = ()

    @property
    def width(self) -> int:
        """The number of bins per feature."""
        return self.settings.max_thresholds + 2

    def bins(self, values: Sequence[pa.Array]) -> np.ndarray:
        """Map feature values to bin indices, with shape (n_features, n_rows)."""
        feature_bins = []
        for name, cuts, column in zip(self.features, self.cuts, values):
            raw_values = column.to_numpy(zero_copy_only=False)
            bins = np.searchsorted(cuts, raw_values)
            if name in CATEGORIES:
                bins[~np.isin(raw_values, cuts)] = len(cuts)
            feature_bins.append(np.where(np.isnan(raw_values), self.width - 1, bins))
        return np.array(feature_bins, np.min_scalar_type(self.width))

    def predict(self, df: DataFrame) -> DataFrame:
        """Filter to this tier's rows and add a `predictions` column."""

        @arrow_udf("double")
        def predict_batch(features: pa.Array) -> pa.Array:
            return pa.array(
                self.train_mean
                + _sum_tree_predictions(self.trees, self.bins(features.flatten()))
            )

        tier_df = df.filter(col("tier") == self.tier)
        return tier_df.withColumn(
            "predictions", predict_batch(struct(*map(_number, self.features)))
        )

    def to_json(self) -> dict:
        """Convert the model to a JSON-serializable dict."""
        trees = [
            {k: np.asarray(v).tolist() for k, v in asdict(t).items()}
            for t in self.trees
        ]
        return asdict(self) | {
            "cuts": [cuts.tolist() for cuts in self.cuts],
            "trees": trees,
        }

    @classmethod
    def from_json(cls, data: dict) -> "TierModel":
        """Deserialize a model from the output of `to_json`."""
        trees = [
            BinTree(**{k: np.array(v) for k, v in tree.items()})
            for tree in data["trees"]
        ]
        cuts = list(map(np.array, data["cuts"]))
        settings = BoostingConfig(**data["settings"])
        return cls(**data | {"settings": settings, "cuts": cuts, "trees": trees})


def fit_tiers(
    df: DataFrame,
    candidates: Sequence[BoostingConfig] = (POOLED_BOOSTING,),
    features: Mapping[str, Sequence[str]] = TIER_FEATURES,
    validated_only: bool = False,
) -> list[TierModel]:
    """Fit each candidate on each tier of a materialized model input, using the tier's `features`.

    Each model is truncated to its best validation round, or trained for a fixed number of rounds
    if its tier has no validation rows. Tiers without training rows are skipped. With
    `validated_only`, so are tiers without validation rows.
    """
    train_val_df = df.filter(col("split") != TEST)
    states = _init_training_states(train_val_df, candidates, features)
    states = [state for state in states if state.validates or not validated_only]

    def train_until_checkpoint(blocks_df: DataFrame) -> tuple[DataFrame, bool]:
        for _ in range(_CHECKPOINT_INTERVAL):
            if not (active := [state for state in states if not state.is_done]):
                return blocks_df, True
            requests = [state.next_order() for state in active]
            offsets = np.cumsum([request.size for request in requests])
            stats = tally(
                blocks_df,
                requests,
                _compute_batch_stats,
                np.zeros(offsets[-1], np.int64),
            )
            for state, model_stats in zip(active, np.split(stats, offsets)):
                state.advance(model_stats)
        return (
            checkpoint(
                _update_residuals(blocks_df, [state.catch_up() for state in active])
            ),
            False,
        )

    if states:
        iterate(
            checkpoint(_build_example_blocks(train_val_df, states, len(candidates))),
            train_until_checkpoint,
        )
    return [state.result() for state in states]


def save_tier_models(models: Sequence[TierModel], outputs: OutputStore) -> None:
    """Overwrite the `tier_models` table with each tier's features, rounds and model JSON."""
    rows = [(m.tier, m.features, len(m.trees), json.dumps(m.to_json())) for m in models]
    schema = "tier string, features array<string>, rounds int, model string"
    outputs.save("tier_models", outputs.spark.createDataFrame(rows, schema))


def load_tier_models(outputs: OutputStore) -> list[TierModel]:
    """Load the models written by `save_tier_models`."""
    rows = outputs.spark.read.parquet(outputs.path("tier_models")).collect()
    return [TierModel.from_json(json.loads(row.model)) for row in rows]


def predict_tiers(models: Sequence[TierModel], df: DataFrame) -> DataFrame:
    """Return each model's `predictions` for its tier's rows, with model metadata columns."""
    scored_dfs = [
        model.predict(df).withColumns(
            _model_metadata_columns(model.settings, model.train_mean)
        )
        for model in models
    ]
    empty_df = df.limit(0).withColumns(
        _model_metadata_columns(BoostingConfig(), 0.0) | {"predictions": lit(0.0)}
    )
    return stack([empty_df, *scored_dfs]).select(empty_df.columns)


def validation_scores(models: Sequence[TierModel], df: DataFrame) -> DataFrame:
    """Compute the validation RMSE of each model and of its training-mean baseline."""
    scored_df = predict_tiers(models, df.filter(col("split") == VALIDATION))
    return scored_df.groupBy("tier", "learning_rate", "max_leaves").agg(
        F.count("*").alias("n_validation"),
        root_mean_square(forecast_error("train_mean")).alias("mean_rmse"),
        root_mean_square(forecast_error("predictions")).alias("validation_rmse"),
    )


@dataclass(frozen=True)
class _PassRequest:
    """The statistics one model needs from a pass: validation loss, then per-tree histograms."""

    tier: str
    candidate: int
    unit: float
    unstored: list[BinTree]
    growing: list[tuple[BinTree, np.ndarray]]

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (2, len(feature_ids), len(t.leaves), t.goes_right.shape[1])
            for t, feature_ids in self.growing
        ]

    @property
    def size(self) -> int:
        return 1 + sum(map(math.prod, self.shapes))

    def residual(self, bins: np.ndarray, residuals: np.ndarray) -> np.ndarray:
        return residuals[self.candidate] - _sum_tree_predictions(self.unstored, bins)

    def count(
        self,
        is_train: np.ndarray,
        counts: np.ndarray,
        bins: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        scaled = self.residual(bins, residuals) / self.unit
        n_train = np.count_nonzero(is_train)
        losses = np.rint(
            counts[n_train:] * np.rint(scaled[n_train:]) ** 2 / _FIXED_POINT_SCALE
        ).astype(np.int64)
        bins = bins[:, :n_train]
        counts = counts[:n_train].astype(np.int64)
        residual_sums = np.rint(counts * scaled[:n_train]).astype(np.int64)
        histograms = map(
            np.ravel, build_joint_histograms(self.growing, bins, residual_sums, counts)
        )
        return np.concatenate([[losses.sum()], *histograms])


@dataclass
class _TrainingState:
    """Training state for one model. `losses[k]` is the validation loss of its first k trees."""

    model: TierModel
    candidate: int
    unit: float
    validates: bool
    n_rows: int
    trees: list[BinTree] = field(default_factory=list)
    gains: list[np.ndarray] = field(default_factory=list)
    losses: list[int] = field(default_factory=list)
    growing: list[tuple[BinTree, np.ndarray]] = field(default_factory=list)
    stored: int = 0

    @property
    def is_done(self) -> bool:
        settings = self.model.settings
        last_round = len(self.losses) - 1
        if not self.validates:
            return len(self.trees) >= settings.rounds_without_validation
        return last_round >= 0 and last_round >= min(
            settings.max_rounds, self._best + settings.patience
        )

    def next_order(self) -> _PassRequest:
        """Start a tree on a new random feature subset and return the request for the next pass."""
        settings = self.model.settings
        n_features = len(self.model.features)
        rng = np.random.default_rng(
            [settings.seed, len(self.trees) + len(self.growing)]
        )
        n_sampled = max(1, round(settings.feature_fraction * n_features))
        feature_ids = rng.permutation(n_features)[:n_sampled]
        self.growing.append((BinTree.root(self.model.width), np.sort(feature_ids)))
        return self._order()

    def advance(self, stats: np.ndarray) -> None:
        """Grow each in-progress tree by one level and finalize the one that reaches full depth."""
        settings = self.model.settings
        shapes = self._order().shapes
        rate = settings.learning_rate
        is_categorical = np.isin(self.model.features, CATEGORIES)
        self.losses[len(self.trees) :] = [stats[0]]
        histograms = np.split(
            stats[1:].astype(float), np.cumsum(list(map(math.prod, shapes)))
        )
        growing, self.growing = self.growing, []
        for (tree, feature_ids), histogram, shape in zip(growing, histograms, shapes):
            tree, leaf_stats = tree.grown(
                histogram.reshape(shape), feature_ids, is_categorical, settings
            )
            if 1 << tree.depth < settings.max_leaves:
                self.growing.append((tree, feature_ids))
                continue
            self.trees.append(tree.scaled(rate * self.unit))
            raw_gains = tree.gains(leaf_stats, len(self.model.features)) * self.unit**2
            self.gains.append(rate * (2 - rate) * raw_gains)

    def catch_up(self) -> _PassRequest:
        """Mark all completed trees as checkpointed and return the request to update residuals."""
        request, self.stored = self._order(), len(self.trees)
        return request

    def result(self) -> TierModel:
        rounds = self._best if self.validates else len(self.trees)
        gains = sum(self.gains[:rounds], np.zeros(len(self.model.features)))
        return replace(self.model, trees=self.trees[:rounds], gains=gains.tolist())

    @property
    def _best(self) -> int:
        return int(np.argmin(self.losses))

    def _order(self) -> _PassRequest:
        new_trees = self.trees[self.stored :]
        return _PassRequest(
            self.model.tier, self.candidate, self.unit, new_trees, self.growing
        )


def _init_training_states(
    df: DataFrame,
    candidates: Sequence[BoostingConfig],
    features: Mapping[str, Sequence[str]],
) -> list[_TrainingState]:
    is_train = col("split") == TRAIN
    stats_df = df.groupBy("tier").agg(
        avg(when(is_train, col("unit_sales"))).cast("float").alias("train_mean"),
        bool_or(~is_train).alias("validates"),
        (F.max("unit_sales") - F.min("unit_sales")).cast("float").alias("range"),
        F.count("*").alias("n_rows"),
    )
    histograms = _build_log_histograms(
        df.filter(is_train), sorted(set().union(*features.values()))
    )
    states = []
    for tier, train_mean, has_validation, target_range, n_rows in sorted(
        stats_df.dropna().collect()
    ):
        for index, settings in enumerate(candidates):
            names, max_cuts = list(features[tier]), settings.max_thresholds
            cuts = [
                _compute_bin_edges(
                    histograms.get((tier, name), []), name in CATEGORIES, max_cuts
                )
                for name in names
            ]
            model = TierModel(tier, settings, names, cuts, train_mean)
            states.append(
                _TrainingState(
                    model,
                    index,
                    (target_range or 1) / _FIXED_POINT_SCALE,
                    has_validation,
                    n_rows,
                )
            )
    return states


def _build_log_histograms(
    train: DataFrame, features: list[str]
) -> dict[tuple[str, str], list]:
    """Return the maximum value and row count of each log-scale bucket, per tier and feature."""
    long_df = train.select("tier", *map(_number, features)).unpivot(
        "tier", features, "name", "x"
    )
    bucket_key = signum("x"), floor(log2(F.abs("x")) * _BUCKETS_PER_OCTAVE)
    agg_exprs = F.max("x").alias("x"), F.count("*").alias("n")
    buckets_df = long_df.dropna().groupBy("tier", "name", *bucket_key).agg(*agg_exprs)
    histograms_df = buckets_df.groupBy("tier", "name").agg(
        sort_array(collect_list(array("x", "n")))
    )
    return {
        (tier, name): histogram for tier, name, histogram in histograms_df.collect()
    }


def _compute_bin_edges(
    histogram: list, is_categorical: bool, max_cuts: int
) -> np.ndarray:
    """Return the most frequent categories, or approximately equal-frequency bin edges."""
    values, counts = np.array(histogram, float).reshape(-1, 2).T
    if is_categorical or len(values) <= max_cuts:
        return np.sort(values[np.argsort(-counts, kind="stable")[:max_cuts]])
    ranks = np.linspace(0, counts.sum(), max_cuts + 2)[1:-1]
    return np.unique(values[np.searchsorted(counts.cumsum(), ranks)])


def _number(feature: str) -> Column:
    """Round a feature to single precision to remove floating-point noise from distributed sums."""
    return col(feature).cast("float").cast("double").alias(feature)


def _build_example_blocks(
    df: DataFrame, states: list[_TrainingState], n_candidates: int
) -> DataFrame:
    """Pack examples into single-tier blocks of training flags, row counts, bins and residuals."""
    state_by_tier = {state.model.tier: state for state in states}
    bin_dtypes = {
        tier: np.min_scalar_type(state.model.width)
        for tier, state in state_by_tier.items()
    }

    def build_block(tier: str, chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(chunks).sort_by([("is_train", "descending")])
        bins = np.frombuffer(
            b"".join(batch["bins"].to_numpy(zero_copy_only=False)), bin_dtypes[tier]
        )
        counts = batch["rows"].to_numpy()
        residuals = np.tile(batch["residual"], (n_candidates, 1))
        counts = counts.astype(np.min_scalar_type(counts.max()))
        bins = bins.reshape(len(batch), -1).T
        return array_row(
            batch["is_train"].to_numpy(), counts, bins, residuals, tier=tier
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        for tier, chunk in (
            item for batch in batches for item in _split_by_tier(batch).items()
        ):
            buffers[tier].append(chunk)
            if sum(map(len, buffers[tier])) >= _BLOCK_ROWS:
                yield build_block(tier, buffers.pop(tier))
        yield from (build_block(tier, chunks) for tier, chunks in buffers.items())

    binned_df = _bin_features(
        df, {tier: state.model for tier, state in state_by_tier.items()}
    )
    if sum(state.n_rows for state in state_by_tier.values()) > _MERGE_ROWS:
        examples_df = _aggregate_by_bins(
            binned_df, {tier: state.unit for tier, state in state_by_tier.items()}
        )
    else:
        examples_df = binned_df.withColumn("rows", lit(1))
    return examples_df.mapInArrow(pack_batches, "tier string, arrays array<binary>")


def _bin_features(df: DataFrame, models: Mapping[str, TierModel]) -> DataFrame:
    """Return each row's `tier`, `is_train`, binary-packed `bins` and initial `residual`."""
    features = sorted({name for model in models.values() for name in model.features})

    def bin_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tier, chunk in (
            item for batch in batches for item in _split_by_tier(batch).items()
        ):
            bins = models[tier].bins([chunk[name] for name in models[tier].features]).T
            buffers = [None, pa.py_buffer(bins.tobytes())]
            packed = pa.Array.from_buffers(
                pa.binary(bins[0].nbytes), len(bins), buffers
            )
            residual = pc.subtract(chunk["unit_sales"], models[tier].train_mean)
            output = chunk.select(["tier", "is_train"]).append_column(
                "bins", packed.cast(pa.binary())
            )
            yield output.append_column("residual", residual)

    is_train = (col("split") == TRAIN).cast("byte").alias("is_train")
    input_df = df.filter(col("tier").isin(list(models)))
    input_df = input_df.select(
        "tier", is_train, _number("unit_sales"), *map(_number, features)
    )
    return input_df.mapInArrow(
        bin_batches, "tier string, is_train byte, bins binary, residual double"
    )


def _aggregate_by_bins(binned_df: DataFrame, units: Mapping[str, float]) -> DataFrame:
    """Aggregate identical bins into a `rows` count and a mean `residual`, summed in fixed point."""
    unit = create_map(*(lit(item) for pair in units.items() for item in pair))[
        col("tier")
    ]
    sums_df = binned_df.groupBy("tier", "is_train", "bins").agg(
        F.count("*").alias("rows"),
        F.sum(rint(col("residual") / unit).cast("long")).alias("residual"),
    )
    return sums_df.withColumn("residual", col("residual") / col("rows") * unit)


def _update_residuals(blocks_df: DataFrame, orders: list[_PassRequest]) -> DataFrame:
    def update_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tier, (*passthrough, bins, residuals) in (
            b for batch in batches for b in _iter_blocks(batch)
        ):
            for request in (r for r in orders if r.tier == tier):
                residuals[request.candidate] = request.residual(bins, residuals)
            yield array_row(*passthrough, bins, residuals, tier=tier)

    active_df = blocks_df.filter(col("tier").isin([request.tier for request in orders]))
    return active_df.mapInArrow(update_blocks, blocks_df.schema)


def _compute_batch_stats(
    orders: list[_PassRequest], batch: pa.RecordBatch
) -> np.ndarray:
    stats = [np.zeros(request.size, np.int64) for request in orders]
    for tier, arrays in _iter_blocks(batch):
        for request, model_stats in zip(orders, stats):
            if request.tier == tier:
                model_stats += request.count(*arrays)
    return np.concatenate(stats)


def _iter_blocks(batch: pa.RecordBatch) -> Iterator[tuple[str, list[np.ndarray]]]:
    return zip(batch["tier"].to_pylist(), row_arrays(batch))


def _split_by_tier(batch: pa.RecordBatch) -> dict[str, pa.RecordBatch]:
    return {
        t: batch.filter(pc.equal(batch["tier"], t))
        for t in batch["tier"].unique().to_pylist()
    }


def _sum_tree_predictions(trees: Sequence[BinTree], bins: np.ndarray) -> np.ndarray:
    split_masks = SplitMaskCache(bins)
    total = np.zeros(bins.shape[1])
    for tree in trees:
        total += tree.value.take(tree.walked(split_masks))
    return total


def _model_metadata_columns(settings: BoostingConfig, train_mean: float) -> dict:
    return {
        "learning_rate": lit(settings.learning_rate),
        "max_leaves": lit(settings.max_leaves),
        "train_mean": lit(train_mean),
    }
