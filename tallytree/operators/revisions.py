"""Apply revisions and withdrawals to delivered forecasts, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from tallytree.functions.numbers import finite_or_null
from tallytree.operators.deliveries import CELL_KEY
from tallytree.operators.joins import repartition_by_size

_VERSION_COLUMNS = ("issued_at", "revision_id", "predictions")


def to_revision_target(forecasts: DataFrame) -> DataFrame:
    """Build the deduplicated target table for revisions from the delivered forecasts."""
    value_cols = [
        finite_or_null(name).alias(name) for name in ("unit_sales", "predictions")
    ]
    deduplicated = repartition_by_size(
        forecasts.select(*CELL_KEY, *value_cols), CELL_KEY
    ).distinct()
    return deduplicated.selectExpr(
        "*",
        "CAST(NULL AS bigint) AS revision_id",
        "CAST(NULL AS timestamp_ntz) AS issued_at",
    )


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each cell's latest revision by `issued_at`, breaking ties by highest `revision_id`.

    A null prediction marks a withdrawal.
    """
    cleaned = revisions.withColumn("predictions", finite_or_null("predictions"))
    latest = cleaned.groupBy(*CELL_KEY).agg(
        F.max(struct(*_VERSION_COLUMNS)).alias("winner")
    )
    return latest.select(*CELL_KEY, "winner.*")


def apply_revisions(stored: DataFrame, winners: DataFrame) -> DataFrame:
    """Upsert revisions, keeping the newer of each cell's stored and incoming versions.

    A withdrawn cell remains as a tombstone that `filter_active_forecasts` excludes. This prevents
    an older revision from restoring it and preserves its actual value for newer revisions.
    """
    updates = winners.selectExpr(
        *CELL_KEY, *(f"{name} AS new_{name}" for name in _VERSION_COLUMNS)
    )
    is_newer = """
        new_revision_id IS NOT NULL AND (
            revision_id IS NULL
            OR new_issued_at > issued_at
            OR new_issued_at = issued_at AND new_revision_id > revision_id
        )
    """
    return stored.join(updates, list(CELL_KEY), "full").selectExpr(
        *CELL_KEY,
        "unit_sales",
        *(f"if({is_newer}, new_{name}, {name}) AS {name}" for name in _VERSION_COLUMNS),
    )


def filter_active_forecasts(stored: DataFrame) -> DataFrame:
    """Return the forecasts that have not been withdrawn."""
    active = stored.filter("revision_id IS NULL OR predictions IS NOT NULL")
    return active.select(*CELL_KEY, "unit_sales", "predictions", "revision_id")
