"""User-defined columns of the processed table, used as extra features in the item models.

The panel aliases them by index to avoid name collisions with the library's own columns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64
from pyspark.sql.types import BooleanType, NumericType

from tallytree.functions.numbers import finite_or_null, quoted
from tallytree.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class AddedColumn:
    """A user-defined column `name`, aliased as `column` in the panel. Strings are categorical."""

    name: str
    column: str
    is_category: bool

    @property
    def feature(self) -> str:
        """The name of the feature column that holds `number`."""
        return f"{self.column}_number"

    @property
    def number(self) -> Column:
        """The numeric feature value. Categorical values are encoded as a 48-bit hash.

        Hash encoding is stable across splits and runs, and needs no ranking or join.
        """
        value = col(self.column)
        if not self.is_category:
            return finite_or_null(value.cast("double"))
        return when(
            value.isNotNull(), shiftrightunsigned(xxhash64(value.cast("string")), 16)
        )

    def codes(self, panel: DataFrame) -> DataFrame:
        """Return the (field, value, code) lookup table for a categorical column."""
        values_df = panel.select(self.column).dropna().distinct()
        codes_df = values_df.select(
            lit(self.name), col(self.column).cast("string"), self.number
        )
        return codes_df.toDF("field", "value", "code")


def with_added_columns(processed_df: DataFrame) -> tuple[DataFrame, list[AddedColumn]]:
    """Alias the columns outside the processed schema, and return the result with their metadata."""
    extra_fields = [
        (f.name, f.dataType)
        for f in processed_df.schema
        if f.name not in SCHEMAS["processed"]
    ]
    added_columns = [
        AddedColumn(
            name, f"added{i}", not isinstance(data_type, NumericType | BooleanType)
        )
        for i, (name, data_type) in enumerate(extra_fields)
    ]
    aliased_columns = [
        col(quoted(added.name)).alias(added.column) for added in added_columns
    ]
    return processed_df.select(*SCHEMAS["processed"], *aliased_columns), added_columns
