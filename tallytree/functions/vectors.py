"""Arithmetic on time series stored as one row per series, with one array element per date.

Formulas are SQL expressions written for a single date. A formula that references a vector column
is evaluated elementwise; any other formula is evaluated once per series.
"""

import re
from collections.abc import Collection, Mapping, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, expr

_IDENTIFIER_PATTERN = re.compile(r"\b[A-Za-z_]\w*\b(?!\()")


def get_vector_columns(df: DataFrame) -> list[str]:
    """Return the names of the array columns."""
    return [name for name, dtype in df.dtypes if dtype.startswith("array<")]


def extract_identifiers(formula: str) -> set[str]:
    """Return the identifiers in a formula that could be column references."""
    return set(_IDENTIFIER_PATTERN.findall(formula))


def elementwise(formula: str, vector_cols: Collection[str]) -> Column:
    """Evaluate a formula elementwise over nullable vector columns, or once if none are given.

    The vectors are passed as arguments to a higher-order function. If the lambda indexed them
    instead, the optimizer could inline their expressions and recompute them for every element.
    """
    names = sorted(vector_cols)
    coalesced = [f"coalesce({name}, array())" for name in names]
    if not names:
        return expr(formula)
    if len(names) == 1:
        return expr(f"transform({names[0]}, {names[0]} -> {formula})")
    if len(names) == 2:
        return expr(
            f"zip_with({', '.join(coalesced)}, ({', '.join(names)}) -> {formula})"
        )
    fields = {name: f"_cell.`{index}`" for index, name in enumerate(names)}
    element_sql = _IDENTIFIER_PATTERN.sub(
        lambda match: fields.get(match[0], match[0]), formula
    )
    return expr(
        f"transform(arrays_zip({', '.join(coalesced)}), _cell -> {element_sql})"
    )


def with_formulas(df: DataFrame, formulas: Mapping[str, str]) -> DataFrame:
    """Add or replace columns by evaluating the given formulas."""
    vector_cols = set(get_vector_columns(df))
    columns = {
        name: elementwise(sql, extract_identifiers(sql) & vector_cols)
        for name, sql in formulas.items()
    }
    return df.withColumns(columns)


def vector_sum(vector: Column | str) -> Column:
    """Aggregate: sum equal-length arrays of doubles elementwise, with map-side aggregation."""
    return vector_to_array(Summarizer.sum(array_to_vector(vector)))


def sum_by_group(
    df: DataFrame, keys: Sequence[Column | str], aliases: Mapping[str, str]
) -> DataFrame:
    """Sum scalar and vector columns per group. `aliases` maps each column to its output name.

    Vectors are concatenated and summed once, since each vector aggregate is expensive per group.
    """
    vector_cols = [name for name in get_vector_columns(df) if name in aliases]
    aggs = [
        expr(f"sum({name}) AS {aliases[name]}")
        for name in aliases
        if name not in vector_cols
    ]
    if vector_cols:
        aggs.append(vector_sum(concat(*vector_cols)).alias("_joined"))
    length_sql = f"int(size(_joined) div {len(vector_cols)})"
    slice_exprs = [
        f"slice(_joined, {index} * {length_sql} + 1, {length_sql}) AS {aliases[name]}"
        for index, name in enumerate(vector_cols)
    ]
    return df.groupBy(*keys).agg(*aggs).selectExpr("*", *slice_exprs).drop("_joined")


def explode_vectors(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, zipping and exploding the vectors into one row per element."""
    vector_cols = [name for name in get_vector_columns(df) if name in columns]
    scalar_cols = [name for name in columns if name not in vector_cols]
    return df.selectExpr(
        *scalar_cols, f"inline(arrays_zip({', '.join(vector_cols)}))"
    ).select(*columns)
