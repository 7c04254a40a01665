"""Allow or block URLs using host and path rules stored in Bloom filter cascades.

Each rule is keyed by `host/path`. Truncating a URL to each rule shape (host label count, path
length) yields all of its candidate keys. The cascades are built against the candidate keys of the
whole corpus, so lookups are exact and pages are classified in one scan without a join or a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    call_function,
    col,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallytree.errors import InputError
from tallytree.llm.bloom import MAX_BYTES, build_cascade
from tallytree.llm.corpus import Corpus, text_or_empty
from tallytree.llm.storage import store
from tallytree.sources.scratch import store_with_metrics

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _lower_ascii(regexp_extract(url, _URL_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path without the query string or fragment; empty if there is no `://`."""
    return regexp_extract(url, _URL_PATTERN, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    url_column: str = "url",
    max_filter_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns, overwriting any that already exist.

    `rules` has a `host`, a `path` that is empty or starts with a slash, and a `verdict` of allow
    or block. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, with ties broken by the longer host. A rule listed with both
    verdicts blocks. Unmatched rows get a null `rule` and the `default` verdict. This includes null
    URLs and those without `://`, whose host and path are empty. Duplicate rows get the same verdict.
    """
    url = text_or_empty(url_column)
    corpus = Corpus(pages, url_column, url_column)
    parsed_urls = corpus.boxed(host=url_host(url), path=url_path(url))
    valid_rules, shapes = _validate_rules(rules)
    lookup_keys = _build_lookup_keys(shapes)

    candidate_keys = parsed_urls.select(explode(lookup_keys).alias("key"))
    rule_keys = valid_rules.select("key")
    block_keys = valid_rules.filter("blocks").select("key")
    cascades = (
        build_cascade(
            rule_keys, candidate_keys, pages.count() * len(shapes), max_filter_bytes
        ),
        build_cascade(block_keys, rule_keys, valid_rules.count(), max_filter_bytes),
    )
    broadcast_cascades = pages.sparkSession.sparkContext.broadcast(cascades)
    classified = parsed_urls.withColumn(
        "match", _first_matching_key(lookup_keys, broadcast_cascades)
    )
    is_blocked = col("match.blocks")
    output_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("match.rule"),
        "verdict": when(is_blocked, BLOCK).when(~is_blocked, ALLOW).otherwise(default),
    }
    return corpus.unboxed(classified, output_cols)


def _validate_rules(rules: DataFrame) -> tuple[DataFrame, list[tuple[int, int]]]:
    """Validate the rules and return them with `key` and `blocks`, plus their distinct shapes."""
    host = _lower_ascii(text_or_empty("host"))
    path = text_or_empty("path")
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    keyed_rules = rules.select(
        concat(host, path).alias("key"),
        (col("verdict") == BLOCK).alias("blocks"),
        size(split(host, r"\.")).alias("labels"),
        length(path).alias("characters"),
        (is_valid & text_or_empty("verdict").isin(ALLOW, BLOCK)).alias("is_valid"),
    )
    stored_rules, metrics = store_with_metrics(
        store, keyed_rules, invalid=F.min(when(~col("is_valid"), col("key")))
    )
    if metrics["invalid"] is not None:
        raise InputError(
            f"The rule '{metrics['invalid']}' has a faulty host, path or verdict"
        )
    return stored_rules, sorted(
        stored_rules.select("labels", "characters").distinct().collect()
    )


def _build_lookup_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build candidate keys from `host` and `path` for the given shapes, in precedence order."""

    def truncate_to_shape(shape: Column) -> Column:
        host = call_function("substring_index", col("host"), lit("."), -shape[0])
        key = concat(host, left(col("path"), shape[1]))
        return struct(length(key), length(host), key.alias("key"))

    shapes_sql = ", ".join(
        f"array({n_labels}, {path_length})" for n_labels, path_length in shapes
    )
    candidates = transform(
        expr(f"CAST(array({shapes_sql}) AS array<array<int>>)"), truncate_to_shape
    )
    return array_distinct(sort_array(candidates, asc=False)["key"])


def _first_matching_key(keys: Column, cascades: Broadcast) -> Column:
    @arrow_udf("struct<rule: string, blocks: boolean>")
    def find_first_match(candidates: pa.Array) -> pa.Array:
        rule_filter, block_filter = cascades.value
        encoded = candidates.flatten().dictionary_encode()
        distinct_keys = encoded.dictionary
        codes = encoded.indices.to_numpy()
        hits = np.flatnonzero(rule_filter.contains(distinct_keys)[codes])
        row_indices = pc.list_parent_indices(candidates).to_numpy()[hits]
        matched_rows, first_hits = np.unique(row_indices, return_index=True)
        match_codes = np.full(len(candidates), -1)
        match_codes[matched_rows] = codes[hits[first_hits]]
        key_indices = pa.array(match_codes, mask=match_codes < 0)
        is_blocked = pa.array(block_filter.contains(distinct_keys)).take(key_indices)
        return pa.StructArray.from_arrays(
            [distinct_keys.take(key_indices), is_blocked], ["rule", "blocks"]
        )

    return find_first_match(keys)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER_CASE, _UPPER_CASE.lower())
