"""Tests for URL rules and the underlying Bloom filter cascade."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tallytree.errors import ConfigurationError, InputError
from tallytree.llm import jobs
from tallytree.llm.bloom import build_cascade
from tallytree.llm.jobs_sql import URL_VERDICTS_SQL
from tallytree.llm.urls import apply_url_rules
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dict, run_sql, write_inputs

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://com/",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/A?x#y",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/x",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://.com/",
    "http://É.net/es/\nb",
    "x?u=http://a.net/fr/1#http://b.com/",
    "http://" + "a." * 5_000 + "net/fr/" + "b" * 100_000,
]


def make_rules_df(spark, *rows):
    return spark.createDataFrame(list(rows), "host string, path string, verdict string")


def test_verdicts_match_sql_for_edge_case_and_duplicate_urls(spark, tmp_path):
    pages = pa.table(
        {"page_id": [*range(len(EDGE_CASE_URLS))] * 2, "url": EDGE_CASE_URLS * 2}
    )
    folder = write_inputs(tmp_path, pages=pages)
    assert_same_rows(
        jobs.url_verdicts(spark, folder), run_sql(URL_VERDICTS_SQL, folder)
    )


def test_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).select(col("id").cast("string").alias("key"))
    cascade = build_cascade(
        universe_df.filter("key LIKE '%07'"), universe_df.union(universe_df), 1
    )
    keys = [str(i) for i in range(60_000)]
    assert cascade.contains(pa.array(keys)).tolist() == [
        key.endswith("07") for key in keys
    ]
    assert (
        len(cascade.levels) >= 3
        and cascade.levels[0].admits(pa.array(keys)).sum() > 1_000
    )
    assert sum(level.words.nbytes for level in cascade.levels) < 4_000
    with pytest.raises(ConfigurationError, match="more than 100 bytes"):
        build_cascade(universe_df, universe_df, 60_000, max_bytes=100)


def test_resolves_rule_ties_and_conflicts_and_preserves_other_columns(spark):
    urls = ["ftp://a.b.org/x/y", "ftp://c.org", "ftp://d.net/"]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url, "old") for url in urls], ["url", "Host"])
    )
    rules = [("a.b.org", "/x", "allow"), ("b.org", "/x/y", "block")]
    rules += [("C.org", "", "allow"), ("c.org", None, "block")]
    verdicts_df = apply_url_rules(
        pages_df, make_rules_df(spark, *rules), default="review"
    )
    assert len(verdicts_df.columns) == len(pages_df.columns) + 3
    assert "Exchange" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert collect_as_dict(verdicts_df, "host", ["rule", "verdict"]) == {
        "a.b.org": ("a.b.org/x", "allow"),
        "c.org": ("c.org", "block"),
        "d.net": (None, "review"),
    }


def test_handles_empty_inputs_and_rejects_invalid_rules(spark):
    pages_df = spark.createDataFrame([("http://a.com/",)], ["url"])
    assert collect_as_dict(
        apply_url_rules(pages_df, make_rules_df(spark)), "rule", "verdict"
    ) == {None: "allow"}
    assert apply_url_rules(
        pages_df.limit(0), make_rules_df(spark, ("com", "/", "block"))
    ).isEmpty()
    with pytest.raises(InputError, match="'comen'"):
        apply_url_rules(pages_df, make_rules_df(spark, ("com", "en", "block")))
