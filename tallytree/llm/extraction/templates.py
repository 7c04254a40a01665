"""Infers each host's page template and uses it to extract article text.

Based on Arasu and Garcia-Molina (2003). Tokens that a template emits together have equal counts
on every page of a host. Spark groups tokens into equivalence classes by a sum of hashes that
fingerprints this occurrence vector. Large, frequent classes are validated for ordering and nesting
on every page, and those that pass form the template. The gaps in the template are its slots, and
each page votes for the slot with the most text. All statistics are aggregated per token, class or
slot, so no task has to hold all of a host's pages.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallytree.llm.corpus import Corpus, limit_arrow_batch_size, text_or_empty
from tallytree.llm.extraction.markup import Page, parse_html
from tallytree.llm.extraction.nesting import place_classes
from tallytree.llm.extraction.slots import Slots, Template
from tallytree.llm.storage import store
from tallytree.llm.urls import url_host
from tallytree.operators.skew import skew_join

_PLACEMENT_SCHEMA = "struct<id: long, tokens: array<long>, parent: long, slot: long>"
_PAGE_ANALYSIS_SCHEMA = (
    f"placed array<{_PLACEMENT_SCHEMA}>, vote array<long>, fixed long, filled long"
)


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for including an equivalence class in a template.

    A class must contain a tag, occur on at least `min_pages` pages and a `min_share` fraction of
    its host's pages, and be valid on a `min_valid` fraction of those. Text tokens must occur on at
    least `min_text_pages` pages, since a few articles may share a line by chance.
    """

    min_pages: int = 3
    min_share: float = 0.4
    min_valid: float = 0.8
    min_text_pages: int = 6


def infer_templates(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return one row of `host`, `classes` and `main_slots` for each host with an inferred template.

    Each class has its ordered `tokens` and the `parent` class and `slot` it is nested in. If a
    host's articles are mostly duplicates of one text, its template excludes all text tokens.
    """
    limit_arrow_batch_size(pages.sparkSession)
    sources = pages.select(text_or_empty(url_column), text_or_empty(html_column)).toDF(
        "url", "html"
    )
    sources = sources.withColumn("host", url_host(sources.url)).filter(
        "host != '' AND html != ''"
    )
    classes = store(_find_frequent_classes(sources, config))
    class_struct = struct("id", "pages", "is_regular", "tokens", "texts")
    host_classes = store(
        classes.groupBy("host").agg(collect_list(class_struct).alias("classes"))
    )
    joined = skew_join(sources, host_classes, ["host"], ["url", "html"])
    analyses = store(
        joined.select("host", _analyze_page("host", "html", "classes").alias("finding"))
    )

    placements = analyses.select("host", inline("finding.placed"))
    ordering_counts = placements.groupBy("host", "id", "tokens").agg(
        count("*").alias("valid"), F.min(struct("parent", "slot")).alias("nest")
    )
    most_frequent = F.max(struct("valid", "tokens", "nest")).alias("most")
    top_orderings = ordering_counts.groupBy("host", "id").agg(most_frequent)
    valid_classes = top_orderings.join(classes.drop("tokens"), ["host", "id"])
    valid_classes = valid_classes.filter(
        col("most.valid") >= config.min_valid * col("pages")
    )
    template_class = struct(
        "id",
        "is_regular",
        when(col("has_copies"), array_except("most.tokens", "texts"))
        .otherwise(col("most.tokens"))
        .alias("tokens"),
        "most.nest.parent",
        "most.nest.slot",
    )
    templates = valid_classes.join(_aggregate_slot_votes(analyses), "host").groupBy(
        "host"
    )
    return store(
        templates.agg(
            collect_list(template_class).alias("classes"),
            any_value("main_slots").alias("main_slots"),
        )
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    *,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add or replace the `text` and `n_chars` columns with each page's article text and its length.

    The text consists of the article's blocks in document order, decoded and joined by single
    spaces. Menus, headers, footers, sidebars, notices, ads, forms, scripts and comments are removed.
    By default, `templates` are inferred from `pages`. A page with no template, e.g. because its URL
    is null or its host has few pages, falls back to markup heuristics. Null HTML and pages without
    an article yield an empty string, and duplicate rows yield identical results.
    """
    limit_arrow_batch_size(pages.sparkSession)
    if templates is None:
        templates = infer_templates(
            pages, url_column=url_column, html_column=html_column
        )
    corpus = Corpus(pages, url_column, html_column)
    pages_with_host = corpus.boxed(host=url_host(text_or_empty(url_column)))
    joined = skew_join(pages_with_host, templates, ["host"], ["key"], "left")
    html = coalesce(corpus.boxed_text, lit(""))
    extracted = joined.withColumn(
        "text", _extract_page_text("host", html, "classes", "main_slots")
    )
    output_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return corpus.unboxed(extracted, output_columns)


def _find_frequent_classes(sources: DataFrame, config: TemplateConfig) -> DataFrame:
    """Find the large, frequent equivalence classes of tokens with identical per-page counts.

    A regular token, which occurs n times on every page that contains it, is treated as n roles
    that each occur once.
    """
    page_hash = xxhash64("html").alias("page")
    token_counts = sources.select("host", page_hash, inline(_count_tokens("html")))
    page_set_hash = F.sum(col("page").cast("decimal(20)"))
    count_vector_hash = F.sum(xxhash64("page", "n").cast("decimal(20)"))
    is_regular = F.min("n") == F.max("n")
    token_stats = token_counts.groupBy("host", "token", "is_text").agg(
        count("*").alias("pages"),
        xxhash64(when(is_regular, page_set_hash).otherwise(count_vector_hash)).alias(
            "id"
        ),
        is_regular.alias("is_regular"),
    )
    min_support = when(col("is_text"), config.min_text_pages).otherwise(
        config.min_pages
    )
    host_sizes = store(sources.groupBy("host").agg(count("*").alias("host_pages")))
    candidates = skew_join(
        store(token_stats.filter(col("pages") >= min_support)),
        host_sizes,
        ["host"],
        ["token"],
    )
    frequent_tokens = candidates.filter(
        col("pages") >= config.min_share * col("host_pages")
    )
    classes = frequent_tokens.groupBy("host", "id", "pages", "is_regular").agg(
        collect_list("token").alias("tokens"),
        collect_list(when(col("is_text"), col("token"))).alias("texts"),
    )
    return classes.filter(size("tokens") > size("texts"))


def _aggregate_slot_votes(analyses: DataFrame) -> DataFrame:
    """Rank each host's slots by vote count and flag hosts whose articles are mostly duplicates."""
    vote_counts = analyses.groupBy("host", "finding.vote").agg(
        count("*").alias("votes"),
        F.sum(col("finding.fixed") - col("finding.filled")).alias("excess"),
    )
    slot_votes = collect_list(when(col("vote").isNotNull(), struct("votes", "vote")))
    return vote_counts.groupBy("host").agg(
        sort_array(slot_votes, asc=False)["vote"].alias("main_slots"),
        (F.sum("excess") >= 0).alias("has_copies"),
    )


def _count_tokens(html_column: str) -> Column:
    entry_type = pa.struct(
        {"token": pa.int64(), "n": pa.int64(), "is_text": pa.bool_()}
    )

    def count_page_tokens(page: Page) -> list[tuple[int, int, bool]]:
        text_tokens = {block.token for block in page.blocks}
        return [
            (token, n, token in text_tokens)
            for token, n in Counter(page.tokens).items()
        ]

    @arrow_udf("array<struct<token: long, n: long, is_text: boolean>>")
    def count_tokens_udf(pages: pa.Array) -> pa.Array:
        return pa.array(
            map(count_page_tokens, _parse_pages(pages)),
            pa.list_(entry_type),
            size=len(pages),
        )

    return count_tokens_udf(html_column)


def _analyze_page(host_column: str, html_column: str, classes_column: str) -> Column:
    """Compute a page's valid classes, slot vote, and template and non-template article lengths."""
    long_list_type = pa.list_(pa.int64())
    placement_type = pa.struct(
        {"id": "int64", "tokens": long_list_type, "parent": "int64", "slot": "int64"}
    )
    length_fields = {"fixed": "int64", "filled": "int64"}
    result_type = pa.struct(
        {"placed": pa.list_(placement_type), "vote": long_list_type} | length_fields
    )

    def build_index(candidates: list[dict]) -> tuple[dict, dict, set]:
        class_by_token = {token: c["id"] for c in candidates for token in c["tokens"]}
        priorities = {
            c["id"]: (c["pages"], len(c["tokens"]), c["id"]) for c in candidates
        }
        return class_by_token, priorities, _get_regular_tokens(candidates)

    def analyze(
        page: Page, class_by_token: dict, priorities: dict, regular_tokens: set
    ) -> tuple:
        placements = place_classes(
            page.tokens, class_by_token, priorities, regular_tokens
        )
        tokens = {
            token for placement in placements.values() for token in placement.tokens
        }
        slots = Slots(page, Template(tokens, regular_tokens))
        vote, lengths = slots.fullest(), Counter()
        for block in slots.main_blocks():
            lengths[block.token in tokens] += len(block.text)
        placement_rows = [
            (class_id, p.tokens, p.parent, p.slot) for class_id, p in placements.items()
        ]
        return (
            placement_rows,
            vote if vote and vote[0] in tokens else None,
            lengths[True],
            lengths[False],
        )

    @arrow_udf(_PAGE_ANALYSIS_SCHEMA)
    def analyze_page_udf(
        hosts: pa.Array, pages: pa.Array, candidates: pa.Array
    ) -> pa.Array:
        indexes = _map_cached_by_host(build_index, hosts, candidates)
        return pa.array(
            [
                analyze(page, *index)
                for page, index in zip(_parse_pages(pages), indexes)
            ],
            result_type,
        )

    return analyze_page_udf(host_column, html_column, classes_column)


def _extract_page_text(
    host_column: str, html: Column, classes_column: str, slots_column: str
) -> Column:
    def build_template(
        classes: list[dict] | None, slots: list[list[int]] | None
    ) -> Template:
        tokens = {token for c in classes or () for token in c["tokens"]}
        return Template(tokens, _get_regular_tokens(classes or ()), slots or ())

    @arrow_udf("string")
    def extract_text_udf(
        hosts: pa.Array, pages: pa.Array, classes: pa.Array, slots: pa.Array
    ) -> pa.Array:
        templates = _map_cached_by_host(build_template, hosts, classes, slots)
        return pa.array(
            [s.main_text() for s in map(Slots, _parse_pages(pages), templates)],
            pa.string(),
        )

    return extract_text_udf(host_column, html, classes_column, slots_column)


def _get_regular_tokens(classes: Iterable[dict]) -> set[int]:
    return {token for c in classes if c["is_regular"] for token in c["tokens"]}


def _parse_pages(pages: pa.Array) -> Iterator[Page]:
    return (parse_html(page.as_py()) for page in pages)


def _map_cached_by_host(
    func: Callable, hosts: pa.Array, *columns: pa.Array
) -> Iterator:
    """Map `func` over rows, caching results by host. Column values must be constant per host."""
    cache = {}
    for row_index, host in enumerate(hosts.to_pylist()):
        if host not in cache:
            cache[host] = func(*(values[row_index].as_py() for values in columns))
        yield cache[host]
