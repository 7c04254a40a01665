"""Tests for template inference and article extraction on synthetic sites."""

from random import Random

import pytest

from tallytree.llm.extraction.markup import parse_html
from tallytree.llm.extraction.nesting import Placement, place_classes
from tallytree.llm.extraction.slots import Slots, Template
from tallytree.llm.extraction.templates import infer_templates, extract_main_text
from tests.llm.made_up import random_text, with_conflicting_columns, words
from tests.support import collect_as_dict

SCHEMA = "page_id long, url string, html string"

STANDALONE_PAGE_CASES = {
    "": "",
    "just  text &amp; 1 < 2": "just text & 1 < 2",
    "<nav>menu</nav><footer>end</footer>": "",
    "<p>un<b>bro</b>ken<br>line<p>next&nbsp;&#x41;&eacute;&lt;p&gt;": "unbroken line next Aé<p>",
    '<title>t</title><script>a="</p><p>"</script><!-- <p>no --><P a="x>y">yes</p></div>': "yes",
    "<head><style>p{}</style><body><p>kept<script>never closed": "kept",
    "<article><header><h1>T</h1><p>by me</header><p>a <a href=x>link</a><div class='top-ad'>buy"
    "</div><ul><li>i<li>j</ul><table><tr><td>k<td>l</table><p hidden>h<form>f</form>"
    "<article>comment</article></article><div id=comments>a far longer comment": "T a link i j k l",
    "<body class=has-sidebar><form><div class=cookieNotice>ok?</div><h1>T</h1><div><p>one<p>two"
    "</div><div><a href=x>a far longer list of links</a></div></form>": "T one two",
    "<header><h1>Site</h1></header><main><section><p>a</section><section><p>b c</section>": "a b c",
    "<header><h1>S</h1></header><div class=post-header><h1>T</h1>May</div><p>a b": "T a b",
    "<div>" * 20_000 + "deep": "deep",
}


def make_non_semantic_page(
    rng: Random, title: str, paragraphs: list[str], comments: int
) -> str:
    """Build an HTML page with no semantic markup to identify its sections."""
    links = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in words(rng, 5))
    replies = "".join(
        f"<div class=q><p>{random_text(rng, 60)}</p></div>" for _ in range(comments)
    )
    return (
        f"<html><body><div><ul>{links}</ul></div><div>We store crumbs on your device.</div>"
        f"<div><h1>{title}</h1><p>{'</p><p>'.join(paragraphs)}</p>"
        f"<div class=w><h4>Read next</h4><p>{random_text(rng, 6)}</p></div>"
        f"<p>Get our letter every week.</p></div><div>{random_text(rng, 25)}</div>"
        f"<div><h3>Readers say</h3>{replies}</div></body></html>"
    )


@pytest.mark.parametrize(
    "html", STANDALONE_PAGE_CASES, ids=range(len(STANDALONE_PAGE_CASES))
)
def test_extracts_main_text_without_template(html):
    assert (
        Slots(parse_html(html), Template()).main_text() == STANDALONE_PAGE_CASES[html]
    )


def test_template_extracts_articles_from_non_semantic_markup(spark, no_broadcasts):
    rng, rows, expected = Random(24), [], {}
    duplicate_article = ["Copied", *(random_text(rng, 50) for _ in range(3))]
    for page_id in range(60):
        # Some articles are shorter than their comments, and a third are duplicates of one article.
        unique_article = [
            random_text(rng, 3 if page_id % 7 == 0 else 50)
            for _ in range(rng.randint(3, 6))
        ]
        title, *paragraphs = duplicate_article if page_id % 3 == 0 else unique_article
        html = make_non_semantic_page(rng, title, paragraphs, comments=page_id % 4)
        rows.append((page_id, f"https://News.example/{page_id}", html))
        expected[page_id] = " ".join([title, *paragraphs])
    pages_df = spark.createDataFrame(rows, SCHEMA)
    templates_df = infer_templates(pages_df)
    assert (
        collect_as_dict(extract_main_text(pages_df, templates_df), "page_id", "text")
        == expected
    )
    assert all(
        Slots(parse_html(html), Template()).main_text() != expected[n]
        for n, _, html in rows
    )

    (template,) = templates_df.collect()
    (root,) = [entry.id for entry in template.classes if entry.parent is None]
    assert template.host == "news.example"
    assert {entry.parent for entry in template.classes} == {None, root}


def test_handles_edge_case_rows_and_host_with_duplicate_pages(spark):
    shared_html = (
        "<body><nav>x</nav><article><h1>Same</h1><p>on every page</p></article>"
    )
    rows = [
        (page_id, "http://copies.example/", f"{shared_html}<!-- {page_id} -->")
        for page_id in range(10)
    ]
    long_text = random_text(Random(25), 200_000)
    rows += [
        (10, None, shared_html),
        (11, "http://copies.example/", None),
        (None, "x", f"<p>{long_text} 😀"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame([*rows, rows[0]], SCHEMA))
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.page_id))
    assert (
        extracted_df.columns == [*pages_df.columns, "text", "n_chars"]
        and extracted_df.count() == 14
    )
    assert collect_as_dict(extracted_df.distinct(), "page_id", ["text", "n_chars"]) == {
        **dict.fromkeys(range(11), ("Same on every page", 18)),
        11: ("", 0),
        None: (f"{long_text} 😀", len(long_text) + 2),
    }


def test_handles_empty_input(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_classes_must_be_ordered_and_nested():
    tokens = [10, 20, 21, 20, 21, 30, 11, 31, 40, 41, 41, 40, 12, 99]
    class_by_token = {token: token // 10 for token in tokens if token != 99}
    assert place_classes(
        tokens, class_by_token, {1: (9,), 2: (5,), 3: (5,), 4: (5,)}
    ) == {
        1: Placement([10, 11, 12], None, None),
        2: Placement([20, 21], 1, 1),
    }
