"""Tests for benchmark containment search against a brute-force reference."""

from random import Random

import pytest
from pytest import approx

from tallytree.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from tests.llm import brute_force
from tests.llm.made_up import documents, random_text, with_conflicting_columns
from tests.support import collect_as_dict


def benchmark(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "item_id long, text string")
    )


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(), ContaminationConfig(spare_values=1, broadcast_shingles=0)],
)
def test_containment_scores_match_brute_force(spark, no_broadcasts, search):
    rng = Random(4)
    sizes = [1, 3, 5, 6, 9, 14, 20, 21, 36, 37, 54, 300]
    items = dict(
        enumerate([*(random_text(rng, n) for n in sizes), None, "?!", "ha " * 9])
    )
    texts = [
        None,
        "",
        "ha ha ha ha ha",
        f"{random_text(rng, 60_000)} {items[5].upper()}",
    ]
    for item_id in range(len(sizes)):
        item_words = items[item_id].split()
        # Embed excerpts of every length around the threshold, with different punctuation.
        for length in range(int(0.7 * len(item_words)), len(item_words) + 1):
            texts.append(
                f"{random_text(rng, 30)} ({',\n'.join(item_words[:length])}) {random_text(rng, 9)}"
            )
    docs = dict(enumerate(texts))
    input_dfs = documents(spark, docs.items()), benchmark(spark, items.items())
    actual = collect_as_dict(
        find_contamination(*input_dfs, search), ["doc_id", "item_id"], "containment"
    )
    assert actual == approx(brute_force.containment_scores(docs, items))
    assert actual[3, 5] == 1 and min(actual.values()) == 0.8


def test_handles_duplicate_rows_null_ids_and_ties(spark):
    item = random_text(Random(5), 12)
    docs_df = documents(
        spark, [(1, item), (1, item), (None, item), (None, "clean"), (2, None)]
    )
    items_df = benchmark(spark, [(8, item), (8, item), (3, item)])
    flags = sorted(flag_contamination(docs_df, items_df).collect(), key=str)
    assert flags == [
        (1, True, 2, 3, 1.0),
        (1, True, 2, 3, 1.0),
        (2, False, 0, None, None),
        (None, False, 0, None, None),
        (None, True, 2, 3, 1.0),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_as_dict(clean_df, "doc_id", "text") == {None: "clean", 2: None}


def test_handles_empty_inputs(spark):
    rows = [(1, "some words of a text")]
    assert flag_contamination(documents(spark, []), benchmark(spark, rows)).isEmpty()
    assert drop_contaminated(documents(spark, rows), benchmark(spark, [])).count() == 1
