"""Tests for the corpus jobs and pipeline against reference implementations on the sample tables."""

import hashlib
import re
import textwrap
import zlib
from html import unescape
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter
from pytest import approx

import corpus_pipeline
from tallytree.llm import jobs
from tallytree.llm.jobs_sql import URL_VERDICTS_SQL
from tallytree.llm.storage import store
from tallytree.llm.tokens import Vocabulary
from tests.llm import brute_force
from tests.llm.made_up import random_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dict, run_sql


def table(folder: str, name: str) -> pd.DataFrame:
    pdf = pd.read_parquet(Path(folder) / f"{name}.parquet")
    return pdf.set_index(pdf.columns[0])


@pytest.fixture(scope="module")
def texts(sample_folder):
    return table(sample_folder, "documents").text.to_dict()


def test_toxicity_scores(spark, sample_folder):
    scored = jobs.toxicity_scores(spark, sample_folder).toPandas().set_index("doc_id")
    assert list(scored.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scored.index
    ]
    labelled = table(sample_folder, "labels").join(scored)
    assert (labelled.predicted == labelled.toxic).mean() > 0.9


def test_page_texts(spark, sample_folder):
    articles = table(sample_folder, "pages").html.str.extract(
        "(?s)<article>(.*)</article>"
    )[0]
    expected = articles.map(
        lambda html: " ".join(unescape(re.sub("<.*?>", " ", html)).split())
    )
    assert (
        collect_as_dict(jobs.page_texts(spark, sample_folder), "page_id", "text")
        == expected.to_dict()
    )


def test_embedding_duplicates(spark, sample_folder):
    embeddings = table(sample_folder, "embeddings")
    edges = brute_force.cosine_links(
        np.stack(embeddings.embedding), embeddings.label.to_numpy(), 0.93
    )
    components = collect_as_dict(
        jobs.embedding_duplicates(spark, sample_folder), "vec_id", "component_id"
    )
    assert components == brute_force.connected_components(
        embeddings.index, embeddings.index.to_numpy()[edges]
    )


def test_benchmark_leaks(spark, sample_folder, texts):
    expected = brute_force.containment_scores(
        texts, table(sample_folder, "benchmark").text.to_dict()
    )
    item_counts = collect_as_dict(
        jobs.benchmark_leaks(spark, sample_folder), "doc_id", "n_items"
    )
    assert expected and item_counts == {
        doc_id: sum(d == doc_id for d, _ in expected) for doc_id in texts
    }


def test_language_model_scores(spark, sample_folder, texts):
    scored = (
        jobs.language_model_scores(spark, sample_folder)
        .toPandas()
        .sort_values("doc_id")
    )
    docs = [
        (texts[doc_id], zlib.crc32(b"%d" % doc_id) % 10 == 0)
        for doc_id in scored.doc_id
    ]
    counts = scored[["n_tokens", "n_known", "train_tokens", "base_score"]].to_numpy()
    assert counts == approx(np.array(brute_force.unigram_scores(docs)))
    assert (scored.score - scored.base_score)[scored.held_out].sum() > 0


def test_simhash_duplicates(spark, sample_folder, texts):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    clusters_df = jobs.simhash_duplicates(spark, sample_folder)
    assert collect_as_dict(clusters_df, "doc_id", ["fingerprint", "component_id"]) == {
        doc_id: (f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force.simhash_components(fingerprints).items()
    }


def test_url_verdicts(spark, sample_folder):
    assert_same_rows(
        jobs.url_verdicts(spark, sample_folder),
        run_sql(URL_VERDICTS_SQL, sample_folder),
    )


def test_packed_pieces(spark, sample_folder, texts):
    tokenizer = Vocabulary.load(jobs.TOKENIZER_FILE, jobs.EOS_TOKEN_ID).tokenizer()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for doc_id, t in texts.items()
    }
    position = 0
    pieces_df = jobs.packed_pieces(spark, sample_folder)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert piece.doc_tokens == len(token_ids)
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
    assert position == sum(map(len, ids_by_doc.values()))


def test_repeated_bytes(spark, sample_folder, texts):
    encoded_texts = [text.encode() for text in texts.values()]
    expected = {}
    for doc_id, text, spans in zip(
        texts, encoded_texts, brute_force.repeated_spans(encoded_texts, 400)
    ):
        removed_offsets = [offset for span in spans for offset in range(*span)]
        digest = hashlib.sha256(
            np.delete(np.frombuffer(text, np.uint8), removed_offsets)
        ).hexdigest()
        expected[doc_id] = (len(text), len(removed_offsets), len(spans), digest)
    actual_df = jobs.repeated_bytes(spark, sample_folder)
    assert collect_as_dict(actual_df, "doc_id", actual_df.columns[1:]) == expected


@pytest.mark.parametrize("job", [jobs.benchmark_leaks, jobs.deduplicated_lines])
def test_sql_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_folder, monkeypatch, job
):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    store(job(spark, sample_folder))
    assert len(plans) > 2 and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", str(plans)
    )


def test_each_stage_removes_expected_content(spark, sample_folder):
    rng = Random(26)
    item = table(sample_folder, "benchmark").text.iloc[0]
    clean_text = random_text(rng, 300)
    shared_line = random_text(rng, 12)
    # The toxic text is synthetic test data.
    texts = [
        f"{clean_text}\n{shared_line}",
        "you stupid worthless idiot " * 5,
        f"{random_text(rng, 50)}\n{shared_line}",
    ]
    texts += [textwrap.fill(texts[0], 500), f"{random_text(rng, 80)} {item}", None, ""]
    rows = [(doc_id, text, None, None, -1) for doc_id, text in enumerate(texts)]
    schema = jobs.read_table(spark, sample_folder, "documents").schema
    docs_df = input_df = with_conflicting_columns(
        spark.createDataFrame([*rows, rows[0]], schema)
    )
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, sample_folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [
        [0, 0, 2, 3, 4, 5, 6],
        [0, 0, 2, 3, 4, 5, 6],
        [0, 2, 4, 5],
        [0, 2, 5],
    ]
    assert collect_as_dict(docs_df, "doc_id", "n_chars") == {
        0: len(texts[0]),
        2: texts[2].index("\n"),
        5: None,
    }
    packed_df = corpus_pipeline.pack(spark, docs_df, sample_folder)
    assert {row.doc_id for row in packed_df.collect()} == {0, 2, 5}


def test_pipeline_packs_clean_documents_into_full_sequences(
    spark, sample_folder, texts
):
    pieces = corpus_pipeline.run(spark, sample_folder).toPandas()
    leaks = brute_force.containment_scores(
        texts, table(sample_folder, "benchmark").text.to_dict()
    )
    assert 0.75 * len(texts) < pieces.doc_id.nunique() < len(texts)
    assert min(doc_id for doc_id, _ in leaks) not in set(pieces.doc_id)
    assert (pieces.groupby("sequence_id").length.sum()[:-1] == 4096).all()
