"""Tests for the corpus queries and pipeline, run against the sample tables."""

import hashlib
import html
import operator
import os
import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from holdfast.llm import queries, statements, tables
from holdfast.llm.boilerplate import MainTextExtractor
from holdfast.llm.identifiers import KINDS
from holdfast.llm.toxicity import fit_severity
from holdfast.operators.frames import create_small_table
from holdfast.scratch import recorded_spools
from holdfast.sources.files import Location
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    random_words,
    with_conflicting_columns,
)
from tests.llm.test_personal_data import reference_matches
from tests.support import assert_rows_equal, simulate_executor_loss

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture
def sample(sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels", "pages", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture
def losing_executors(spark, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(*args, **kwargs):
        original_write(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.filter_interactions, statements.FILTER_INTERACTIONS_SQL),
        (queries.centroid_clusters, statements.CENTROID_CLUSTERS_SQL),
    ],
    ids=["passages", "contamination", "filters", "clusters"],
)
def test_query_matches_reference_sql_despite_executor_loss(
    spark, sample_dir, sample, losing_executors, query, sql
):
    assert_rows_equal(query(spark, sample_dir), sample(sql))


def test_near_duplicates_match_reference_sql(
    spark, sample_dir, sample, losing_executors
):
    actual_rows = sorted(queries.near_duplicate_components(spark, sample_dir).collect())
    expected_rows = sorted(sample(statements.NEAR_DUPLICATE_COMPONENTS_SQL))
    for row, (*expected, linked_ids) in zip(actual_rows, expected_rows, strict=True):
        assert list(row[:3]) == expected and row.linked_id in (linked_ids or [None])


def test_nearest_neighbours_have_high_recall(
    spark, sample_dir, sample, losing_executors
):
    expected = sample(
        """SELECT q.vec_id, v.vec_id FROM embeddings q JOIN embeddings v ON q.vec_id <> v.vec_id
           WHERE q.vec_id % 20 = 0 QUALIFY row_number() OVER (
               PARTITION BY q.vec_id ORDER BY -list_dot_product(q.embedding, v.embedding)) <= 20"""
    )
    actual = queries.nearest_neighbours(spark, sample_dir)[
        "query_id", "vec_id"
    ].collect()
    assert len(actual) == len(expected) and len(
        set(actual) & set(expected)
    ) >= 0.95 * len(expected)


def extract_article_text(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())


def test_main_texts_extracts_full_article(spark, sample_dir, sample, losing_executors):
    articles = [
        (page_id, url, extract_article_text(page))
        for page_id, url, page in sample("FROM pages")
    ]
    assert_rows_equal(
        queries.main_texts(spark, sample_dir), [(*row, len(row[2])) for row in articles]
    )


def test_repeated_boilerplate_is_removed_without_semantic_markup(spark, sample_dir):
    pages = queries.read(spark, str(Path(sample_dir).with_name("sf0.1")), "pages")
    generic_html = F.regexp_replace(
        "html", r"<(/?)(article|aside|footer|header|main|nav)\b", "<$1div"
    )
    stripped_pages = pages.withColumn(
        "html", F.regexp_replace(generic_html, ' (class|id|role)="[^"]*"', "")
    )
    texts = {
        row.page_id: row.text
        for row in MainTextExtractor().extract(stripped_pages).collect()
    }
    articles = {row.page_id: extract_article_text(row.html) for row in pages.collect()}
    assert all(article in texts[page_id] for page_id, article in articles.items())
    assert len(texts.items() & articles.items()) >= 0.95 * len(articles)
    baseline = (
        MainTextExtractor(min_pages=10**9)
        .extract(stripped_pages)["page_id", "text"]
        .collect()
    )
    assert len(dict(baseline).items() - articles.items()) > len(
        texts.items() - articles.items()
    )


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs, labels = (
        queries.read(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_severity(docs, labels.where("pmod(hash(doc_id), 4) > 0"), "toxic")
    held_out = labels.where("pmod(hash(doc_id), 4) = 0").selectExpr(
        "doc_id", "toxic AS label"
    )
    predictions = model.score(docs).join(held_out, "doc_id")
    confusion = Counter((row.label, row.toxic) for row in predictions.collect())
    assert (
        confusion[1, True] > 20 * confusion[0, True]
        and confusion[1, True] > 5 * confusion[1, False]
    )
    assert queries.toxicity_scores(spark, data_dir).count() == docs.count()


def test_personal_data_reports_all_matches_and_no_spans_for_clean_texts(
    spark, sample_dir, sample
):
    texts = dict(sample("SELECT doc_id, text FROM documents"))
    rows = queries.personal_data(spark, sample_dir).collect()
    for row in rows:
        matches = sorted(
            reference_matches(texts[row.doc_id]), key=lambda match: match[1]
        )
        expected_spans = [":".join(map(str, match)) for match in matches]
        assert list(row[1:5]) == [
            sum(match[0] == kind for match in matches) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)
    assert len(rows) == len(texts)


def test_language_model_beats_unigram_baseline_on_held_out_split(
    spark, sample_dir, losing_executors
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    training = scores[~scores.held_out]
    held_out = scores[scores.held_out]
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.score.sum() > held_out.base_score.sum()


def test_tokenisation_sharding_and_source_mix_cover_every_document(
    spark, sample_dir, sample
):
    sizes = sample("SELECT doc_id, strlen(text) + 1 FROM documents")
    sequences = queries.training_sequences(spark, sample_dir).collect()
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == dict(sizes).keys()
    assignments = queries.shard_assignment(spark, sample_dir).collect()
    assert_rows_equal([row[:2] for row in assignments], sizes)
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        16
    }
    mix = queries.source_mix(spark, sample_dir).toPandas()
    assert len(mix) == len(sizes) and (mix.taken <= 3 * mix["size"]).all()
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.02)


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample):
    ((benchmark_text,),) = sample("SELECT text FROM benchmark LIMIT 1")
    clean_texts = [
        *EDGE_CASE_TEXTS[:4],
        *EDGE_CASE_TEXTS[5:],
        *(" ".join(random_words(seed, 200)) for seed in range(30)),
    ]
    # The insults are synthetic test data.
    bad_texts = [
        "you stupid, worthless idiot",
        " ".join(replace_random_words(random_words(0, 200), 1, 2)),
        f"See: {benchmark_text}",
    ]
    rows = [
        (n, text, ["a", "b", None][n % 3])
        for n, text in enumerate(clean_texts + bad_texts)
    ]
    docs = create_small_table(
        spark, [*rows, rows[9], (None, "no id", "a")], DOCUMENTS_SCHEMA
    )
    docs = with_conflicting_columns(
        docs, "toxic", "size", "copies", "component_id", "row", "key"
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(tables.checkpoint_table(stage(spark, results[-1], sample_dir)))
    ids = [Counter(row.doc_id for row in result.collect()) for result in results]
    toxic_id, near_duplicate_id, contaminated_id = range(len(clean_texts), len(rows))
    assert [set(ids[n] - ids[n + 1]) for n in range(3)] == [
        {toxic_id},
        {9, near_duplicate_id},
        {contaminated_id},
    ]
    assert set(ids[4]) < set(ids[3]) and max(ids[4].values()) > 1 and ids[5] == ids[4]
    assert (
        results[4].columns
        == docs.columns
        == results[5].drop("epoch", "shard", "slot").columns
    )


def test_pipeline_shuffles_duplicates_and_deletes_intermediates(
    spark, sample_dir, losing_executors
):
    with recorded_spools() as checkpoints:
        result = corpus_pipeline.run(spark, sample_dir)
    assert [
        df for df in checkpoints if Location(spark, df.inputFiles()[0]).exists()
    ] == [result]
    ids = [row.doc_id for row in result.orderBy("shard", "slot").collect()]
    assert len(ids) - len(set(ids)) > 100 and sum(map(operator.eq, ids, ids[1:])) <= 3


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, toxic int",
        "benchmark": "item_id long, text string",
    }
    for name, schema in schemas.items():
        create_small_table(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_query_runs_without_library_installed_on_workers(sample_dir, tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from holdfast import build_session
from holdfast.llm.queries import benchmark_contamination
spark = build_session("local[1]", {{"spark.checkpoint.dir": "shared folder"}})
assert benchmark_contamination(spark, {sample_dir!r}).where("contaminated").count()
"""
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=environment, check=True
    )
