"""Test the corpus queries and pipeline against sample and empty tables."""

import html
import os
import random
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from bylines.llm import queries, recipe, sql
from bylines.llm.tables import read_table, tokenizer_file
from bylines.llm.token_files import read_tokens
from bylines.sources.raw import source_path
from tests.llm.corpus import documents, replace_random_words, prose, split
from tests.support.background import running
from tests.support.comparison import assert_same_rows, to_sorted_tuples

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings")
QUERIES = {
    name: query
    for name, query in vars(queries).items()
    if getattr(query, "__module__", None) == queries.__name__
    and not name.startswith("_")
} | {"pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    with running(spark, sample_dir, QUERIES) as futures:
        yield lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        to_sorted_tuples(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    )


@pytest.fixture
def database(sample_dir):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(source_path(sample_dir, table)).create_view(table)
    return connection


def test_source_mix_meets_each_target_word_count(results, texts):
    mix = results("source_mix")
    assert dict(to_sorted_tuples(mix, "doc_id", "size")) == {
        i: len(split(t)) for i, t in texts.items()
    }
    sources = mix.groupBy("source", "source_size", "target").sum("taken").collect()
    assert sum(row.target for row in sources) == pytest.approx(
        sum(row[1] for row in sources)
    )
    assert all(
        abs(sampled_words - target) <= 0.5 for _, _, target, sampled_words in sources
    )


def test_language_model_has_exact_counts_and_outperforms_unigram_baseline(
    results, texts, database
):
    train_ids = [
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 != 2
    ]
    database.register("training_ids", pa.table({"doc_id": train_ids}))
    scores = results("language_model_scores")
    expected = database.sql(sql.UNIGRAM_SCORES)
    assert_same_rows(scores.select(expected.columns), expected.to_arrow_table())
    assert scores.filter("held_out").count() == len(texts) - len(train_ids)
    gain = scores.filter("held_out").selectExpr(
        "sum(score - base_score) / sum(n_tokens)"
    )
    assert gain.first()[0] > 0.1


def test_token_export_matches_reference_tokenizer(results, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(recipe.TOKENIZER))
    expected = []
    start = 0
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, recipe.END_ID],
            "<u4",
        )
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert to_sorted_tuples(results("token_export")) == expected


def test_language_id_is_accurate_on_held_out_documents(spark, results, sample_dir):
    predictions = results("document_languages").join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_page_texts_match_article_elements(spark, results, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = to_sorted_tuples(read_table(spark, sample_dir, "pages"), "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert (
        to_sorted_tuples(results("page_texts"), "page_id", "text", "n_chars")
        == expected
    )


def test_exact_duplicates_share_class_and_have_text_removed(results, texts):
    classes = dict(
        to_sorted_tuples(results("near_duplicate_classes"), "doc_id", "class_id")
    )
    deduped_texts = dict(
        to_sorted_tuples(results("repeated_passages"), "doc_id", "text")
    )
    first_ids = {}
    duplicates = [
        (i, first_ids[text])
        for i, text in texts.items()
        if first_ids.setdefault(text, i) != i
    ]
    assert duplicates and all(
        classes[dup_id] == classes[original_id] for dup_id, original_id in duplicates
    )
    assert all(
        not deduped_texts[dup_id].strip()
        for dup_id, _ in duplicates
        if len(split(texts[dup_id])) >= 50
    )


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "benchmark_search", "source_divergence"]
)
def test_query_matches_reference_sql(results, database, name):
    expected = database.sql(getattr(sql, name.upper())).to_arrow_table()
    assert expected.num_rows > 0
    assert_same_rows(results(name), expected)


def test_flags_documents_containing_benchmark_items(spark, results, texts, sample_dir):
    benchmark = read_table(spark, sample_dir, "benchmark").collect()
    items = [" ".join(split(row.text)) for row in benchmark]
    expected = [
        (i,)
        for i, t in texts.items()
        if any(item in " ".join(split(t)) for item in items)
    ]
    assert (
        expected
        and to_sorted_tuples(
            results("benchmark_leaks").filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_held_out_toxicity_meets_false_positive_and_recall_thresholds(
    spark, results, sample_dir
):
    predictions = results("toxicity_scores").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        predictions.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.5


def test_pipeline_writes_contiguous_token_ranges(results):
    starts, lengths = np.array(
        to_sorted_tuples(results("pipeline"), "start", "n_tokens")
    ).T
    assert starts.tolist() == [0, *lengths.cumsum()[:-1]]


def test_empty_tables_produce_empty_results_with_same_schema(
    spark, results, sample_dir, tmp_path
):
    for table in TABLES:
        empty = pq.read_schema(source_path(sample_dir, table)).empty_table()
        pq.write_table(empty, source_path(str(tmp_path), table))
    with running(spark, str(tmp_path), QUERIES) as futures:
        for name, future in futures.items():
            assert (
                future.result().isEmpty()
                and future.result().dtypes == results(name).dtypes
            )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng, data_dir = random.Random(0), str(tmp_path)
    clean = [prose(rng, 100) for _ in range(60)]
    item = prose(rng, 20)
    # "blarg" is a made-up insult.
    texts = [*clean, *(["blarg", *prose(rng, 99)] for _ in range(20))]
    texts += [clean[0], replace_random_words(rng, clean[1], 1), prose(rng, 80) + item]
    rows = [
        (i, " ".join(text), None, "a" if i < 50 else None)
        for i, text in enumerate(texts)
    ]
    rows[60] = (60, "blarg " * 200_000, None, None)
    rows += [
        rows[2],
        (90, None, None, None),
        (91, "", None, None),
        (None, rows[3][1], None, "a"),
    ]
    labels = pa.table({"doc_id": range(75), "toxic": [0] * 60 + [1] * 15})
    pq.write_table(labels, source_path(data_dir, "labels"))
    items = pa.table({"item_id": [0], "text": [" ".join(item)]})
    pq.write_table(items, source_path(data_dir, "benchmark"))

    docs, ids_by_stage = documents(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == documents(spark, []).columns
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        ids_by_stage[name] = [doc_id for (doc_id,) in to_sorted_tuples(docs, "doc_id")]
    assert ids_by_stage["toxicity"] == [
        None,
        *sorted([*range(60), 2]),
        80,
        81,
        82,
        90,
        91,
    ]
    assert ids_by_stage["jaccard_join"] == [*range(60), 82, 90]
    assert ids_by_stage["decontamination"] == [*range(60), 90]
    # The null source's share is two thirds of 6,000 words, but the three-epoch cap is 3,000.
    assert len(set(ids_by_stage["mixing"][:30])) == 30
    assert ids_by_stage["mixing"][30:] == sorted([*range(50, 60), 90] * 3)
    assert ids_by_stage["token_output"] == ids_by_stage["mixing"]

    documents(spark, rows).write.parquet(source_path(data_dir, "documents"))
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/token files"])
    stored = to_sorted_tuples(
        read_tokens(spark, f"{data_dir}/token files"), "start", "doc_id"
    )
    assert stored == to_sorted_tuples(docs, "start", "doc_id")
