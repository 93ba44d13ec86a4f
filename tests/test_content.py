"""The text models, measured by held-out accuracy, and the tables that only ever grow."""

import json
import logging
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from bylines.content.embedding import DIMENSIONS, with_embedding
from bylines.queries import content
from bylines.sources.inline import inline_table
from bylines.sources.raw import source_path
from tests.support.brute_force import normalize_rows
from tests.support.comparison import to_sorted_tuples
from tests.support.interruption import Stopped, crash_after_writes
from tests.support.records import NON_MEMBER_AFFILIATION, NORTH, article, author, vector

ADA = author("Ada One", NORTH)


def test_every_text_gets_a_unit_vector_from_all_of_its_words(spark):
    long = "granite " * 20_000
    texts = [
        "",
        "query:\nTitle:/",
        "Granite, GRANITE",
        "granite granite",
        long,
        long + "basalt",
    ]
    rows = inline_table(spark, enumerate(texts), "id int, embedding_input string")
    vectors = np.array(
        [embedding for _, embedding in to_sorted_tuples(with_embedding(rows))]
    )
    assert vectors.shape == (len(texts), DIMENSIONS)
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-9)
    assert (vectors[2] == vectors[3]).all()
    assert (vectors[4] != vectors[5]).any()


def test_articles_of_one_journal_are_embedded_closer(spark, large, caplog):
    caplog.set_level(logging.INFO, "bylines")
    added = content.fill_article_vectors(spark, large.data_dir).collect()
    assert f"fill_article_vectors: {len(added)} articles are pending" in caplog.messages
    assert f"fill_article_vectors: stored {len(added)} rows (append)" in caplog.messages
    articles = large.rows("dim_article_without_language")
    assert sorted(row.article_doi for row in added) == sorted(
        row["article_doi"] for row in articles if not row["has_embedding"]
    )
    journal = {
        r["article_doi"]: r["container_title"] for r in large.rows("article_attributes")
    }
    journals = np.array([journal[row.article_doi] or row.article_doi for row in added])
    vectors = np.array([row.embedding for row in added])
    pairs = np.triu_indices(len(added), 1)
    cosines = (vectors @ vectors.T)[pairs]
    same = (journals[:, None] == journals)[pairs]
    assert same.sum() >= 1_000
    assert cosines[same].mean() > cosines[~same].mean() + 0.02


def test_an_exemplar_is_nearest_to_others_of_its_area(spark, sample):
    rows = content.embed_exemplars(spark, sample.data_dir).collect()
    assert len(rows) == sample.table("exemplar_text_inputs").num_rows
    areas, dois, vectors = map(np.array, zip(*rows))
    cosines = np.where(dois[:, None] == dois, -2, vectors @ vectors.T)
    assert (areas[cosines.argmax(axis=1)] == areas).mean() >= 0.5


def test_embedded_articles_get_the_usual_area_of_their_journal_once(
    spark, large, warehouse
):
    found = to_sorted_tuples(
        content.embed_and_classify_articles(spark, large.data_dir, warehouse.root)
    )
    dois, vectors = zip(
        *to_sorted_tuples(warehouse.table("fill_article_vectors").read())
    )
    codes, _, exemplars = zip(
        *to_sorted_tuples(warehouse.table("embed_exemplars").read())
    )
    nearest = np.argsort(
        -(np.array(vectors) @ np.array(exemplars).T).round(9), kind="stable"
    )
    voters = np.array(codes)[nearest[:, :5]].tolist()
    assert found == [
        (doi, *Counter(v).most_common(1)[0], v) for doi, v in zip(dois, voters)
    ]

    journal = {
        r["article_doi"]: r["container_title"] for r in large.rows("article_attributes")
    }
    usual = defaultdict(Counter)
    for row in large.rows("classify_research_area"):
        usual[journal.get(row["article_doi"])][row["area_code"]] += 1
    tallies = [(usual[journal[doi]], code) for doi, code, *_ in found if journal[doi]]
    assert (
        np.mean(
            [tally[code] == max(tally.values()) for tally, code in tallies if tally]
        )
        >= 0.5
    )

    again = content.embed_and_classify_articles(spark, large.data_dir, warehouse.root)
    assert to_sorted_tuples(again) == found


def test_each_of_hundreds_of_areas_is_learned(spark, raw_tables):
    stems = {
        f"A{n}": "".join(chr(97 + int(digit)) for digit in f"{n:03}")
        for n in range(520)
    }
    titles = {code: [f"On {stem}ology for {stem}ists"] for code, stem in stems.items()}
    data_dir = raw_tables(
        article_records=[
            article(code.lower(), ADA, title=title) for code, title in titles.items()
        ],
        area_exemplars=[
            (code, code, json.dumps({"title": titles[code]})) for code in titles
        ],
    )
    found = dict(content.classify_area_from_text(spark, data_dir).collect())
    assert found == {code.lower(): code for code in titles}


def test_languages_agree_with_the_declared_ones(spark, sample):
    rows = content.classify_article_language(spark, sample.data_dir).collect()
    assert len(rows) == sample.table("member_articles").num_rows
    assert (
        np.mean(
            [r.language == r.declared_language for r in rows if r.declared_language]
        )
        >= 0.93
    )


def test_a_members_declared_language_is_neither_learned_nor_trusted(spark, raw_tables):
    outsider = author("Bo Two", NON_MEMBER_AFFILIATION)
    french = {"title": ["les fleurs et les arbres de la montagne"], "language": "fr"}
    data_dir = raw_tables(
        article_records=[
            article(
                "out",
                outsider,
                title=["the weather of the northern hills"],
                language="en",
            ),
            article("a", ADA, title=["The hills and the weather"], language="xx"),
            article("b", ADA, abstract="<p>Les arbres de la ville</p>", language="en"),
            article("c", ADA, title=["12 + 3"]),
            article("d", ADA, title=["山"]),
        ],
        area_exemplars=[("A1", "e", json.dumps(french)), ("A1", "f", None)],
    )
    *found, unseen_script = to_sorted_tuples(
        content.classify_article_language(spark, data_dir)
    )
    assert found == [("a", "en", "xx"), ("b", "fr", "en"), ("c", "n/a", None)]
    assert unseen_script[1] in ("en", "fr")


def test_areas_from_text_agree_with_those_from_vectors(spark, sample):
    from_text = dict(content.classify_area_from_text(spark, sample.data_dir).collect())
    assert len(from_text) == sample.table("member_articles").num_rows
    both = [
        r
        for r in sample.rows("classify_research_area")
        if r["article_doi"] in from_text
    ]
    assert (
        np.mean([from_text[row["article_doi"]] == row["area_code"] for row in both])
        >= 0.75
    )


def test_similar_articles_are_nearly_the_nearest(spark, large):
    vectors = {}
    for row in pq.read_table(
        source_path(large.data_dir, "article_vectors")
    ).to_pylist():
        doi, embedding = row["doi"].lower(), row["embedding"]
        if embedding and len(embedding) == 32 and any(embedding):
            vectors[doi] = max(embedding, vectors.get(doi, embedding))
    dois = sorted(vectors)
    position = {doi: index for index, doi in enumerate(dois)}
    unit = normalize_rows([vectors[doi] for doi in dois])
    fifth = [np.partition(unit @ row, -6)[-6] for row in unit]

    found = to_sorted_tuples(content.approx_similar_articles(spark, large.data_dir))
    assert [row[:2] for row in found] == [
        (doi, rank) for doi in dois for rank in range(1, 6)
    ]
    assert found == sorted(found, key=lambda row: (row[0], -row[3], row[2]))
    assert len({(doi, other) for doi, _, other, _ in found if doi != other}) == len(
        found
    )
    true = [unit[position[doi]] @ unit[position[other]] for doi, _, other, _ in found]
    assert np.allclose([row[3] for row in found], true, rtol=0, atol=1e-8)
    assert (
        np.mean([cosine >= fifth[position[doi]] - 0.02 for doi, _, _, cosine in found])
        >= 0.9
    )


@pytest.mark.parametrize(
    "query",
    [
        content.fill_article_vectors,
        content.fill_article_keywords,
        content.classify_research_area,
        content.classify_article_language,
    ],
)
def test_only_missing_articles_are_added_and_stored_ones_stay(
    spark, raw_tables, warehouse, query
):
    def corpus(dois: str, title: str, area: str) -> str:
        exemplar = json.dumps({"title": [title], "language": area})
        return raw_tables(
            article_records=[
                article(doi, ADA, title=[f"{title} {doi * 4}"]) for doi in dois
            ],
            article_vectors=[(f"outside-{doi}", vector(1)) for doi in dois],
            exemplar_vectors=[(area, None, vector(1))],
            area_exemplars=[(area, "e", exemplar)],
        )

    table = warehouse.table(query.__name__)
    query(spark, corpus("a", "granite", "A1"), warehouse.root)
    [first] = to_sorted_tuples(table.read())

    changed = corpus("ab", "basalt", "B1")
    with pytest.raises(Stopped), crash_after_writes(query.__name__):
        query(spark, changed, warehouse.root)
    for _ in range(2):
        returned = query(spark, changed, warehouse.root)
        kept, added = to_sorted_tuples(table.read())
        assert kept == first
        assert added[1] != first[1]
    assert returned.count() == (0 if query is content.fill_article_vectors else 2)
