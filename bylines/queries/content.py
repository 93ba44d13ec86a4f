"""Queries for article embeddings, research areas, languages and keywords."""

from pyspark.sql import DataFrame, SparkSession

from bylines.content import areas, classification, counterparts, topics, trends
from bylines.plans import tables
from bylines.plans.run import Run
from bylines.plans.stored_run import StoredRun, store_table
from bylines.staging.articles import BYLINE_FIELDS


def fill_article_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Embed the member articles that have no vector yet, and return the appended rows.

    Logs the pending and appended article counts. Rerunning appends nothing.
    """
    run = StoredRun(spark, data_dir, output_dir, store=[tables.fill_article_vectors])
    run.keep(tables.fill_article_vectors)
    return spark.read.parquet(run.table(tables.fill_article_vectors).writes()[-1].path)


def embed_exemplars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a vector for each exemplar, using the same text model as ``fill_article_vectors``."""
    return store_table(spark, data_dir, output_dir, tables.embed_exemplars)


def embed_and_classify_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a research area for each member article that the external model has not embedded.

    The local model embeds those articles and the exemplars, and the five nearest exemplars vote.
    Only stored vectors without a stored area are classified, so rerunning appends nothing.
    """
    target_recipe = tables.embed_and_classify_articles
    stored_recipes = [
        tables.embed_exemplars,
        tables.fill_article_vectors,
        target_recipe,
    ]
    return StoredRun(spark, data_dir, output_dir, stored_recipes).keep(target_recipe)


def classify_research_area(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the most common area among the five nearest exemplars of each unclassified article.

    Neighbors are ranked by cosine similarity of the external model's vectors, and ``votes``
    indicates the confidence of the result.
    """
    return store_table(spark, data_dir, output_dir, tables.classify_research_area)


def article_research_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension keys of each classified article and its research area.

    The respective key is null for a non-member article or an area missing from the hierarchy.
    """
    return tables.article_research_area(Run(spark, data_dir))


def classify_area_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a research area for every member article from its text, with or without a vector.

    The classifier is trained on the exemplars and covers recent articles that have no vector yet.
    """
    run = Run(spark, data_dir)
    articles = run.plan(tables.language_inputs)
    return classification.predict_areas_from_text(articles, run.plan(tables.exemplars))


def classify_article_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the language detected in the titles and abstract of each unclassified member article.

    The declared language is often missing and sometimes wrong, so it is only shown for comparison.
    """
    return store_table(spark, data_dir, output_dir, tables.classify_article_language)


def fill_article_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the five most distinctive terms of each member article that has no keywords yet.

    Document frequency is computed over all current member articles. Stored keywords are never
    rewritten.
    """
    return store_table(spark, data_dir, output_dir, tables.fill_article_keywords)


def approx_similar_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbors for every article that has a vector.

    Recall is about 90% or higher. The cosine similarities are exact.
    """
    vectors = areas.article_vectors(Run(spark, data_dir).source("article_vectors"))
    return areas.find_similar_articles(vectors)


def team_topic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic similarity of each member article's authors, based on their prior work.

    A low ``lowest_fit`` with a high ``topic_fit`` indicates an author from a different field.
    """
    return topics.compute_team_fit(*_load_bylines_and_vectors(Run(spark, data_dir)))


def research_direction_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far the later work of an article's authors shifted towards its topic.

    The score is positive if their later work is more similar to the article than their prior work.
    """
    return topics.compute_direction_influence(
        *_load_bylines_and_vectors(Run(spark, data_dir))
    )


def cross_member_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each member author to an author with very similar topics at every other member.

    The two have not co-authored an article yet, so each row is a potential new collaboration.
    """
    run = Run(spark, data_dir)
    tables.parse_sources(run, BYLINE_FIELDS)
    vectors = areas.article_vectors(run.source("article_vectors"))
    return counterparts.find_cross_member_partners(
        run.keep(tables.resolved_collaborations), vectors
    )


def keyword_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score whether each member article's keywords were rising or falling in popularity.

    The score ranges from -1 to 1 and compares the three years before the article with the three
    before those, so it uses only data available at publication.
    """
    return trends.compute_keyword_trends(Run(spark, data_dir).keep(tables.dated_texts))


def _load_bylines_and_vectors(run: Run) -> tuple[DataFrame, DataFrame]:
    return run.plan(tables.member_bylines), areas.article_vectors(
        run.source("article_vectors")
    )
