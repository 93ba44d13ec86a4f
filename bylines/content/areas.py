"""Research area classification and article similarity search using text embeddings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.arrays import is_valid_vector, majority_vote
from bylines.operators.joins import broadcast_if_small, lookup
from bylines.operators.nearest import nearest, build_searcher
from bylines.operators.vector_index import approximate_neighbours

DIMENSIONS = 32
NUM_NEIGHBOURS = 5


def filter_valid_vectors(raw: DataFrame) -> DataFrame:
    """Return ``article_doi`` and ``vector`` for rows with a valid, non-zero embedding."""
    valid = raw.filter(is_valid_vector("embedding", DIMENSIONS))
    return valid.selectExpr("lower(doi) AS article_doi", "embedding AS vector")


def article_vectors(raw: DataFrame) -> DataFrame:
    """Return one valid ``vector`` per article, keeping the lexicographically largest."""
    return (
        filter_valid_vectors(raw)
        .groupBy("article_doi")
        .agg(F.max("vector").alias("vector"))
    )


def classify(vectors: DataFrame, exemplar_vectors: DataFrame) -> DataFrame:
    """Return the majority ``area_code`` of each vector's nearest exemplars, with its ``votes``."""
    return build_classifier(exemplar_vectors)(vectors)


def build_classifier(exemplar_vectors: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a reusable version of ``classify`` that reads the exemplars only once."""
    exemplars = exemplar_vectors.filter(is_valid_vector("embedding", DIMENSIONS))
    search = build_searcher(
        exemplars.selectExpr("area_code label", "embedding vector"), NUM_NEIGHBOURS
    )
    return lambda vectors: _assign_majority_area(search(vectors)).drop("nearest_codes")


def classify_embedded(articles: DataFrame, exemplars: DataFrame) -> DataFrame:
    """Classify by the local model's ``embedding``, keeping the neighbours' ``nearest_codes``."""
    vectors = articles.selectExpr("article_doi", "embedding vector")
    candidates = exemplars.selectExpr("area_code label", "embedding vector")
    return _assign_majority_area(nearest(vectors, candidates, NUM_NEIGHBOURS))


def _assign_majority_area(neighbours: DataFrame) -> DataFrame:
    return neighbours.withColumn(
        "winner", majority_vote("neighbours.label")
    ).selectExpr(
        "article_doi",
        "winner.label area_code",
        "winner.votes",
        "neighbours.label nearest_codes",
    )


def link_to_dimensions(
    classified: DataFrame, articles: DataFrame, research_areas: DataFrame
) -> DataFrame:
    """Look up article and research area surrogate keys, leaving unmatched keys null."""
    area_ids = research_areas.selectExpr(
        "area_code", "md5(area_code) AS research_area_sid"
    )
    return (
        lookup(
            classified, broadcast_if_small(area_ids, area_ids.count()), ["area_code"]
        )
        .join(articles.select("article_doi", "article_sid"), "article_doi", "left")
        .select("article_doi", "article_sid", "research_area_sid")
    )


def get_linked_article_areas(linked: DataFrame) -> DataFrame:
    """Return ``article_sid`` and ``research_area_sid`` for rows where neither is null."""
    return linked.select("article_sid", "research_area_sid").dropna()


def find_similar_articles(vectors: DataFrame, k: int = 5) -> DataFrame:
    """Find ``k`` approximate nearest neighbours per article, ranked by exact cosine similarity."""
    neighbours = approximate_neighbours(
        vectors.withColumnRenamed("article_doi", "id"), k
    )
    return (
        neighbours.selectExpr("id", "posexplode_outer(neighbours)")
        .dropna()
        .selectExpr(
            "id AS article_doi",
            "pos + 1 AS similarity_rank",
            "col.label AS similar_doi",
            "col.cosine",
        )
    )
