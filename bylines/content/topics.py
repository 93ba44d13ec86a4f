"""Topic similarity metrics based on the embeddings of an author's earlier and later articles.

An author's *profile* is the sum of the unit vectors of their articles. Vectors are pre-aggregated
by author and date before the cumulative sum, so even a prolific author's window partition has only
one row per date rather than one per article.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.content.areas import DIMENSIONS
from bylines.operators.joins import lookup
from bylines.sources.scratch import materialize
from bylines.staging.authors import distinct_author_ids

# A vector sum with a smaller norm is effectively zero and cannot be normalized.
_MIN_NORM = 1e-9


def compute_team_fit(articles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute each article's mean and minimum similarity of an author to their co-authors.

    Similarity is based on earlier work. The sum of an author's cosine similarities is derived from
    one dot product with the team's vector sum, which avoids a pairwise join. Only articles with at
    least two profiled authors are returned.
    """
    profiled = _with_profiles(articles, vectors).filter("past IS NOT NULL")
    window = "OVER (PARTITION BY article_sid)"
    with_totals = profiled.selectExpr(
        "article_sid",
        "past",
        f"count(*) {window} AS heads",
        f"{_vector_sum_sql('past', window)} AS total",
    )
    similarity = F.expr(f"({_dot_product_sql('past', 'total')} - 1) / (heads - 1)")
    by_article = with_totals.filter("heads > 1").groupBy("article_sid")
    return by_article.agg(F.count("*"), F.avg(similarity), F.min(similarity)).toDF(
        "article_sid", "profiled_authors", "topic_fit", "lowest_fit"
    )


def compute_direction_influence(articles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute how much more similar an article is to its authors' later work than earlier work.

    Only authors with both a past and a future profile, and articles with a vector, are included.
    """
    return (
        _with_profiles(articles, vectors)
        .dropna()
        .groupBy("article_sid")
        .agg(
            F.count("*").alias("author_count"),
            F.expr(f"avg({_dot_product_sql('vector', 'past')}) AS closeness_before"),
            F.expr(f"avg({_dot_product_sql('vector', 'future')}) AS closeness_after"),
        )
        .withColumn("direction_influence", F.expr("closeness_after - closeness_before"))
    )


def build_author_profiles(authorships: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build each author's normalized profile ``vector`` from distinct ``authorships``.

    Authors without a valid profile are dropped.
    """
    normalized = _normalize_vectors(vectors).select(
        F.md5("article_doi").alias("article_sid"), "vector"
    )
    vector_sum = F.expr(f"{_vector_sum_sql('vector')} AS vector")
    profiles = (
        authorships.join(normalized, "article_sid")
        .groupBy("author_sid")
        .agg(vector_sum)
    )
    return materialize(
        profiles.selectExpr("author_sid", _normalize_sql("vector"))
    ).dropna()


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    # Scale by the maximum absolute value first to avoid overflow and underflow when squaring.
    scaled = _safe_divide_sql(
        "vector", "greatest(array_max(vector), -array_min(vector))", 0
    )
    return vectors.withColumn("vector", F.expr(scaled)).selectExpr(
        "article_doi", _normalize_sql("vector")
    )


def _with_profiles(articles: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return the article, ``past`` and ``future`` unit vectors per article and named author."""
    author = F.explode(distinct_author_ids(with_nameless=False)).alias("author_sid")
    with_vectors = articles.join(_normalize_vectors(vectors), "article_doi", "left")
    authorships = materialize(
        with_vectors.select("article_sid", "publication_date", "vector", author)
    )

    def prefix_sum_sql(order: str) -> str:
        window = f"PARTITION BY author_sid ORDER BY publication_date {order}"
        return _vector_sum_sql(
            "own", f"OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        )

    keys = ["author_sid", "publication_date"]
    profiles = (
        authorships.groupBy(*keys)
        .agg(F.expr(f"{_vector_sum_sql('vector')} AS own"))
        .selectExpr(
            *keys,
            f"{prefix_sum_sql('ASC')} AS past",
            f"{prefix_sum_sql('DESC')} AS future",
        )
        .selectExpr(*keys, _normalize_sql("past"), _normalize_sql("future"))
    )
    return lookup(authorships, materialize(profiles), keys, "inner")


def _vector_sum_sql(vector: str, window: str = "") -> str:
    return (
        f"array({', '.join(f'sum({vector}[{i}]) {window}' for i in range(DIMENSIONS))})"
    )


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (dot, x) -> dot + x)"


def _normalize_sql(vector: str) -> str:
    return f"{_safe_divide_sql(vector, f'sqrt({_dot_product_sql(vector, vector)})', _MIN_NORM)} AS {vector}"


def _safe_divide_sql(vector: str, divisor: str, min_divisor: float) -> str:
    """Build SQL to divide ``vector`` by ``divisor``, evaluating the divisor only once.

    The result is null if the divisor is below ``min_divisor``.
    """
    quotient = (
        f"IF(divisor >= {min_divisor}, transform({vector}, x -> x / divisor), NULL)"
    )
    return f"transform(array({divisor}), divisor -> {quotient})[0]"
