"""Citation counts and PageRank among member articles.

A reference is matched by DOI, falling back to all articles with the same title. Titles such as
"Editorial" are shared by many articles, so joining references to articles on title would fan out.
Both sides are aggregated by title instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions import json
from bylines.operators.joins import lookup
from bylines.operators.pagerank import page_rank
from bylines.sources.scratch import materialize
from bylines.staging.articles import ATTRIBUTES, PUBLICATION_DATE

_CITATION = json.struct(
    ref_doi=json.text("DOI"), ref_article_title=json.text("article-title")
)

# Fields required in the ``article_index`` passed to the functions in this module.
CITATION_FIELDS = {
    "title": ATTRIBUTES["title"],
    "publication_date": PUBLICATION_DATE,
    "citations": json.items("reference", _CITATION),
}


def cited_counts(article_index: DataFrame) -> DataFrame:
    """Count the articles each article cites, including self-citations. DOIs are not normalized."""
    article_index = _with_title_digests(article_index)
    title_counts = article_index.groupBy("title").agg(F.count("*").alias("title_size"))
    matches_per_title = (
        _citation_targets(article_index, F.col("ref_doi"))
        .groupBy("article_sid", "title")
        .agg(
            F.expr("bool_or(cited_sid IS NULL) AS by_title"),
            F.expr("count(cited_sid) AS by_doi"),
        )
    )
    return (
        lookup(matches_per_title, title_counts, ["title"])
        .selectExpr("article_sid", "IF(by_title, title_size, by_doi) AS cited")
        .union(article_index.selectExpr("article_sid", "0L"))
        .groupBy("article_sid")
        .agg(F.sum("cited").alias("cited_member_count"))
    )


def citing_counts(article_index: DataFrame) -> DataFrame:
    """Count the other articles citing each article and find their earliest publication date."""
    title_window = Window.partitionBy("article_sid", "title")
    has_title_citation = F.bool_or(F.isnull("cited_sid")).over(title_window)
    citations = materialize(
        _citation_targets(article_index, F.lower("ref_doi")).withColumn(
            "by_title", has_title_citation
        )
    )
    title_citations = citations.filter("cited_sid IS NULL")

    # Exclude articles that also cite the target by title, to avoid double counting.
    doi_only_counts = (
        citations.filter("NOT by_title AND cited_sid != article_sid")
        .groupBy(F.col("cited_sid").alias("article_sid"))
        .agg(
            F.expr("count(*) AS doi_citers"),
            F.expr("min(publication_date) AS doi_date"),
        )
    )
    # Keep the two earliest dates, since the first may be a self-citation that is excluded below.
    repeated_dates = "array_repeat(publication_date, IF(count > 1, 2, 1))"
    title_citation_counts = (
        title_citations.groupBy("title", "publication_date")
        .count()
        .groupBy("title")
        .agg(
            F.expr("sum(count) AS title_citers"),
            F.expr(
                f"slice(sort_array(flatten(collect_list({repeated_dates}))), 1, 2) AS dates"
            ),
        )
    )
    self_citations = title_citations.filter("is_own_title").selectExpr(
        "article_sid", "1 AS itself"
    )
    first_title_date = "get(dates, IF(get(dates, 0) = publication_date, itself, 0))"
    return (
        lookup(article_index, title_citation_counts, ["title"])
        .join(self_citations, "article_sid", "left")
        .join(doi_only_counts, "article_sid", "left")
        .fillna(0, ["doi_citers", "title_citers", "itself"])
        .selectExpr(
            "article_sid",
            "doi_citers + title_citers - itself AS citing_member_count",
            f"least(doi_date, {first_title_date}) AS first_cited_date",
        )
    )


def influence(article_index: DataFrame) -> DataFrame:
    """Compute each article's PageRank and in-degree in the graph of DOI-matched citations."""
    dois = (
        "array_distinct(transform(array_compact(citations.ref_doi), doi -> lower(doi)))"
    )
    references = article_index.selectExpr(
        "article_sid AS node", f"explode({dois}) AS article_doi"
    )
    targets = article_index.selectExpr("article_doi", "article_sid AS target")
    graph = materialize(
        lookup(references, targets, ["article_doi"], "inner")
        .filter("node != target")
        .select("node", "target")
        .union(article_index.selectExpr("article_sid", "NULL"))
        .groupBy("node")
        .agg(F.collect_list("target").alias("targets"))
    )
    in_degrees = (
        graph.select(F.explode("targets").alias("node")).groupBy("node").count()
    )
    scores = page_rank(graph).join(in_degrees, "node", "left").fillna(0, ["count"])
    return scores.toDF("article_sid", "influence", "citing_count")


def _with_title_digests(article_index: DataFrame) -> DataFrame:
    """Replace titles with 16-byte MD5 digests to reduce shuffle size, as only equality matters."""
    hashed_citation = (
        "struct(c.ref_doi, unhex(md5(c.ref_article_title)) AS ref_article_title)"
    )
    digests = {
        "title": "unhex(md5(title))",
        "citations": f"transform(citations, c -> {hashed_citation})",
    }
    return article_index.withColumns(
        {name: F.expr(digest) for name, digest in digests.items()}
    )


def _citation_targets(article_index: DataFrame, doi: Column) -> DataFrame:
    """Resolve references to ``cited_sid`` and ``title``, or only ``title`` if no DOI matches."""
    references = article_index.select(
        "article_sid",
        "publication_date",
        F.col("title").alias("own_title"),
        F.inline("citations"),
    ).withColumn("article_doi", doi)
    targets = article_index.selectExpr(
        "article_doi", "article_sid AS cited_sid", "title"
    )
    # Most references have no DOI. Skip null join keys, which would all shuffle to one partition.
    resolved = lookup(
        references.filter("article_doi IS NOT NULL"), targets, ["article_doi"]
    )
    return (
        resolved.unionByName(
            references.filter("article_doi IS NULL"), allowMissingColumns=True
        )
        .filter("cited_sid IS NOT NULL OR ref_article_title IS NOT NULL")
        .withColumn("title", F.expr("IF(cited_sid IS NULL, ref_article_title, title)"))
        .withColumn("is_own_title", F.expr("title = own_title"))
        .select("article_sid", "publication_date", "cited_sid", "title", "is_own_title")
        .repartition("article_sid")
        .distinct()
    )
