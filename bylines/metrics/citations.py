"""Attributes an article's citations to its authorships without double counting."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.operators.joins import lookup

CITATION_COLUMNS = ("article_citations", "institution_citations", "author_citations")
NORMALIZED_COLUMNS = tuple(f"normalized_{column}" for column in CITATION_COLUMNS)


def with_citations(authorships: DataFrame) -> DataFrame:
    """Add the ``CITATION_COLUMNS``, to be summed by article, institution and author respectively.

    Article citations are assigned to the first author, institution citations to the institution's
    lowest author id on the article, and author citations to every row.
    """
    institution_window = Window.partitionBy("article_sid", "institution_sid")
    is_min_author_sid = F.col("author_sid") == F.min("author_sid").over(
        institution_window
    )
    cited_count = F.coalesce("cited_count", F.lit(0))
    return authorships.withColumns(
        {
            "article_citations": F.expr("IF(is_first_author, cited_count, 0)"),
            "institution_citations": F.when(is_min_author_sid, cited_count).otherwise(
                0
            ),
            "author_citations": cited_count,
        }
    )


def with_normalized_citations(citations: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``research_area_sid`` and each citation column divided by the area's member article count.

    The added columns are null for articles without an area.
    """
    area_sizes = areas.groupBy("research_area_sid").agg(F.count("*").alias("area_size"))
    normalized_exprs = {
        normalized_column: F.col(column) / F.col("area_size")
        for column, normalized_column in zip(CITATION_COLUMNS, NORMALIZED_COLUMNS)
    }
    areas_with_size = lookup(areas, area_sizes, ["research_area_sid"], "inner")
    return (
        citations.join(areas_with_size, "article_sid", "left")
        .withColumns(normalized_exprs)
        .drop("area_size")
    )
