"""Reports by institution, week, partnership, research area and publisher."""

from pyspark.sql import DataFrame, SparkSession

from bylines.functions.json import constant
from bylines.metrics import reports
from bylines.plans import tables
from bylines.plans.run import Run
from bylines.staging import articles
from bylines.staging.open_access import open_access_answers


def institution_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate publications, collaboration types and citations by institution and year.

    An article and its citations count in full, but only once, for each institution on it.
    """
    return reports.institution_years(tables.member_bylines(Run(spark, data_dir)))


def publication_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member articles by week and collaboration type, including weeks with no articles.

    Undated articles get a separate row, so the counts sum to the total number of member articles.
    """
    return reports.publication_calendar(tables.member_bylines(Run(spark, data_dir)))


def member_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and novelty of joint publications by member pair and year.

    ``articles_to_date`` is the running total, which shows whether collaboration within the alliance
    is growing.
    """
    return reports.member_partnerships(
        Run(spark, data_dir).keep(tables.collaboration_flags)
    )


def research_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up articles, authors, external share and citations over the research area hierarchy.

    Articles and citations are additive across levels; authors are a distinct count at each node.
    """
    run = Run(spark, data_dir)
    bylines = run.plan(tables.member_bylines)
    classified = run.plan(tables.classify_research_area)
    return reports.area_totals(bylines, classified, run.source("research_areas"))


def open_access_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open-access share of each publisher's articles.

    The denominator includes only checked articles. Any positive response marks an article as open.
    """
    run = Run(spark, data_dir)
    records = articles.parse_versions(
        run.source("article_records"), is_readable=constant("true")
    )
    responses = open_access_answers(run.source("open_access_records"))
    return reports.open_access_by_publisher(records, responses)


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article and author counts per publisher across all deliveries.

    Fixed-size sketches avoid shuffling all ids; the error is about 1%.
    """
    raw = Run(spark, data_dir).source("article_records")
    return reports.publisher_sizes(articles.parse_versions_with_authors(raw))


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of citations for each institution.

    Citations are too skewed for the mean to be representative. Unknown counts are excluded.
    """
    return reports.citation_quantiles(tables.member_bylines(Run(spark, data_dir)))
