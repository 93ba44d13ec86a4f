"""Data quality checks on the raw and staging tables. They report violations without failing."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.functions.identifiers import OTHER, UNKNOWN
from bylines.operators import checks
from bylines.plans import tables
from bylines.plans.harvest import listed_ids
from bylines.plans.run import Run
from bylines.sources.scratch import materialize
from bylines.staging.articles import BYLINE_FIELDS, DECLARED_LANGUAGE
from bylines.staging.authors import build_authorships
from bylines.star.dimensions import ENGLISH

# Raw tables that external sources append to, mapped to their key columns.
DELIVERED_TABLES = {
    "article_records": "doi",
    "researcher_api_records": "orcid_id",
    "researcher_dump_records": "orcid_id",
    "doi_lookups": "doi",
    "open_access_records": "doi",
    "article_vectors": "doi",
}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the delivered tables."""
    run = Run(spark, data_dir)
    results = {
        table: checks.null_counts(run.source(table)) for table in DELIVERED_TABLES
    }
    return _union_results("table_name", results)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each delivered table. DOIs are compared case-insensitively."""
    run = Run(spark, data_dir)
    results = {
        table: checks.find_duplicate_keys(run.source(table), _normalize_key(key))
        for table, key in DELIVERED_TABLES.items()
    }
    return _union_results("table_name", results)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and validate the institution ids and declared languages of member articles.

    English is the only accepted language, since only English articles count as relevant.
    """
    run = Run(spark, data_dir)
    fields = {**BYLINE_FIELDS, "declared_language": DECLARED_LANGUAGE}
    articles = materialize(tables.member_articles(run, fields))
    institutions = [*run.keep(tables.members).sids, OTHER, UNKNOWN]
    results = {
        "institution": checks.value_counts(
            build_authorships(articles), F.col("institution_sid"), institutions
        ),
        "language": checks.value_counts(
            articles, F.col("declared_language"), [ENGLISH]
        ),
    }
    return _union_results("check_name", results)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys to articles and research areas."""
    run = Run(spark, data_dir)
    doi = _normalize_key("doi")
    articles = run.source("article_records").select(doi)
    works = run.plan(tables.researcher_works)
    areas = run.source("research_areas").select("area_code")
    relationships = {
        "article_vectors": (run.source("article_vectors"), doi, articles),
        "open_access_records": (run.source("open_access_records"), doi, articles),
        "researcher_works": (works, F.col("article_doi"), articles),
        "exemplar_vectors": (run.source("exemplar_vectors"), F.col("area_code"), areas),
    }
    results = {
        name: checks.orphan_counts(*args) for name, args in relationships.items()
    }
    return _union_results("check_name", results)


def pending_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the expected and pending keys of each table populated by an external service.

    This indicates how long a harvest will take and how complete the downstream reports are.
    """
    run = Run(spark, data_dir)
    articles = materialize(tables.member_articles(run, {}).select("article_doi"))
    expected_keys = {
        "doi_lookups": (run.plan(tables.select_member_articles), F.col("doi")),
        "researcher_api_records": (
            listed_ids(run.source("doi_lookups")),
            F.col("orcid_id"),
        ),
        "article_vectors": (articles, F.lower("doi")),
        "open_access_records": (articles, F.lower("doi")),
    }
    results = {
        table: checks.orphan_counts(
            expected, expected[0], run.source(table).select(stored_key)
        )
        for table, (expected, stored_key) in expected_keys.items()
    }
    return _union_results("table_name", results).selectExpr(
        "table_name", "checked_rows AS wanted_count", "orphan_rows AS pending_count"
    )


def _normalize_key(key: str) -> Column:
    return F.lower(key) if key == "doi" else F.col(key)


def _union_results(name_column: str, results: Mapping[str, DataFrame]) -> DataFrame:
    labelled_dfs = (
        df.select(F.lit(name).alias(name_column), "*") for name, df in results.items()
    )
    return reduce(DataFrame.union, labelled_dfs)
