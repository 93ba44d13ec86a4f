"""Derive researchers' affiliations with member institutions from their employment records.

Affiliations are stored as month ranges (spans). This takes about fifty times fewer rows than one
row per month, so point-in-time lookups join against the spans.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.operators.joins import lookup, spread

EARLIEST_EMPLOYMENT = datetime.date(1900, 1, 1)

# Extend each employment by this many months to allow for publication lag.
GRACE_MONTHS = 12


def build_affiliation_spans(
    employments: DataFrame, claims: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Build ``first_month`` to ``last_month`` spans per ``employee_sid`` and ``employer_sid``.

    A researcher's spans at the same institution do not overlap. They end before ``as_of`` and
    start no earlier than the researcher's first dated publication.
    """
    first_publications = (
        claims.groupBy("orcid_id")
        .agg(F.min("publication_date").alias("debut"))
        .dropna()
    )
    member_employments = employments.filter(F.isnotnull("member_sid"))
    first_day = F.greatest(F.lit(EARLIEST_EMPLOYMENT), "debut", "start_date")
    last_day = F.least(
        F.date_sub(F.lit(as_of), 1), F.add_months("end_date", GRACE_MONTHS)
    )
    raw_spans = (
        lookup(member_employments, first_publications, ["orcid_id"], "inner")
        .filter(first_day <= last_day)
        .groupBy(
            F.md5("orcid_id").alias("employee_sid"),
            F.col("member_sid").alias("employer_sid"),
            F.trunc(first_day, "month").alias("first_month"),
        )
        .agg(F.trunc(F.max(last_day), "month").alias("last_month"))
    )

    # Each window partition has at most one span per calendar month, regardless of employment count.
    window = Window.partitionBy("employee_sid", "employer_sid").orderBy("first_month")
    max_prior_end = F.max("last_month").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_start = F.greatest("first_month", F.add_months(max_prior_end, 1))
    return raw_spans.withColumn("first_month", adjusted_start).filter(
        "first_month <= last_month"
    )


def depends_on_reporting_date(as_of_a: datetime.date, as_of_b: datetime.date) -> Column:
    """Check whether spans built as of two dates can differ in the month of ``publication_date``."""
    if as_of_a == as_of_b:
        return F.lit(False)
    start, end = (
        F.trunc(F.date_sub(F.lit(day), 1), "month")
        for day in sorted((as_of_a, as_of_b))
    )
    return F.col("publication_date").between(start, F.last_day(end))


def explode_affiliation_months(spans: DataFrame) -> DataFrame:
    """Explode the output of ``build_affiliation_spans`` into one row per span and month."""
    offsets = F.sequence(
        F.lit(0), F.months_between("last_month", "first_month").cast("int")
    )
    months = spread(spans).withColumn("offset", F.explode(offsets))
    return months.select(
        F.col("employee_sid").alias("author_sid"),
        F.col("employer_sid").alias("institution_sid"),
        F.add_months("first_month", "offset").alias("month_start"),
    )


def with_employers(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Join each row to every ``employer_sid`` its author had in the month of publication.

    Unmatched rows are kept with a null ``employer_sid``.
    """
    publication_month = F.trunc("publication_date", "month")
    join_conditions = [
        F.col("author_sid") == F.col("employee_sid"),
        publication_month.between(F.col("first_month"), F.col("last_month")),
    ]
    return lookup(df, spans, join_conditions).select(*df.columns, "employer_sid")
