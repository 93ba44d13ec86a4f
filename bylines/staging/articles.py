"""Field definitions and version parsing for article records.

An article is keyed by its lowercased DOI and usually has several versions. All its facts come from
its *current record*: the valid version with the latest index date, with ties broken by the greatest
JSON text. A *member article* is one whose current record has an affiliation matching a member.

Authors stay nested in an array column for as long as possible. Per-article computations then need
no shuffle, and their results are never larger than the source record.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bylines.functions import dates, json
from bylines.functions.identifiers import OTHER, UNKNOWN, author_id, extract_registry_id
from bylines.functions.names import full_name
from bylines.operators.ranking import first_per_key
from bylines.staging.members import Matcher, Members
from bylines.staging.records import repartition_if_needed, parse_valid_records

# Sort key for an article's versions; the version with the greatest values is the current record.
RECORD_PRECEDENCE = ("index_date", "record_json")

# A record's lifecycle dates; the earliest is used as the publication date.
DATE_FIELDS = (
    "posted",
    "accepted",
    "submitted",
    "reviewed",
    "assertion",
    "published",
    "indexed",
)

ATTRIBUTES = {
    "url": json.text("URL"),
    "funder": json.text("funder[0].name"),
    "institution": json.text("institution[0].name"),
    "publisher": json.text("publisher"),
    "title": json.text("title[0]"),
    "short_title": json.text("short-title[0]"),
    "subtitle": json.text("subtitle[0]"),
    "original_title": json.text("original-title[0]"),
    "container_title": json.text("container-title[0]"),
    "short_container_title": json.text("short-container-title[0]"),
    "abstract": json.text("abstract"),
}

_AUTHOR_READER = json.struct(
    given=json.text("given"),
    family=json.text("family"),
    orcid=json.text("ORCID"),
    is_authenticated=json.boolean("authenticated-orcid"),
    affiliations=json.items("affiliation", json.text("name")),
)

INDEX_DATE = dates.earliest_article_day("indexed")
PUBLICATION_DATE = dates.earliest_article_day(*DATE_FIELDS)
AUTHORS = json.items("author", _AUTHOR_READER)
AFFILIATIONS = json.flattened(
    json.items("author", json.items("affiliation", json.text("name")))
)
DECLARED_LANGUAGE = json.text("language")

FACT_FIELDS = {
    "publication_date": PUBLICATION_DATE,
    "cited_count": json.integer_or_string("is-referenced-by-count"),
}
DATES = {
    "published_date": dates.earliest_article_day("published"),
    "publication_date": PUBLICATION_DATE,
}
BYLINE_FIELDS = {**FACT_FIELDS, "authors": AUTHORS}
DESCRIPTION_FIELDS = {
    **ATTRIBUTES,
    "reference_count": json.length("reference"),
    "publication_date": PUBLICATION_DATE,
}


def parse_versions(raw: DataFrame, **fields: json.Reader) -> DataFrame:
    """Parse all valid versions, including duplicate and superseded ones, adding ``article_doi``."""
    return parse_valid_records(raw.withColumn("article_doi", F.lower("doi")), **fields)


def parse_dated_versions(raw: DataFrame) -> DataFrame:
    """Parse article versions with their ``index_date``."""
    return parse_versions(raw, index_date=INDEX_DATE)


def current_records(records: DataFrame) -> DataFrame:
    """Return each article's current record from the output of ``parse_dated_versions``."""
    return first_per_key(
        records, ["article_doi"], [F.desc(c) for c in RECORD_PRECEDENCE]
    )


def index_month() -> Column:
    """Truncate ``index_date`` to the first day of the month."""
    return F.trunc("index_date", "month").alias("index_month")


def record_digest() -> Column:
    """Hash ``record_json`` so that an article's versions can be compared without the JSON text."""
    return F.xxhash64("record_json").alias("digest")


def has_conflicting_versions() -> Column:
    """Return an aggregate that is true if versions at the latest index date differ in digest."""
    max_digest = "max_by(digest, struct(index_date, digest))"
    min_digest = "max_by(digest, struct(index_date, ~digest))"
    return F.expr(f"{max_digest} != {min_digest} AS is_tied")


def parse_versions_with_authors(raw: DataFrame, **fields: json.Reader) -> DataFrame:
    """Parse article versions with their ``authors``, adding article and author surrogate keys."""
    return with_surrogate_keys(
        parse_versions(repartition_if_needed(raw), authors=AUTHORS, **fields)
    )


def with_surrogate_keys(records: DataFrame) -> DataFrame:
    """Add ``article_sid`` and derive the full name and IDs of each entry in ``authors``."""

    def normalize_author(author: Column) -> Column:
        return F.struct(
            full_name(author["given"], author["family"]).alias("author_full_name"),
            extract_registry_id(author["orcid"]).alias("orcid_id"),
            F.coalesce(author["is_authenticated"], F.lit(False)).alias(
                "is_authenticated"
            ),
            author["affiliations"].alias("affiliations"),
        )

    def with_author_sid(author: Column) -> Column:
        sid = author_id(author["author_full_name"], author["orcid_id"])
        return author.withField("author_sid", sid)

    authors = F.transform(F.transform("authors", normalize_author), with_author_sid)
    return records.withColumns(
        {"article_sid": F.md5("article_doi"), "authors": authors}
    )


def parse_versions_with_affiliations(
    raw: DataFrame, **fields: json.Reader
) -> DataFrame:
    """Parse article versions with all authors' ``affiliations`` flattened into one array."""
    return parse_versions(
        repartition_if_needed(raw), affiliations=AFFILIATIONS, **fields
    )


def with_membership(records: DataFrame, matcher: Members) -> DataFrame:
    """Add ``is_member_article``: whether any of a record's ``affiliations`` matches a member."""

    def has_member_affiliation(match_member: Matcher) -> Column:
        return F.exists("affiliations", lambda name: match_member(name).isNotNull())

    return matcher.with_matches(
        records, "is_member_article", "affiliations", has_member_affiliation
    )


def parse_member_versions(
    raw: DataFrame, matcher: Members, **fields: json.Reader
) -> DataFrame:
    """Parse article versions and keep those with a member affiliation."""
    return with_membership(
        parse_versions_with_affiliations(raw, **fields), matcher
    ).filter("is_member_article")


def with_institutions(articles: DataFrame, matcher: Members) -> DataFrame:
    """Add ``institution_sids`` to each author: one per affiliation, or ``UNKNOWN`` if none.

    Non-member affiliations map to ``OTHER``, and those with a null name map to ``UNKNOWN``.
    """

    def resolve_author_institutions(match_member: Matcher) -> Column:
        def resolve_institution(name: Column) -> Column:
            return F.coalesce(
                match_member(name), F.when(name.isNull(), UNKNOWN).otherwise(OTHER)
            )

        def with_institution_sids(author: Column) -> Column:
            affiliations = author["affiliations"]
            sids = F.when(
                F.size(affiliations) > 0, F.transform(affiliations, resolve_institution)
            )
            return author.withField(
                "institution_sids", sids.otherwise(F.array(F.lit(UNKNOWN)))
            )

        return F.transform("authors", with_institution_sids)

    all_affiliations = F.flatten("authors.affiliations")
    return matcher.with_matches(
        articles, "authors", all_affiliations, resolve_author_institutions
    )


def select_attributes(articles: DataFrame) -> DataFrame:
    """Select article keys and ``DESCRIPTION_FIELDS``; ``reference_count`` is null if no array."""
    return articles.select("article_sid", "article_doi", *DESCRIPTION_FIELDS)
