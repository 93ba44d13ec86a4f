"""Extract profiles, works and employments from the researcher registry (ORCID).

Records arrive in two JSON dialects: the API format and the bulk dump format, which is converted
from XML. Both are mapped to a common schema below, so all downstream transformations are
shared.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions.dates import epoch_day, iso_day, registry_day
from bylines.functions.identifiers import extract_doi
from bylines.functions.json import (
    Reader,
    boolean_or_string,
    children,
    constant,
    flattened,
    struct,
    text,
)
from bylines.sources.scratch import HIGH_COMPRESSION_CODEC, materialize_parquet
from bylines.staging.members import Members
from bylines.staging.records import repartition_if_needed, parse_valid_records

# The API stores the last-modified date per work, while the dump stores it per work summary.
_NULL_DATE = constant("CAST(NULL AS DATE)")


def _api_works_reader(
    last_modified: Reader = _NULL_DATE, /, **summary_fields: Reader
) -> Reader:
    external_id = struct(type=text("external-id-type"), value=text("external-id-value"))
    summary = struct(
        publication_date=registry_day("publication-date.{}.value"), **summary_fields
    )
    work = struct(
        last_modified=last_modified,
        external_ids=children("external-ids.external-id", external_id),
        summaries=children("work-summary", summary),
    )
    return children("activities-summary.works.group", work)


def _dump_works_reader(**summary_fields: Reader) -> Reader:
    external_id = struct(
        type=text("common:external-id-type"), value=text("common:external-id-value")
    )
    publication_date = registry_day("common:publication-date.common:{}")
    summary = struct(publication_date=publication_date, **summary_fields)
    work = struct(
        last_modified=_NULL_DATE,
        external_ids=children("common:external-ids.common:external-id", external_id),
        summaries=children("work:work-summary", summary),
    )
    return children(
        "record:record.activities:activities-summary.activities:works.activities:group",
        work,
    )


API_DIALECT = {
    "orcid_id": text("orcid-identifier.path"),
    "profile": struct(
        given_name=text("person.name.given-names.value"),
        family_name=text("person.name.family-name.value"),
        url=text("orcid-identifier.uri"),
        locale=text("preferences.locale"),
        last_modified=epoch_day("history.last-modified-date.value"),
        creation_method=text("history.creation-method"),
        is_verified=boolean_or_string("history.verified-email"),
        keywords=children("person.keywords.keyword", text("content")),
    ),
    "works": _api_works_reader(
        epoch_day("last-modified-date.value"),
        last_modified=_NULL_DATE,
        title=text("title.title.value"),
        translated_title=text("title.translated-title.value"),
        work_type=text("type"),
        url=text("url.value"),
        journal_title=text("journal-title.value"),
    ),
    "claims": _api_works_reader(),
    "employments": flattened(
        children(
            "activities-summary.employments.affiliation-group",
            children(
                "summaries",
                struct(
                    "employment-summary",
                    organization=text("organization.name"),
                    department=text("department-name"),
                    role_title=text("role-title"),
                    city=text("organization.address.city"),
                    region=text("organization.address.region"),
                    country=text("organization.address.country"),
                    url=text("url.value"),
                    start_date=registry_day("start-date.{}.value"),
                    end_date=registry_day("end-date.{}.value"),
                ),
            ),
        )
    ),
}

DUMP_DIALECT = {
    "orcid_id": text("record:record.common:orcid-identifier.common:path"),
    "profile": struct(
        "record:record",
        given_name=text("person:person.person:name.personal-details:given-names"),
        family_name=text("person:person.person:name.personal-details:family-name"),
        url=text("common:orcid-identifier.common:uri"),
        locale=text("preferences:preferences.preferences:locale"),
        last_modified=iso_day("history:history.common:last-modified-date"),
        creation_method=text("history:history.history:creation-method"),
        is_verified=boolean_or_string("history:history.history:verified-email"),
        keywords=children("person:person.keyword:keywords", text("content")),
    ),
    "works": _dump_works_reader(
        last_modified=iso_day("common:last-modified-date"),
        title=text("work:title.common:title"),
        translated_title=text("work:title.translated-title"),
        work_type=text("work:type"),
        url=text("common:url"),
        journal_title=text("work:journal-title"),
    ),
    "claims": _dump_works_reader(),
    "employments": children(
        "record:record.activities:activities-summary.activities:employments"
        ".activities:affiliation-group",
        struct(
            "employment:employment-summary",
            organization=text("common:organization.common:name"),
            department=text("common:department-name"),
            role_title=text("common:role-title"),
            city=text("common:organization.common:address.common:city"),
            region=text("common:organization.common:address.common:region"),
            country=text("common:organization.common:address.common:country"),
            url=text("common:url"),
            start_date=registry_day("common:start-date.common:{}"),
            end_date=registry_day("common:end-date.common:{}"),
        ),
    ),
}

# Natural key of an employment, in the order the fields are hashed.
_EMPLOYMENT_FIELDS = (
    "organization",
    "department",
    "role_title",
    "city",
    "region",
    "country",
    "url",
)


class RegistryRecords:
    """Registry records in both dialects. Each extraction function below takes one ``part``."""

    def __init__(self, api_df: DataFrame, dump_df: DataFrame):
        self._sources = ((api_df, API_DIALECT), (dump_df, DUMP_DIALECT))
        self._parsed: dict[str, DataFrame] = {}

    def part(self, name: str) -> DataFrame:
        """Return one part of each record with its ID. Error responses have no ID and are dropped."""
        return self._parsed[name] if name in self._parsed else self._parse([name])

    def parse_ahead(self, parts: Sequence[str]) -> None:
        """Parse and materialize ``parts`` in a single pass so multiple tables can reuse them."""
        if missing := [name for name in parts if name not in self._parsed]:
            parsed = materialize_parquet(self._parse(missing), HIGH_COMPRESSION_CODEC)
            self._parsed |= dict.fromkeys(missing, parsed)

    def _parse(self, parts: Sequence[str]) -> DataFrame:
        def parse_source(raw_df: DataFrame, dialect: dict) -> DataFrame:
            json_df = repartition_if_needed(raw_df.select("record_json"))
            return parse_valid_records(
                json_df, **{name: dialect[name] for name in ("orcid_id", *parts)}
            )

        api_df, dump_df = (parse_source(*source) for source in self._sources)
        return api_df.union(dump_df).filter("orcid_id IS NOT NULL")


def extract_profiles(records: DataFrame) -> DataFrame:
    """Return distinct profiles. A researcher with conflicting records has multiple rows."""
    keywords = F.array_compact("keywords")
    return (
        records.select("orcid_id", "profile.*")
        .select(
            "orcid_id",
            "given_name",
            "family_name",
            F.concat("given_name", F.lit(" "), "family_name").alias("full_name"),
            "url",
            "locale",
            "last_modified",
            "creation_method",
            "is_verified",
            F.when(F.size(keywords) > 0, F.concat_ws(",", keywords)).alias("keywords"),
        )
        .distinct()
    )


def works(records: DataFrame) -> DataFrame:
    """Return each researcher's distinct claimed works, with one row per DOI and work summary."""
    work_details = _explode_work_summaries(records, "works").select(
        "orcid_id",
        "article_doi",
        F.coalesce("summary.translated_title", "summary.title").alias("title"),
        "summary.publication_date",
        "summary.work_type",
        "summary.url",
        "summary.journal_title",
        F.coalesce("last_modified", "summary.last_modified").alias("last_modified"),
    )
    return work_details.distinct()


def extract_dated_works(records: DataFrame) -> DataFrame:
    """Extract only the ``works`` columns that ``claims`` needs, halving the parsing cost."""
    summaries = _explode_work_summaries(records, "claims")
    return summaries.select("orcid_id", "article_doi", "summary.publication_date")


def claims(dated_works: DataFrame) -> DataFrame:
    """Return one row per researcher and article, with the earliest publication date."""
    earliest_date = F.min("publication_date").alias("publication_date")
    return dated_works.groupBy("orcid_id", "article_doi").agg(earliest_date)


def employments(records: DataFrame, matcher: Members) -> DataFrame:
    """Return distinct, non-empty employments with the employer's ``member_sid``, if any."""
    natural_key = F.concat_ws("", *_EMPLOYMENT_FIELDS)
    employer = F.concat_ws("", "organization", F.lit(","), "department")
    employments = records.select("orcid_id", F.inline("employments")).filter(
        natural_key != ""
    )
    return (
        matcher.with_member(employments, employer)
        .select(
            "orcid_id",
            F.md5(natural_key).alias("employment_sid"),
            "member_sid",
            "organization",
            "department",
            "role_title",
            "city",
            "region",
            "start_date",
            "end_date",
        )
        .distinct()
    )


def _explode_work_summaries(records: DataFrame, works_column: str) -> DataFrame:
    return (
        records.select("orcid_id", F.inline(works_column))
        .withColumn("external_id", F.explode("external_ids"))
        .withColumn("article_doi", extract_doi("external_id.value"))
        .filter("external_id.type = 'doi' AND article_doi IS NOT NULL")
        .withColumn("summary", F.explode_outer("summaries"))
    )
