"""Data quality checks that each star schema table must pass before it is published."""

from collections.abc import Sequence

from bylines.functions.identifiers import OTHER, UNKNOWN
from bylines.operators.checks import Expectations
from bylines.staging.authors import AUTHORSHIP_KEY
from bylines.star.bands import BAND_COLUMNS, BANDS, CATEGORIES

_ARTICLE_FK = {"article_sid": ("dim_article", "article_sid")}
_AUTHOR_FK = {"author_sid": ("dim_author", "author_sid")}
_INSTITUTION_FK = {"institution_sid": ("dim_institution", "institution_sid")}
_AREA_FK = {"research_area_sid": ("dim_research_area", "research_area_sid")}
_BAND_FKS = dict.fromkeys(BAND_COLUMNS.values(), ("dim_bands", "band_sid"))


def star_expectations(member_sids: Sequence[str] | None) -> dict[str, Expectations]:
    """Return the expectations for each table, given the alliance's member IDs.

    If ``member_sids`` is None (too many to list), the accepted-values check is skipped and
    institution IDs are validated by the fact tables' foreign key checks only.
    """
    has_member_sids = member_sids is not None
    accepted_institutions = (
        {"institution_sid": [*member_sids, OTHER, UNKNOWN]} if has_member_sids else {}
    )
    band_names = [name for names in BANDS.values() for name in names]
    return {
        "dim_article": Expectations(
            key=["article_sid"], unique=["article_doi", "url"], advisory=["url"]
        ),
        "dim_author": Expectations(key=["author_sid"]),
        "dim_institution": Expectations(
            key=["institution_sid"],
            unique=["institution_name"],
            accepted=accepted_institutions,
            advisory=["institution_name"],
        ),
        "dim_research_area": Expectations(
            key=["research_area_sid"], unique=["area_name"], advisory=["area_name"]
        ),
        "dim_date": Expectations(key=["calendar_date"]),
        "dim_bands": Expectations(
            key=["band_sid"],
            nullable=["band_category"],
            accepted={
                "band_name": band_names,
                "band_category": list(CATEGORIES.values()),
            },
        ),
        "fact_collaboration": Expectations(
            key=AUTHORSHIP_KEY,
            unique=["pk_collaboration"],
            accepted=accepted_institutions,
            references=_ARTICLE_FK
            | _AUTHOR_FK
            | _INSTITUTION_FK
            | _AREA_FK
            | _BAND_FKS,
        ),
        "fact_article": Expectations(
            key=["article_sid"], unique=["pk_article"], references=_ARTICLE_FK
        ),
        "fact_collaboration_novelty": Expectations(
            key=["article_sid", "institution_sid"],
            unique=["pk_collaboration_novelty"],
            references=_ARTICLE_FK | _INSTITUTION_FK,
        ),
        "fact_author_collaborativeness": Expectations(
            key=["author_sid"],
            unique=["pk_author_collaborativeness"],
            references=_AUTHOR_FK,
        ),
    }
