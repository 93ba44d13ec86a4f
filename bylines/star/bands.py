"""Bands that classify author experience, collaboration duration and collaboration type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bylines.sources.inline import inline_table

# The three band names for each kind, in display order.
BANDS = {
    "experience": ("Early-career author", "Mid-career author", "Experienced author"),
    "duration": (
        "New partnership",
        "Extended collaboration",
        "Long-term collaboration",
    ),
    "type": (
        "Sole-author publication",
        "Internal collaboration",
        "External collaboration",
    ),
}

# Foreign key column in the collaboration fact table for each band kind.
BAND_COLUMNS = {
    "experience": "author_experience_sid",
    "duration": "collaboration_duration_sid",
    "type": "collaboration_type_sid",
}

# Parent category of each collaboration type.
CATEGORIES = {
    "Sole-author publication": "Sole-author",
    "Internal collaboration": "Collaboration",
    "External collaboration": "Collaboration",
}

# Exclusive upper bounds on the article count for the first and second bands.
COUNT_THRESHOLDS = (3, 10)


def dim_bands(spark: SparkSession) -> DataFrame:
    """Build the band dimension, using the MD5 hash of each name as its surrogate key."""
    rows = [
        (kind, name, CATEGORIES.get(name), index)
        for kind, names in BANDS.items()
        for index, name in enumerate(names, start=1)
    ]
    schema = "band_kind string, band_name string, band_category string, sort_index int"
    return inline_table(spark, rows, schema).select(
        F.md5("band_name").alias("band_sid"), "*"
    )


def band_for_count(kind: str, article_count: Column) -> Column:
    """Return the ID of the ``kind`` band that contains ``article_count``."""
    return _first_matching_band(
        kind, [article_count < threshold for threshold in COUNT_THRESHOLDS]
    )


def authorship_bands() -> list[Column]:
    """Return band ID columns for author experience, collaboration type and duration."""
    return [
        band_for_count("experience", F.col("previous_article_count")),
        _first_matching_band("type", [F.col("is_sole"), F.col("is_internal")]),
        band_for_count("duration", F.coalesce("collaboration_duration", F.lit(0))),
    ]


def band_references(
    authorships: DataFrame, experience: DataFrame, durations: DataFrame
) -> DataFrame:
    """Return one ``band_sid`` row per authorship and band kind."""
    enriched = authorships.join(experience, ["article_sid", "author_sid"])
    band_sids = F.explode(F.array(*authorship_bands())).alias("band_sid")
    return enriched.join(durations, "article_sid", "left").select(band_sids)


def _first_matching_band(kind: str, conditions: Sequence[Column]) -> Column:
    *conditional_bands, default_band = BANDS[kind]
    band_name = F.coalesce(
        *map(F.when, conditions, conditional_bands), F.lit(default_band)
    )
    return F.md5(band_name).alias(BAND_COLUMNS[kind])
