"""The archive of all deliveries, flattened to author rows and partitioned by index month."""

import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bylines.functions import json
from bylines.functions.identifiers import UNKNOWN, surrogate_id
from bylines.sources.files import FiledRows, collect_file_ids
from bylines.sources.store import APPEND, Table
from bylines.staging import articles
from bylines.staging.articles import (
    ATTRIBUTES,
    BYLINE_FIELDS,
    parse_dated_versions,
    with_surrogate_keys,
)
from bylines.staging.members import Members
from bylines.staging.records import with_parsed_fields

TABLE = "flattened_articles"

AUTHOR_COLUMNS = {
    "article_doi": "string",
    "article_sid": "string",
    "author_index": "int",
    "author_full_name": "string",
    "orcid_id": "string",
    "author_sid": "string",
    "affiliation_name": "string",
    "member_sid": "string",
    "cited_count": "bigint",
    "publication_date": "date",
    "index_date": "date",
}
COLUMNS = {
    **AUTHOR_COLUMNS,
    **dict.fromkeys([*ATTRIBUTES, "references_json"], "string"),
    "index_month": "date",
}

# Use more partitions than months, so that two months rarely hash to the same one.
_PARTITIONS_PER_MONTH = 4


def months_between(
    start_date: datetime.date, end_date: datetime.date
) -> list[datetime.date]:
    """Return the first day of each month in the range, including the months of both dates."""
    start, end = (day.year * 12 + day.month - 1 for day in (start_date, end_date))
    return [
        datetime.date(month // 12, month % 12 + 1, 1) for month in range(start, end + 1)
    ]


def flatten_deliveries(records: DataFrame, matcher: Members) -> DataFrame:
    """Explode to one row per record, author and affiliation; an empty list still yields one row.

    The archive keeps name variants distinct, so authors are keyed by both name and ORCID id.
    """
    name = F.col("author_full_name")
    author_sid = F.when(name == "", UNKNOWN).otherwise(surrogate_id(name, "orcid_id"))
    fields = {
        **BYLINE_FIELDS,
        **ATTRIBUTES,
        "references_json": json.raw_json("reference"),
    }
    entries = (
        with_surrogate_keys(with_parsed_fields(records, **fields))
        .select("*", F.posexplode_outer("authors").alias("author_index", "author"))
        .withColumn("affiliation_name", F.explode_outer("author.affiliations"))
        .select("*", "author.orcid_id", "author.author_full_name")
        .fillna({"author_full_name": ""})
        .withColumn("author_sid", author_sid)
    )
    return matcher.with_member(entries, "affiliation_name").select(*COLUMNS)


class MonthlyArchive:
    """A table whose monthly partitions can be overwritten independently.

    Each load is one write, labelled with its range of months, and a month is read from the latest
    load that covers it. A load is therefore atomic and, unlike Spark's dynamic partition overwrite,
    also clears the months for which it has no rows.

    The index date is inside the JSON, so Parquet statistics cannot be used for file skipping.
    Instead, a second table tracks the months in each raw file, and a load parses only the files
    that contain one of its months. Listing the months skips more files than a min/max range would,
    since any file may contain a stale version.
    """

    def __init__(self, table: Table):
        self._table = table
        self._file_months = Table(table.spark, f"{table.path}_file_months")

    def load(
        self,
        raw: FiledRows,
        matcher: Members,
        start_date: datetime.date,
        end_date: datetime.date,
    ) -> None:
        """Overwrite the months from ``start_date`` to ``end_date`` with their ``raw`` records."""
        months = months_between(start_date, end_date)
        if not months:
            return
        in_range = F.col("index_month").between(months[0], months[-1])
        self._note_months_of_new_files(raw)
        pruned = raw.in_files(
            collect_file_ids(self._file_months.read().filter(in_range))
        )
        records = (
            parse_dated_versions(pruned)
            .select("*", articles.index_month())
            .filter(in_range)
        )
        # Rebalance to split skewed months, before the explodes multiply the rows.
        partitions = _PARTITIONS_PER_MONTH * len(months)
        rows = flatten_deliveries(
            records.hint("rebalance", partitions, "index_month"), matcher
        )
        label = f"{months[0]}..{months[-1]}"
        self._table.publish(
            self._table.draft(rows, APPEND, label, partition_by="index_month")
        )

    def read(self) -> DataFrame:
        """Read all stored months. Filtering on ``index_month`` enables partition pruning."""
        schema = ", ".join(f"{name} {sql_type}" for name, sql_type in COLUMNS.items())
        reader = self._table.spark.read.schema(schema)
        dfs, seen_months = [reader.parquet()], set()
        for load in reversed(self._table.writes()):
            load_months = months_between(
                *map(datetime.date.fromisoformat, load.label.split(".."))
            )
            if live_months := [
                month for month in load_months if month not in seen_months
            ]:
                dfs.append(
                    reader.parquet(load.path).filter(
                        F.col("index_month").isin(live_months)
                    )
                )
            seen_months.update(load_months)
        return reduce(DataFrame.union, dfs)

    def _note_months_of_new_files(self, raw: FiledRows) -> None:
        """Record the index months of each raw file that is not tracked yet.

        Unparseable records get a null month, so files that contain nothing else are tracked too.
        """
        is_first_load = not self._file_months.exists()
        new_files = (
            raw.files
            if is_first_load
            else raw.files - collect_file_ids(self._file_months.read())
        )
        if new_files or is_first_load:
            parsed = with_parsed_fields(
                raw.in_files(new_files), index_date=articles.INDEX_DATE
            )
            self._file_months.append(
                parsed.select("file", articles.index_month()).distinct()
            )
            self._file_months.compact()
