"""Streaming jobs must produce the same results regardless of restarts, crashes and row order."""

import random
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bylines.queries import streams
from bylines.sources.raw import read_source, source_path
from bylines.sources.store import Table
from bylines.staging.members import Members
from bylines.streaming import jobs
from bylines.streaming.arrivals import replay_source, read_file_stream
from tests.support.comparison import assert_same_rows, to_sorted_tuples
from tests.support.records import NORTH, article, author, day, md5, write_file


def start(name, stream_df, spark, data_dir, warehouse):
    def read_table(table):
        return read_source(spark, data_dir, table)

    match name:
        case "stream_lookup_requests":
            matcher = Members(read_table("institutions"))
            return jobs.lookup_requests(
                stream_df, matcher, read_table("doi_lookups"), warehouse
            )
        case "stream_current_articles":
            return jobs.current_articles(stream_df, warehouse)
        case "stream_monthly_intake":
            return jobs.monthly_intake(stream_df, warehouse)
        case "stream_pair_totals":
            return jobs.pair_totals(
                stream_df, Members(read_table("institutions")), warehouse
            )
        case "stream_research_area":
            return jobs.research_areas(
                stream_df, read_table("exemplar_vectors"), warehouse
            )


def list_batch_commits(warehouse) -> list[Path]:
    return sorted(Path(warehouse.root).glob("*_progress/commits/[0-9]*"))


def delete_last_commit(warehouse) -> None:
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    last_commit = list_batch_commits(warehouse)[-1]
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_lookup_requests", "article_records"),
        ("stream_current_articles", "article_records"),
        ("stream_monthly_intake", "article_records"),
        ("stream_pair_totals", "article_records"),
        ("stream_research_area", "article_vectors"),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward, warehouse, tmp_path, name, table
):
    rows = pq.read_table(source_path(awkward.data_dir, table))
    shuffled_indices = random.Random(name).sample(range(rows.num_rows), rows.num_rows)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_parts(*parts):
        for part in parts:
            pq.write_table(
                rows.take(shuffled_indices[part::3]), landing_dir / f"{part}.parquet"
            )
        stream_df = read_file_stream(spark, str(landing_dir), table, bytes_per_batch=1)
        return start(name, stream_df, spark, awkward.data_dir, warehouse).catch_up()

    ingest_parts(0, 1)
    delete_last_commit(warehouse)
    result_df = ingest_parts(2)

    assert len(list_batch_commits(warehouse)) == 3
    expected = awkward.table(name)
    if "record_json" in result_df.columns:
        result_df = result_df.withColumn("record_md5", F.md5("record_json"))
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_replay_is_idempotent(spark, tiny, warehouse):
    for _ in range(2):
        intake_df = streams.stream_monthly_intake(spark, tiny.data_dir, warehouse.root)
        assert len(list_batch_commits(warehouse)) == 1
        assert_same_rows(intake_df, tiny.table("stream_monthly_intake"))


def test_replay_limits_batch_size_and_does_not_copy_source(spark, tmp_path, warehouse):
    source_dir = Path(source_path(str(tmp_path), "article_records"))
    source_dir.mkdir()
    for i in range(6):
        write_file(
            source_dir / f"{i}.parquet", "article_records", [article(f"10.1/{i}")]
        )
    two_file_limit = (source_dir / "0.parquet").stat().st_size * 5 // 2
    stream_df = replay_source(
        spark, str(tmp_path), "article_records", bytes_per_batch=two_file_limit
    )
    current_df = streams.stream_current_articles(
        spark, str(tmp_path), warehouse.root, stream_df
    )
    assert (current_df.count(), len(list_batch_commits(warehouse))) == (6, 3)
    assert warehouse.table_names() == [jobs.CURRENT_ARTICLES]


def test_pair_totals_track_versions_and_are_idempotent_after_compaction(
    spark, raw_tables, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(Table, "compact", partialmethod(Table.compact, fan_in=1))
    names = sorted(["Ada One", "Bo Two", "Cy Three"], key=md5)
    team, (a, b, c) = [author(name, NORTH) for name in names], map(md5, names)
    versions = [
        article("x", *team[:2], published="2001"),
        article("X", *team, published="2002"),
    ]
    data_dir = raw_tables()
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for i, version in enumerate([*versions, versions[0]]):
        write_file(landing_dir / f"{i}.parquet", "article_records", [version] * 2)
        stream_df = read_file_stream(spark, str(landing_dir), "article_records")
        totals = to_sorted_tuples(
            streams.stream_pair_totals(spark, data_dir, warehouse.root, stream_df)
        )
        delete_last_commit(warehouse)

    early, late = day("2001-01-01"), day("2002-01-01")
    assert totals == [
        (a, b, 1, early, late),
        (a, c, 1, late, late),
        (b, c, 1, late, late),
    ]
    assert warehouse.table("paired_versions").read().count() == 2
    assert len(warehouse.table(jobs.PAIR_TOTALS).writes()) == 1
