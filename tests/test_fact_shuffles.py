"""Test that fact table measures are computed without shuffling hex string IDs or titles."""

from bylines.plans import tables
from bylines.plans.run import Run
from tests.support.plans import shuffled_columns, stored_results


def test_article_measures_shuffle_binary_ids(spark, tiny):
    run = Run(spark, tiny.data_dir)
    tables.parse_sources(run, tables.STAR_FIELDS)
    run.keep_all(
        tables.resolved_collaborations, tables.member_areas, tables.citation_index
    )
    with stored_results(spark) as intermediate_dfs:
        measure_builders = (
            tables.resolved_measures,
            tables.resolved_spans,
            tables.cited_member_count,
        )
        intermediate_dfs.extend([build(run) for build in measure_builders])
    shuffled = shuffled_columns(intermediate_dfs)
    assert {"article_sid binary", "author_sid binary"} <= shuffled
    assert not {"article_sid string", "author_sid string", "title string"} & shuffled
