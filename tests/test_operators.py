"""Compare distributed operators with brute force, using low thresholds to cover every code path."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bylines.operators import checks, running
from bylines.operators.common_neighbours import top_common_neighbours
from bylines.operators.components import connected_components
from bylines.operators.joins import TILE_KEYS, assign_tiles, tiled_join
from bylines.operators.nearest import nearest, nearest_in_groups
from bylines.operators.pagerank import page_rank
from bylines.operators.pairs import explode_pairs
from bylines.operators.similar import similar_in_groups
from bylines.operators.vector_index import IndexConfig, approximate_neighbours
from bylines.sources.inline import inline_table
from tests.support.brute_force import edit_distance, power_iteration, normalize_rows
from tests.support.comparison import to_sorted_tuples
from tests.support.plans import stored_results
from tests.support.settings import changed_settings


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.mark.parametrize("tile_size", [1, 3, 64])
def test_explode_pairs_emits_each_pair_once(spark, tile_size):
    lists = [(size, list(range(size))) for size in (0, 1, 2, 3, 7, 9)]
    df = inline_table(spark, [*lists, (-1, None)], "id int, entries array<int>")
    expected = [
        (i, *pair)
        for i, entries in lists
        for pair in itertools.combinations(entries, 2)
    ]
    assert to_sorted_tuples(explode_pairs(df, "entries", tile_size)) == expected


def test_tiled_join_splits_hot_key_into_small_tiles(spark):
    left_rows = [(0, i) for i in range(90)] + [(1, 0), (2, 0)]
    right_rows = [(0, i) for i in range(40)] + [(1, i) for i in range(25)] + [(3, 0)]
    left_df = inline_table(spark, left_rows, "key int, a int")
    right_df = inline_table(spark, right_rows, "key int, b int")
    expected = sorted(
        (key, a, b) for key, a in left_rows for k, b in right_rows if key == k
    )
    assert (
        to_sorted_tuples(tiled_join(left_df, right_df, ["key"], tile_size=10))
        == expected
    )
    for tiled_df in assign_tiles(left_df, right_df, ["key"], tile_size=10):
        assert (
            tiled_df.groupBy("key", *TILE_KEYS).count().agg(F.max("count")).first()[0]
            < 20
        )


@pytest.fixture
def dated(spark, rng):
    days = [
        datetime.date(2020, 1, 1) + datetime.timedelta(rng.randrange(9))
        for _ in range(200)
    ]
    rows = [(i, rng.choice("hhhabcd"), day) for i, day in enumerate(days)]
    return rows, spark.createDataFrame(rows, "id int, key string, day date")


def test_day_counts_match_for_hot_and_regular_keys(dated):
    rows, df = dated

    def count_earlier_and_later(key, day):
        days = [other for _, k, other in rows if k == key]
        return sum(other < day for other in days), sum(other > day for other in days)

    expected = [(i, *count_earlier_and_later(key, day)) for i, key, day in rows]
    all_hot_df = running.with_day_counts(df, ["key"], "day", F.lit(True))
    mixed_df = running.with_day_counts(df, ["key"], "day", F.col("key") == "h")
    assert to_sorted_tuples(all_hot_df, "id", "earlier", "later") == expected
    assert to_sorted_tuples(mixed_df, "id", "earlier", "later") == expected


def test_only_keys_above_threshold_are_flagged_hot(dated):
    _, df = dated
    for threshold, expected in ((50, [("h",)]), (200, [])):
        flagged_df = running.flag_hot_keys(df, df.select("key"), threshold)
        assert (
            to_sorted_tuples(flagged_df.filter("is_hot").select("key").distinct())
            == expected
        )
        assert flagged_df.filter("is_hot IS NOT NULL").count() == df.count()


def test_prefix_sums_are_independent_per_weight_with_and_without_buckets(dated):
    rows, df = dated
    bucket = F.when(F.col("key") == "h", F.col("day"))
    weights = {"every": F.lit(1), "few": F.expr("int(id < 20)")}
    sums_df = running.with_prefix_sums(df, ["key"], ["day", "id"], bucket, **weights)
    for row_id, key, day, total, subtotal in to_sorted_tuples(
        sums_df, *df.columns, *weights
    ):
        preceding_ids = [
            i for i, k, other in rows if k == key and (other, i) < (day, row_id)
        ]
        assert (total, subtotal) == (
            len(preceding_ids),
            sum(i < 20 for i in preceding_ids),
        )


def test_prefix_sums_accumulate_across_buckets(dated):
    rows, df = dated
    sums_df = running.with_prefix_sums(
        df, ["key"], ["id"], F.expr("id DIV 16"), ids=F.col("id")
    )
    ids_by_key = {key: [i for i, k, _ in rows if k == key] for _, key, _ in rows}
    expected = [(i, sum(j for j in ids_by_key[key] if j < i)) for i, key, _ in rows]
    assert to_sorted_tuples(sums_df, "id", "ids") == expected


@pytest.mark.parametrize(
    ("max_distance", "direct_limit", "bundle_above"),
    [(4, 2_000, 2_000), (4, 2_000, 30), (4, 30, 5), (1, 30, 30)],
)
def test_finds_all_similar_text_pairs(
    spark, rng, max_distance, direct_limit, bundle_above
):
    alphabet = "abcdeé😀 .A\n"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(text) + 1)
            inserted = rng.choice(["", rng.choice(alphabet)])
            num_deleted = rng.randrange(2)
            text = text[:position] + inserted + text[position + num_deleted :]
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length)) for length in (0, 3, 5, 9, 14, 23, 70)
    ]
    texts = sorted(
        {(rng.randrange(120), add_typos(rng.choice(originals))) for _ in range(200)}
    )
    groups = {
        "most": range(100),
        "overlapping": range(20, 120),
        "few": range(0, 120, 12),
    }
    memberships = [
        (group, member) for group, members in groups.items() for member in members
    ]

    actual_df = similar_in_groups(
        inline_table(spark, memberships, "group string, id int"),
        inline_table(spark, texts, "id int, text string"),
        max_distance,
        direct_limit=direct_limit,
        bundle_above=bundle_above,
    )
    expected = [
        (group, low_id, high_id, low_text, high_text, distance)
        for (low_id, low_text), (high_id, high_text) in itertools.combinations(texts, 2)
        if low_id < high_id
        and (distance := edit_distance(low_text, high_text)) <= max_distance
        for group, members in groups.items()
        if low_id in members and high_id in members
    ]
    assert len(expected) > 100
    assert to_sorted_tuples(actual_df) == sorted(expected)


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    path = [(node + 1, node) for node in range(400)]
    star = [(1_500, leaf) for leaf in range(1_000, 1_300)] * 2
    edges_df = inline_table(
        spark, [*path, *star, (2_000, 2_000)], "a int, b int"
    ).repartition(8)
    # Disable partition coalescing so that no single task can resolve the whole graph locally.
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = to_sorted_tuples(connected_components(edges_df))
    expected = [(node, 0, 401) for node in range(401)]
    expected += [(node, 1_000, 301) for node in [*range(1_000, 1_300), 1_500]]
    assert actual == [*expected, (2_000, 2_000, 1)]


@pytest.mark.parametrize("iterations", [0, 1, 9])
def test_page_rank_with_cycles_and_dangling_nodes(spark, rng, iterations):
    graph = {
        node: rng.sample(range(30), rng.choice([0, 0, 1, 4])) for node in range(30)
    }
    adjacency_df = inline_table(spark, graph.items(), "node int, targets array<int>")
    actual = dict(page_rank(adjacency_df, iterations).collect())
    assert actual == pytest.approx(power_iteration(graph, iterations), rel=1e-12)


@pytest.mark.parametrize("hub_degree", [1_000, 40, 2])
def test_common_neighbours_are_exact_for_any_hub_threshold(spark, rng, hub_degree):
    nodes = [rng.randrange(2**20) for _ in range(700)]
    clique = nodes[3:30]
    pairs = [rng.sample(nodes, 2) for _ in range(500)] + list(
        itertools.combinations(clique, 2)
    )
    pairs += [(hub, other) for hub in nodes[:4] for other in rng.sample(nodes[4:], 300)]
    edges = {tuple(sorted(pair)) for pair in [*pairs, nodes[:2]] if pair[0] != pair[1]}
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    query_nodes = sorted(set(nodes[::2]))
    weights = {node: rng.choice([1, 1, 2, 7]) for node in nodes}
    node_rows = [
        (n, w, n in query_nodes, -1 if n in clique else n) for n, w in weights.items()
    ]

    expected = []
    for node in query_nodes:
        scores = Counter()
        for via in adjacency[node]:
            scores.update(
                dict.fromkeys(adjacency[via] - adjacency[node] - {node}, weights[via])
            )
        top_candidates = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[
            :3
        ]
        expected += [
            (node, *entry, rank) for rank, entry in enumerate(top_candidates, 1)
        ]

    actual_df = top_common_neighbours(
        inline_table(spark, edges, "a bigint, b bigint"),
        inline_table(
            spark, node_rows, "node long, weight long, is_seeker boolean, clique long"
        ),
        3,
        hub_degree,
    )
    assert to_sorted_tuples(actual_df, "node", "candidate", "shared", "rank") == sorted(
        expected
    )


def test_broadcast_and_tiled_nearest_neighbours_match(spark, rng):
    def make_vector():
        return [float(rng.randrange(1, 4)) for _ in range(3)]

    queries = [(i, make_vector()) for i in range(40)] + [(40, [1e200, 2e200, 0.0])]
    candidates = [(rng.choice("abcé"), make_vector()) for _ in range(30)]
    cosines = (
        normalize_rows([v for _, v in queries])
        @ normalize_rows([v for _, v in candidates]).T
    )
    expected = [
        (
            i,
            [
                label
                for _, label in sorted(zip(-row.round(9), (c for c, _ in candidates)))[
                    :5
                ]
            ],
        )
        for (i, _), row in zip(queries, cosines)
    ]

    queries_df = inline_table(spark, queries, "id int, vector array<double>")
    corpus_df = inline_table(spark, candidates, "label string, vector array<double>")
    grouped_dfs = [df.withColumn("group", F.lit(1)) for df in (queries_df, corpus_df)]
    for actual_df in (
        nearest(queries_df, corpus_df, 5),
        nearest(queries_df, corpus_df, 5, broadcast_limit=29),
        nearest_in_groups(*grouped_dfs, ["id"], 5, tile_size=4),
    ):
        assert to_sorted_tuples(actual_df, "id", "neighbours.label") == expected
    assert nearest(queries_df, corpus_df.limit(0), 5).count() == 0


def test_nearest_prunes_most_clusters_without_losing_neighbours_or_ties(spark):
    rng = np.random.default_rng(5)
    vectors = (
        rng.choice(rng.normal(size=(30, 16)), 4_300) + rng.normal(size=(4_300, 16)) / 9
    )
    vectors[::3] = vectors[0] * rng.integers(1, 4, size=(len(vectors[::3]), 1))
    queries = np.r_[vectors[:297], rng.normal(size=(3, 16))]
    candidates = vectors[300:]
    cosines = (normalize_rows(queries) @ normalize_rows(candidates).T).round(9)
    expected = np.argsort(-cosines, kind="stable")[:, :5].tolist()

    queries_df = spark.createDataFrame(
        pa.table({"id": range(300), "vector": list(queries)})
    )
    corpus_df = spark.createDataFrame(
        pa.table({"label": range(4_000), "vector": list(candidates)})
    )
    with stored_results(spark) as steps:
        actual_df = nearest(queries_df, corpus_df, 5, broadcast_limit=100)
    assert to_sorted_tuples(actual_df, "id", "neighbours.label") == list(
        enumerate(expected)
    )
    [assignments_df] = (step for step in steps if "angle" in step.columns)
    assert (
        steps[-1].join(assignments_df, "group").count()
        < 300 * assignments_df.count() / 4
    )


@pytest.mark.parametrize(
    ("size", "shape"),
    [
        *((size, IndexConfig()) for size in (1, 4, 3_000)),
        (3_000, IndexConfig(vectors_per_cell=4, samples_per_centre=3)),
    ],
)
def test_approximate_neighbours_recall_with_duplicate_vectors(spark, size, shape):
    vectors = np.random.default_rng(3).normal(size=(size, 16))
    vectors[::3] = vectors[0]
    vectors_df = inline_table(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    np.fill_diagonal(cosines, -2)
    num_neighbours = min(5, size - 1)

    actual = dict(approximate_neighbours(vectors_df, 5, shape=shape).collect())
    assert sorted(actual) == list(range(size))
    hits = 0
    for i, neighbours in actual.items():
        assert (
            len({neighbour.label for neighbour in neighbours} - {i}) == num_neighbours
        )
        for cosine, label in neighbours:
            assert cosine == pytest.approx(cosines[i, label], abs=1e-8)
            hits += cosine >= np.sort(cosines[i])[-num_neighbours] - 1e-8
    assert hits >= 0.85 * size * num_neighbours


def test_audit_counts_every_failure_type(spark):
    rows = [
        (1, "a", "x", "red", 10),
        (1, "a", "y", "pink", 11),
        (1, None, None, None, 12),
        (2, "a", None, "red", None),
        (3, "a", "y", "red", 10),
    ]
    df = inline_table(
        spark, rows, "k int, part string, code string, colour string, owner int"
    )
    rules = checks.Expectations(
        key=["k", "part"],
        nullable=["code", "colour", "owner"],
        unique=["code"],
        accepted={"colour": ["red"]},
        references={"owner": ("owners", "id")},
        advisory=["code"],
    )
    owners_df = inline_table(spark, [(10,), (10,)], "id int")
    result = checks.audit_table(df, rules, {"owners": owners_df})
    assert result[:3] == (5, 3, 2)
    assert set(result.failures) == {
        ("not_null", "part", 1, True),
        ("accepted_values", "colour", 1, True),
        ("relationship", "owner", 2, True),
        ("key", "k, part", 3, True),
        ("unique", "code", 2, False),
    }
    assert not result.passed
    assert checks.audit_table(
        df.filter("k > 1").fillna("y"), rules, {"owners": owners_df}
    ).passed
