"""Community detection and collaborator recommendations on the co-author network.

Unnamed authors are excluded because they share one placeholder ID, which would create false edges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bylines.functions.identifiers import is_member
from bylines.operators.common_neighbours import top_common_neighbours
from bylines.operators.components import connected_components
from bylines.operators.joins import lookup
from bylines.operators.ranking import top_per_key
from bylines.sources.scratch import materialize
from bylines.staging.authors import build_coauthor_edges, filter_named_authors


def find_communities(authorships: DataFrame) -> DataFrame:
    """Return the connected component and component size for each named author."""
    # Linking each author to one team representative gives the same components as all pairs would.
    representative = F.min("author_sid").over(Window.partitionBy("article_sid"))
    edges = (
        filter_named_authors(authorships)
        .select("author_sid", representative)
        .distinct()
    )
    return connected_components(edges).toDF(
        "author_sid", "component_sid", "component_size"
    )


def suggest_collaborators(authorships: DataFrame, k: int = 5) -> DataFrame:
    """Suggest the top ``k`` new collaborators for each member author, ranked by shared co-authors.

    Authors with identical article sets have the same co-authors, so they are merged into one node
    weighted by author count. The cost of a very large team then depends mostly on how many of its
    members also publish elsewhere.
    """
    article_authors = (
        filter_named_authors(authorships)
        .repartition("article_sid")
        .groupBy("article_sid", "author_sid")
        .agg(F.bool_or(is_member(F.col("institution_sid"))).alias("is_seeker"))
    )
    team_size = F.count("*").over(Window.partitionBy("article_sid"))
    article_set_hash = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "article_sid")) for seed in (0, 1))
    )
    authors = materialize(
        article_authors.withColumn("team", F.struct(team_size, "article_sid"))
        .groupBy("author_sid")
        .agg(
            article_set_hash.alias("articles"),
            F.bool_or("is_seeker").alias("is_seeker"),
            F.max("team")["article_sid"].alias("clique"),
        )
    )
    # Integer node IDs preserve author ID order and greatly reduce the size of the two-hop walks.
    nodes = materialize(
        authors.groupBy("articles", "clique")
        .agg(
            F.min("author_sid").alias("author_sid"),
            F.bool_or("is_seeker").alias("is_seeker"),
            F.count("*").alias("weight"),
        )
        .orderBy("author_sid")
        .withColumn("node", F.monotonically_increasing_id())
    )
    article_nodes = lookup(authorships, nodes, ["author_sid"], "inner")
    teams = article_nodes.groupBy("article_sid").agg(
        F.sort_array(F.collect_set("node")).alias("team")
    )
    top_nodes = top_common_neighbours(build_coauthor_edges(teams), nodes, k)

    # The top k authors must be among the first k authors of each top-ranked node.
    node_authors = materialize(
        authors.join(nodes.select("articles", "node"), "articles")
    )
    first_k_authors = top_per_key(node_authors, ["node"], ["author_sid"], k, "place")
    candidates = first_k_authors.selectExpr(
        "node AS candidate", "author_sid AS candidate_sid"
    )
    scored_candidates = lookup(top_nodes, candidates, ["candidate"])
    order = [F.desc("shared"), "candidate_sid"]
    return (
        top_per_key(scored_candidates, ["node"], order, k, "suggestion_rank")
        .join(node_authors.filter("is_seeker"), "node")
        .selectExpr(
            "author_sid",
            "suggestion_rank",
            "candidate_sid",
            "shared AS shared_coauthors",
        )
    )
