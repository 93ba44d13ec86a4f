"""Extracts the main text of web pages using DOM paths selected by a per-host vote.

A single page is unreliable: a notice or comment thread may be longer than a short article.
Each page therefore votes for its best containers, identified by generalised tag-class path. Spark
aggregates the votes by host, and a second pass extracts each page at its host's top-ranked path.
Votes are deduplicated by text, so repeated boilerplate cannot outvote distinct articles.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bylines.llm.batches import split_text_batches
from bylines.llm.frames import materialize_for_join
from bylines.llm.page_layout import Container, Page
from bylines.operators.joins import lookup
from bylines.operators.ranking import first_per_key
from bylines.sources.scratch import materialize

# A path inside articles counts as template if it has at least this many articles per distinct text.
_ARTICLES_PER_TEMPLATE_TEXT = 4

# Maximum host paths joined to every page. Above this limit, a page only gets the paths it contains.
_MAX_LISTED_PATHS = 64


def vote_on_paths(pages: DataFrame) -> DataFrame:
    """Return the consensus paths for each ``host``, given pages with ``url`` and ``html``.

    A path of ``kind`` "article" holds the main text: it has the most ``votes`` for its host, or is
    the best on most of the multiple pages that contain it, as with a secondary layout. A "template"
    path repeats a few texts across many articles. All such paths are returned, with a ``rank``
    within each kind. Ties are broken by path in code point order.
    """
    votes = pages.select(_host(), _html()).mapInArrow(
        _iter_vote_batches,
        "host string, path_hash long, path string, text long, article long, share double",
    )
    votes_by_text = votes.groupBy("host", "path_hash", "path", "text").agg(
        F.max("share").alias("share"), F.count_distinct("article").alias("articles")
    )
    path_stats = materialize(
        votes_by_text.groupBy("host", "path_hash", "path").agg(
            # Sum as decimals so the result does not depend on row order.
            F.sum(F.col("share").cast("decimal(10, 6)")).cast("double").alias("votes"),
            F.sum("articles").alias("articles"),
            F.count("*").alias("texts"),
        )
    )

    def rank_paths(paths: DataFrame, kind: str, metric_col: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("host").orderBy(F.desc(metric_col), "path")
        )
        return paths.withColumns({"kind": F.lit(kind), "rank": rank})

    is_template = F.col("articles") >= _ARTICLES_PER_TEMPLATE_TEXT * F.col("texts")
    has_majority = F.expr("texts > 1 AND 2 * votes > texts")
    candidates = path_stats.filter(~is_template & (F.col("votes") > 0))
    top_paths = first_per_key(candidates, ["host"], [F.desc("votes"), "path"])
    article_paths = candidates.filter(has_majority).union(
        top_paths.filter(~has_majority)
    )
    template_paths = rank_paths(path_stats.filter(is_template), "template", "articles")
    consensus_paths = rank_paths(article_paths, "article", "votes").union(
        template_paths
    )
    return consensus_paths.select("host", "kind", "rank", "path", "path_hash", "votes")


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``path`` for each row of ``pages``.

    ``paths`` is the output of ``vote_on_paths``, computed from ``pages`` by default. A page that
    matches none of its host's paths falls back to its own best container. Character references are
    decoded, whitespace within a block is collapsed, and blocks are joined with newlines. The text is
    empty and the path null if ``html`` is null or only boilerplate. Pages without a host vote as one
    group. Duplicate rows and null ids are preserved, and pages are never truncated.
    Extra columns are ignored, and empty input produces an empty result.
    """
    paths = materialize(vote_on_paths(pages) if paths is None else paths)
    id_cols = F.col("page_id").cast("long"), F.col("url").cast("string")
    pages = pages.select(*id_cols, _host(), _html())
    large_hosts = materialize_for_join(
        paths.groupBy("host").count().filter(F.col("count") > _MAX_LISTED_PATHS)
    )
    if large_hosts.isEmpty():
        return _extract_at_paths(pages, paths, ["host"])

    small_host_dfs = (
        lookup(df, large_hosts, ["host"], "anti") for df in (pages, paths)
    )
    large_host_pages = lookup(pages, large_hosts, ["host"], "semi").withColumn(
        "page", F.xxhash64("text")
    )
    page_paths = large_host_pages.mapInArrow(
        _list_page_paths, "host string, page long, path_hash long"
    )
    matched_paths = lookup(page_paths, paths, ["host", "path_hash"], "inner").distinct()
    return _extract_at_paths(*small_host_dfs, ["host"]).union(
        _extract_at_paths(large_host_pages, matched_paths, ["host", "page"])
    )


def _extract_at_paths(
    pages: DataFrame, paths: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Extract each page's text using the ``paths`` that match it on ``join_keys``."""

    def collect_paths(kind: str) -> Column:
        entries = F.collect_list(
            F.when(F.col("kind") == kind, F.struct("rank", "path_hash"))
        )
        return F.sort_array(entries)["path_hash"].alias(f"{kind}_paths")

    rules = paths.groupBy(*join_keys).agg(
        collect_paths("article"), collect_paths("template")
    )
    rules = materialize_for_join(
        rules, F.size("article_paths") + F.size("template_paths")
    )
    return lookup(pages, rules, join_keys).mapInArrow(
        _extract, "page_id long, url string, text string, path string"
    )


def _host() -> Column:
    host_pattern = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?/*(?:[^/?#@]*@)?([^/?#:]*)"
    url = F.lower(F.coalesce(F.col("url").cast("string"), F.lit("")))
    return F.regexp_extract(url, host_pattern, 1).alias("host")


def _html() -> Column:
    return F.col("html").cast("string").alias("text")


def _select_candidate_containers(page: Page) -> list[Container]:
    """Greedily select non-overlapping scored containers, best first. Ties go to the innermost."""
    candidates = []
    is_covered = bytearray(page.containers[0].end)
    for container in sorted(
        reversed(page.containers), key=lambda container: -container.score
    ):
        if container.score and is_covered.find(1, container.first, container.end) < 0:
            is_covered[container.first : container.end] = b"\1" * (
                container.end - container.first
            )
            candidates.append(container)
    return candidates


def _iter_vote_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        votes = [
            {"host": row["host"], **vote}
            for row in batch.to_pylist()
            for vote in _iter_page_votes(Page(row["text"]))
        ]
        if votes:
            yield pa.RecordBatch.from_pylist(votes)


def _iter_page_votes(page: Page) -> Iterator[dict]:
    """Yield votes for candidates, weighted relative to the top score, and their named children.

    Votes are emitted for both the exact and the generalised path, to reveal which one is stable.
    """

    def checksum(container: Container) -> int:
        return zlib.crc32("\n".join(page.lines(container)).encode())

    candidates = _select_candidate_containers(page)
    children = defaultdict(list)
    for node in page.containers:
        if (
            node.score
            and node.steps[0] != node.tag
            or node.is_link_list
            and not node.is_dropped
        ):
            children[node.parent].append(node)
    for candidate in candidates:
        article_hash = checksum(candidate)
        relative_score = candidate.score / candidates[0].score
        for node in [candidate, *children[candidate]]:
            vote = {
                "text": checksum(node),
                "article": article_hash,
                "share": relative_score * (node is candidate),
            }
            for level, path_hash in enumerate(dict.fromkeys(node.paths)):
                if node is candidate or node.steps[level] != node.tag:
                    yield {
                        "path_hash": path_hash,
                        "path": node.spelled_path(level),
                        **vote,
                    }


def _list_page_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        pages = map(Page, batch["text"].to_pylist())
        paths = [
            list({path for container in page.containers for path in container.paths})
            for page in pages
        ]
        paths = pa.array(paths, pa.list_(pa.int64()))
        keys = batch.select(["host", "page"]).take(paths.value_parent_indices())
        yield keys.append_column("path_hash", paths.flatten())


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        results = [
            _extract_page_text(
                Page(row["text"], row["template_paths"] or ()),
                row["article_paths"] or [],
            )
            for row in batch.to_pylist()
        ]
        texts, paths = (pa.array(column, pa.string()) for column in zip(*results))
        id_cols = batch.select(["page_id", "url"])
        yield id_cols.append_column("text", texts).append_column("path", paths)


def _extract_page_text(page: Page, article_paths: list[int]) -> tuple[str, str | None]:
    ranks = {path: rank for rank, path in enumerate(article_paths)}

    def sort_key(container: Container) -> tuple[list[int], float]:
        return (
            sorted(ranks.get(path, len(ranks)) for path in container.paths),
            -container.score,
        )

    if not (candidates := [c for c in reversed(page.containers) if c.score]):
        return "", None
    best = min(candidates, key=sort_key)
    # An article can span matching siblings. Unnamed siblings may hold unrelated content.
    parts = [best]
    if best.steps[0] != best.tag or best.tag == "section":
        parts = [
            c
            for c in page.containers
            if c.parent is best.parent and c.steps == best.steps
        ]
    lines = page.headline_before(parts[0]) + [
        line for part in parts for line in page.lines(part)
    ]
    return "\n".join(lines), best.spelled_path()
