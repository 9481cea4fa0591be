"""Main content extraction from web pages using per-host majority voting.

Each page votes for the normalised tag-class path of its highest-scoring container. Spark aggregates the votes per host,
and a second pass extracts the text at the winning paths. A page whose comments or sidebar outscore its article thus
uses the same path as the host's other pages. Only paths are shuffled, unless the overrides are too large to broadcast.
"""

from collections.abc import Sequence
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridreach.llm.frames import scratch_tables, unique_column_name, sanitised_text
from gridreach.llm.html_page import Element, Page
from gridreach.operators.joins import broadcast_if_small, join_lookup
from gridreach.session import checkpoint

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:]+)"
_VOTE_TYPE = pa.struct(
    {"best": pa.int64(), "valid": pa.bool_(), "paths": pa.list_(pa.int64())}
)


def extract_main_text(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, without boilerplate (menus, ads, forms, comments, etc.).

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    A path wins if it has at least ``min_votes`` votes and scores highest on a majority of the host's pages containing
    it. Each page uses the most-voted winning path it contains, however many winners its host has. It falls back to its
    own highest-scoring container if it contains none, or if its ``url`` is null or has no host.

    Null, empty and textless pages produce an empty string. Malformed HTML is parsed on a best-effort basis, with no
    length or depth limit. Every row votes, including duplicates. Ties are broken by the smaller path hash, and within
    a page by document order.
    """
    temp_col = unique_column_name(pages, "consensus")
    with scratch_tables(pages.sparkSession) as store:
        votes = store(_compute_page_votes(pages))
        page_paths = votes.withColumn("path", F.explode("paths")).drop("paths")
        overrides = checkpoint(
            _find_path_overrides(
                page_paths, store(_select_winning_paths(page_paths, min_votes))
            ).select(F.struct("*").alias(temp_col))
        )

    @F.arrow_udf("string")
    def extract_text(sources: pa.Array, paths: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(source.as_py(), winners.as_py() or ())
            for source, winners in zip(sources, paths, strict=True)
        ]
        return pa.array(texts, pa.string())

    join_condition = (_url_host() == F.col(temp_col)["host"]) & (
        _html_digest() == F.col(temp_col)["digest"]
    )
    joined = pages.join(broadcast_if_small(overrides), join_condition, "left")
    return joined.withColumn(
        "text", extract_text(sanitised_text("html"), F.col(temp_col)["paths"])
    ).drop(temp_col)


def extract_page_text(source: str, winning_paths: Sequence[int] = ()) -> str:
    """Extract a page's text at the first matching path, falling back to its highest-scoring container."""
    page = Page(source)
    for path in winning_paths:
        if matches := [
            container for container in page.containers if container.path == path
        ]:
            return page.text_of(_best(matches))
    return page.text_of(_best(page.containers))


def _best(containers: Sequence[Element]) -> Element:
    return max(containers, key=attrgetter("score"))


def _url_host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower(sanitised_text("url")), _HOST, 1), F.lit("")
    )


def _html_digest() -> Column:
    return F.unhex(F.sha2(sanitised_text("html"), 256))


def _compute_page_votes(pages: DataFrame) -> DataFrame:
    """Return the ``digest``, container ``paths``, ``best`` path and ``valid`` vote flag of each page with a ``host``."""

    @F.arrow_udf("struct<best: bigint, valid: boolean, paths: array<bigint>>")
    def vote(sources: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_vote(source.as_py()) for source in sources], _VOTE_TYPE
        )

    columns = (
        _url_host().alias("host"),
        _html_digest().alias("digest"),
        vote(sanitised_text("html")).alias("ballot"),
    )
    return (
        pages.filter(_url_host().isNotNull())
        .select(*columns)
        .select("host", "digest", "ballot.*")
    )


def _compute_vote(source: str) -> tuple[int, bool, list[int]]:
    """Return a page's highest-scoring path, whether its vote is valid, and its candidate paths.

    The body is not a candidate because every page has one regardless of layout. Pages without prose have no valid vote.
    """
    containers = Page(source).containers
    best = _best(containers)
    return (
        best.path,
        best.score > 0,
        list({container.path for container in containers if container.parent}),
    )


def _select_winning_paths(page_paths: DataFrame, min_votes: int) -> DataFrame:
    """Return one row per ``host`` and winning ``path``, with its ``votes``."""
    agg_exprs = F.count("*").alias("pages"), F.expr("count_if(path = best) AS votes")
    vote_counts = page_paths.filter("valid").groupBy("host", "path").agg(*agg_exprs)
    return vote_counts.filter(
        (F.col("votes") >= min_votes) & (2 * F.col("votes") > F.col("pages"))
    ).drop("pages")


def _find_path_overrides(page_paths: DataFrame, winning_paths: DataFrame) -> DataFrame:
    """Return pages whose most-voted winning path differs from their own best, with only that winner in ``paths``."""
    return (
        join_lookup(page_paths, winning_paths, ["host", "path"])
        .groupBy("host", "digest", "best")
        .agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))
        .filter("path != best")
        .select("host", "digest", F.array("path").alias("paths"))
    )
