"""Extract the main text of HTML pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable: a long thread or teaser can outscore a short article.
Pages from the same host share templates, so each page votes for the tag-and-class path of its best
container, and the resulting consensus paths are used to extract all of the host's pages.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.arrays import decode_strings, to_struct_array
from clickflow.llm.frames import (
    Batches,
    join_lookup,
    split_batches_by_bytes,
    text_digest,
    map_batches,
    checkpoint_and_clean_up,
    text_or_empty,
    text_udf,
    with_udf_fields,
)
from clickflow.llm.html_containers import ScoredPage
from clickflow.workspace import generate_unique_name

URL_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]+)"

# Maximum number of consensus paths joined to each of a host's pages as a single array. For hosts
# with more, each page's own paths are joined against the consensus paths, with the same result.
MAX_LISTED_PATHS = 16


def extract_host(url_col: str) -> Column:
    """Return the URL's lowercase host without ``www.`` or the port, or null if it has no host."""
    url = F.lower(F.make_valid_utf8(text_or_empty(url_col)))
    return F.nullif(F.regexp_extract(url, URL_HOST_PATTERN, 1), F.lit(""))


def vote_on_paths(
    pages: DataFrame, min_votes: int = 2, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return one row per ``host`` and consensus ``path``, with its number of ``votes``.

    A path qualifies if it has at least ``min_votes`` and is chosen by more than half of the pages
    with text under it, so a host gets one path per template, with no upper limit. Every row with a
    host votes, and votes are pre-aggregated before the shuffle.
    """
    host_pages_df = pages.select(
        extract_host(url_col).alias("host"), text_or_empty(html_col).alias("html")
    )
    schema = "host string, path string, pages bigint, votes bigint"
    return (
        map_batches(host_pages_df.filter(F.isnotnull("host")), _count_votes, schema)
        .groupBy("host", "path")
        .agg(F.sum("pages").alias("pages"), F.sum("votes").alias("votes"))
        .filter((F.col("votes") >= min_votes) & (2 * F.col("votes") > F.col("pages")))
        .select("host", "path", "votes")
    )


def extract_main_text(
    pages: DataFrame,
    host_paths: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, its container ``path`` and a ``by_consensus`` flag.

    ``host_paths`` is the output of `vote_on_paths`, computed from ``pages`` by default. The text
    excludes menus, headers, footers, sidebars, notices, ads, forms and comments. Character
    references are decoded, whitespace within a block is collapsed to a single space, and blocks
    are separated by blank lines.

    If several consensus paths match, the one with the most votes is used, with ties broken
    lexicographically. A page with no host or no matching consensus path falls back to its own best
    container. Null or empty HTML gives empty text and a null path. Pages are parsed in full,
    regardless of length or depth. All rows, including duplicates, and all columns are preserved,
    except that the added columns replace any with the same name. Empty input gives empty output.
    """
    if host_paths is None:
        host_paths = vote_on_paths(pages, url_col=url_col, html_col=html_col)
    paths_col = generate_unique_name("winners")
    html = text_or_empty(html_col)
    joined_df = _with_consensus_paths(
        pages,
        extract_host(url_col),
        html,
        checkpoint_and_clean_up(host_paths),
        paths_col,
    )
    schema = "text string, path string, by_consensus boolean"
    return with_udf_fields(joined_df, _extract, schema, html, F.col(paths_col)).drop(
        paths_col
    )


def _with_consensus_paths(
    pages: DataFrame, host: Column, html: Column, host_paths: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, a ranked array of the host's consensus paths.

    The array includes at least every consensus path that occurs in the page.
    """
    overflow_hosts_df = checkpoint_and_clean_up(
        host_paths.groupBy("host").count().filter(F.col("count") > MAX_LISTED_PATHS)
    )
    paths_by_host_df = (
        join_lookup(host_paths, F.col("host"), overflow_hosts_df)
        .withColumn("votes", F.when(F.isnull("count"), F.col("votes")))
        .groupBy("host")
        .agg(_ranked_paths().alias(output_col))
    )
    joined_df = join_lookup(pages, host, checkpoint_and_clean_up(paths_by_host_df))
    if overflow_hosts_df.isEmpty():
        return joined_df

    # Only hosts that exceed MAX_LISTED_PATHS have an empty array.
    is_overflow = F.size(output_col).eqNullSafe(0)
    page_key = text_digest(F.concat_ws(" ", host, html))
    path_key = F.concat_ws(" ", "host", "path")
    paths_udf = text_udf(pages.sparkSession, _extract_all_paths, "array<string>")
    exploded_paths_df = checkpoint_and_clean_up(
        joined_df.filter(is_overflow)
        .select(
            page_key.alias("page"), host.alias("host"), paths_udf(html).alias("paths")
        )
        .dropDuplicates(["page"])
        .select("page", "host", F.explode("paths").alias("path"))
    )
    paths_by_page_df = (
        join_lookup(
            exploded_paths_df,
            path_key,
            host_paths.select(path_key.alias("key"), "votes"),
        )
        .groupBy("page")
        .agg(_ranked_paths().alias(output_col))
    )
    return joined_df.filter(~is_overflow).union(
        join_lookup(
            joined_df.filter(is_overflow),
            page_key,
            checkpoint_and_clean_up(paths_by_page_df),
        )
    )


def _ranked_paths() -> Column:
    """Collect a group's paths with non-null ``votes``, sorted by descending vote count."""
    entry = F.when(F.isnotnull("votes"), F.struct(-F.col("votes"), "path"))
    return F.array_sort(F.collect_list(entry))["path"]


def _extract_all_paths(pages: pa.Array) -> pa.Array:
    paths = [ScoredPage(html).all_paths() for html in decode_strings(pages)]
    return pa.array(paths, pa.list_(pa.string()))


def _count_votes(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches, "html"):
        page_counts, vote_counts = Counter(), Counter()
        for host, html in zip(
            decode_strings(batch["host"]), decode_strings(batch["html"])
        ):
            page = ScoredPage(html)
            page_counts.update((host, path) for path in page.paths())
            vote_counts[host, page.best_path()] += 1
        rows = [
            {
                "host": host,
                "path": path,
                "pages": count,
                "votes": vote_counts[host, path],
            }
            for (host, path), count in page_counts.items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _extract(pages: pa.Array, winners: pa.Array) -> pa.StructArray:
    texts, paths, by_consensus = [], [], []
    for html, consensus_paths in zip(decode_strings(pages), winners.to_pylist()):
        page = ScoredPage(html)
        path = page.choose_path(consensus_paths or [])
        texts.append(page.text(path))
        paths.append(path)
        by_consensus.append(path in (consensus_paths or []))
    return to_struct_array(
        text=pa.array(texts),
        path=pa.array(paths, pa.string()),
        by_consensus=pa.array(by_consensus),
    )
