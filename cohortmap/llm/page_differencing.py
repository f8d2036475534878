"""Extract the main text of web pages by diffing each page against its neighbours on the same site.

Pages with adjacent paths on one host share a template. Their lines are aligned by longest common subsequence (LCS),
and the shared lines are removed. Diffing cannot detect boilerplate that varies between pages, such as rotating ads and
reader comments, so lines that the markup identifies as boilerplate are dropped afterwards.

Duplicates carry no information about the template, so pages are deduplicated before neighbours are selected: identical
pages on a host count once, and consecutive near-duplicates form a run represented by its first page.

Only line hashes and lengths are shuffled for the comparison. Neighbours come from a range-partitioned sort, so hosts
and runs can be arbitrarily large.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    lower,
    regexp_extract,
    sequence,
    size,
    struct,
    xxhash64,
)

from cohortmap.llm.batches import to_utf8_bytes, map_batches, text_udf
from cohortmap.llm.html_lines import ARTICLE, FURNITURE, ParsedPage, parse_page
from cohortmap.operators.joins import lookup_join
from cohortmap.operators.running_totals import with_running_totals
from cohortmap.sources.workspace import materialize, prompt_shuffle_cleanup

# Captures the host (group 1) and path (group 2) of a URL.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*?)(?::\d*)?(/[^?#]*)?(?:[?#]|$)"

_OUTLINE_FIELDS = ("title", "lines", "sizes", "zones")

_PAGES_PER_TILE = 64

# Two articles may share a line by chance, so removing an article line requires at least this many unanimous matches.
_MIN_MATCHES_INSIDE_ARTICLE = 4

# Minimum number of characters for a text to count as an article when titles are uninformative.
_MIN_ARTICLE_LENGTH = 200


def extract_main_text(pages: DataFrame, partners: int = 6) -> DataFrame:
    """Extract each page's article text, given its `page_id`, `url` and full `html`.

    Each page is compared with the `partners` nearest pages on its host in path order, skipping any number of its own
    duplicates. A line is removed if at least half of those pages share it; inside a marked-up article, all of them
    must. Identical pages on a host get the same text, and a run of near-duplicates counts as one vote.

    Returns all input rows and all columns except `html`, plus `text` (the remaining lines joined by newlines) and
    `n_shared` (the number of lines removed by diffing), overwriting existing columns with those names. Null or empty
    html yields empty text. Pages with no host, or with no other page on their host, are filtered by markup only.
    Duplicate rows count as one page and get the same text. Ids may be null or duplicated, and break ties between pages
    with the same path and title. Empty input yields an empty result.
    """
    url = col("url").cast("string")
    html = col("html").cast("string")
    key = struct("page_id", xxhash64(url, html).alias("content_hash")).alias("key")
    outline = text_udf(
        _build_outlines,
        "struct<title: binary, lines: binary, sizes: binary, zones: binary>",
    )(html)
    outlines = pages.select(
        key,
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        outline.alias("outline"),
    )
    outlines = materialize(outlines).select("key", "host", "path", "outline.*")
    with prompt_shuffle_cleanup(pages.sparkSession):
        shared_lines = materialize(
            _find_shared_lines(
                outlines.filter("host != '' AND length(zones) > 0"), partners
            )
        )

    compressed_lines = text_udf(_compress_lines, "binary")(html)
    df = pages.select(
        key,
        struct("*").dropFields("html").alias("page"),
        compressed_lines.alias("lines"),
    )
    df = df.join(shared_lines, "key", "left").withColumn(
        "shared", coalesce("shared", array())
    )
    df = df.withColumn(
        "text", text_udf(_remove_shared_lines, "string")("lines", "shared")
    )
    page = (
        col("page").withField("text", col("text")).withField("n_shared", size("shared"))
    )
    return df.select(page.alias("page")).select("page.*")


def _parse_pages(htmls: pa.Array) -> Iterator[ParsedPage]:
    return (parse_page(html.decode(errors="replace")) for html in to_utf8_bytes(htmls))


def _hash_line(line: str) -> bytes:
    return xxhash.xxh64_digest(line.encode())


def _build_outlines(htmls: pa.Array) -> pa.StructArray:
    """Encode each page as a title hash plus an 8-byte hash, a 4-byte length and a 1-byte zone per line."""
    outlines = [
        (
            _hash_line(page.title) if page.title else None,
            b"".join(map(_hash_line, page.lines)),
            np.fromiter(map(len, page.lines), np.int32).tobytes(),
            bytes(page.zones),
        )
        for page in _parse_pages(htmls)
    ]
    return pa.array(outlines, pa.struct(dict.fromkeys(_OUTLINE_FIELDS, pa.binary())))


def _compress_lines(htmls: pa.Array) -> pa.Array:
    """Compress each page's lines, blanking those that the markup identifies as boilerplate.

    The lines make up most of the shuffle data, and zlib saves a third on prose compared with Spark's own codec.
    """
    page_lines = (
        (
            "" if zone == FURNITURE else line
            for line, zone in zip(page.lines, page.zones)
        )
        for page in _parse_pages(htmls)
    )
    return pa.array(
        [zlib.compress("\n".join(lines).encode()) for lines in page_lines], pa.binary()
    )


def _remove_shared_lines(packed: pa.Array, shared: pa.ListArray) -> pa.Array:
    def drop_lines(text: bytes, indices: set[int]) -> bytes:
        return b"\n".join(
            line
            for i, line in enumerate(text.split(b"\n"))
            if line and i not in indices
        )

    return pa.array(
        map(
            drop_lines,
            map(zlib.decompress, to_utf8_bytes(packed)),
            map(set, shared.to_pylist()),
        ),
        pa.string(),
    )


def _find_shared_lines(outlines: DataFrame, partners: int) -> DataFrame:
    """Return the `key` and `shared` line indices of each page that shares lines with its neighbours.

    Identical pages on a host are deduplicated into one `version`. Consecutive versions are grouped into a tile, which
    also receives the first version of each overlapping or nearby run.
    """
    outlines = outlines.withColumn("version", xxhash64("host", *_OUTLINE_FIELDS))
    versions = materialize(_rank_page_versions(outlines))
    runs = materialize(_assign_near_duplicate_runs(versions))
    pages = versions.join(runs.drop("host"), "version")

    # Adjacent runs are not duplicates of each other, so at worst every other run duplicates a given page.
    reach = 2 * partners
    run_ranges = runs.groupBy("host", "tile").agg(
        sequence(F.min("run") - reach, F.max("run") + reach).alias("runs")
    )
    required_runs = run_ranges.select(
        "host", col("tile").alias("for_tile"), explode("runs").alias("run")
    )
    replicated_pages = (
        pages.filter("starts_run")
        .join(required_runs, ["host", "run"])
        .filter("tile != for_tile")
    )
    tiles = (
        pages.withColumn("for_tile", col("tile"))
        .unionByName(replicated_pages)
        .groupBy("host", "for_tile")
        .agg(
            collect_list(
                struct(
                    "tile",
                    "run",
                    "starts_run",
                    "version",
                    "titles_vary",
                    *_OUTLINE_FIELDS,
                )
            ).alias("pages")
        )
    )
    diff_fn = partial(_diff_pages, partners=partners, reach=reach)
    shared_lines = materialize(
        map_batches(tiles, diff_fn, "version long, shared array<int>")
    )
    return (
        lookup_join(outlines.select("key", "version"), shared_lines, "version")
        .drop("version")
        .dropDuplicates(["key"])
    )


def _rank_page_versions(outlines: DataFrame) -> DataFrame:
    """Return each `version` with its outline, its `rank` on the host by first page, and the host's `titles_vary`."""
    sort_keys = outlines.groupBy("host", "version").agg(
        F.min(struct("path", "title", "key")).alias("place")
    )
    ranks = with_running_totals(
        sort_keys.withColumn("pages", lit(1)), "host", "place", ["pages"]
    )
    hosts = outlines.groupBy("host").agg(
        expr("min(xxhash64(title)) != max(xxhash64(title)) AS titles_vary")
    )
    ranks = materialize(
        ranks.selectExpr(
            "xxhash64(host) AS host_hash", "version", "pages_below AS rank"
        )
    )
    hosts = materialize(hosts.selectExpr("xxhash64(host) AS host_hash", "titles_vary"))
    ranks = lookup_join(ranks, hosts, "host_hash").drop("host_hash")
    return (
        outlines.select("host", "version", *_OUTLINE_FIELDS)
        .dropDuplicates(["version"])
        .join(ranks, "version")
    )


def _assign_near_duplicate_runs(versions: DataFrame) -> DataFrame:
    """Return each `version` with its `host`, `tile`, near-duplicate `run` number and `starts_run` flag."""
    current_tile, successor_tile = (
        expr(f"(rank + {offset}) DIV {_PAGES_PER_TILE}") for offset in (0, 1)
    )
    tiles = (
        versions.withColumn("tile", explode(sequence(current_tile, successor_tile)))
        .groupBy("host", "tile")
        .agg(
            collect_list(
                struct("rank", "version", "titles_vary", *_OUTLINE_FIELDS)
            ).alias("pages")
        )
    )
    run_starts = materialize(
        map_batches(
            tiles, _find_run_starts, "host string, rank long, version long, starts int"
        )
    )
    return with_running_totals(run_starts, "host", "rank", ["starts"]).select(
        "host",
        "version",
        current_tile.alias("tile"),
        expr("starts_below + starts AS run"),
        expr("starts = 1 AS starts_run"),
    )


def _unpack_outlines(packed_pages: pa.ListScalar) -> list[dict]:
    dtypes = {"lines": np.int64, "sizes": np.int32}
    return [
        page
        | {name: np.frombuffer(page[name], dtypes[name]).tolist() for name in dtypes}
        for page in packed_pages.as_py()
    ]


def _find_run_starts(tiles: pa.RecordBatch) -> Iterator[dict]:
    for host, tile, packed_pages in zip(
        tiles["host"].to_pylist(), tiles["tile"].to_pylist(), tiles["pages"]
    ):
        pages = {page["rank"]: page for page in _unpack_outlines(packed_pages)}
        ranks = [rank for rank in pages if rank // _PAGES_PER_TILE == tile]
        yield {
            "host": [host] * len(ranks),
            "rank": ranks,
            "version": [pages[rank]["version"] for rank in ranks],
            "starts": [
                int(
                    rank == 0
                    or not _are_mutual_near_duplicates(pages[rank - 1], pages[rank])
                )
                for rank in ranks
            ],
        }


def _diff_pages(tiles: pa.RecordBatch, partners: int, reach: int) -> Iterator[dict]:
    for tile, packed_pages in zip(tiles["for_tile"].to_pylist(), tiles["pages"]):
        pages = _unpack_outlines(packed_pages)
        first_pages = {page["run"]: page for page in pages if page["starts_run"]}
        result = {"version": [], "shared": []}
        for page in pages:
            if page["tile"] != tile:
                continue
            nearby_runs = (
                page["run"] + sign * distance
                for distance in range(1, reach + 1)
                for sign in (-1, 1)
            )
            if shared := _find_template_lines(
                page,
                [first_pages[run] for run in nearby_runs if run in first_pages],
                partners,
            ):
                result["version"].append(page["version"])
                result["shared"].append(shared)
        yield result


def _find_template_lines(
    page: dict, neighbours: list[dict], partners: int
) -> list[int]:
    """Return the indices of the lines a page shares with enough `neighbours`, which must be sorted nearest first."""
    # A neighbour with the same title is most likely the same article, unless all nearby articles have that title.
    all_same_title = all(
        _has_same_title(page, other)
        for other in neighbours
        if abs(other["run"] - page["run"]) <= partners
    )
    candidates = (
        other
        for other in neighbours
        if all_same_title or not _has_same_title(page, other)
    )
    alignments = (
        (other, longest_common_subsequence(page["lines"], other["lines"]))
        for other in candidates
    )
    matches = list(
        islice(
            (
                shared
                for other, shared in alignments
                if not _is_near_duplicate(page, other, shared)
            ),
            partners,
        )
    )
    min_votes_inside = max(len(matches), _MIN_MATCHES_INSIDE_ARTICLE)
    min_votes_outside = len(matches) / 2
    return [
        line_index
        for line_index, votes in Counter(chain(*matches)).items()
        if votes
        >= (
            min_votes_inside
            if page["zones"][line_index] == ARTICLE
            else min_votes_outside
        )
    ]


def _has_same_title(page: dict, other: dict) -> bool:
    return page["title"] is not None and page["title"] == other["title"]


def _is_near_duplicate(page: dict, other: dict, shared: list[int]) -> bool:
    """Check whether `other` contains all of the page's non-boilerplate text, or most of it with the same title.

    If the title is missing or constant across the host, a large template looks like a shared article. In that case
    `other` must contain over 90% of the text, and the remainder must be too short to be an article.
    """
    content_lines = {i for i, zone in enumerate(page["zones"]) if zone != FURNITURE}
    changed_lines = content_lines.difference(shared)
    if not changed_lines or (
        2 * len(changed_lines) < len(content_lines)
        and ARTICLE in page["zones"]
        and _has_same_title(page, other)
    ):
        return True
    if page["title"] != other["title"]:
        return False
    total_chars, changed_chars = (
        sum(page["sizes"][i] for i in indices)
        for indices in (content_lines, changed_lines)
    )
    if page["titles_vary"] and _has_same_title(page, other):
        return 2 * changed_chars < total_chars
    return (
        10 * changed_chars < total_chars
        and changed_chars < _MIN_ARTICLE_LENGTH <= total_chars - changed_chars
    )


def _are_mutual_near_duplicates(first: dict, second: dict) -> bool:
    pairs = ((first, second), (second, first))
    return all(
        _is_near_duplicate(
            page, other, longest_common_subsequence(page["lines"], other["lines"])
        )
        for page, other in pairs
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in `left` of a longest common subsequence, using Hirschberg's linear-space algorithm."""
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    left, right = [left[i] for i in indices], [line for line in right if line in common]
    remaining = iter(right)
    if all(line in remaining for line in left):
        return indices
    mid = len(left) // 2
    prefix_lengths = _lcs_lengths(left[:mid], right)
    suffix_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(prefix_lengths + suffix_lengths[::-1]))
    head = longest_common_subsequence(left[:mid], right[:split])
    tail = longest_common_subsequence(left[mid:], right[split:])
    return [indices[i] for i in head] + [indices[mid + i] for i in tail]


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    right, lengths = np.array(right), np.zeros(len(right) + 1, np.int32)
    for line in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == line))
        )
    return lengths
