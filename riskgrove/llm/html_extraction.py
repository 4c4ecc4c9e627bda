"""Extract the main text of web pages by diffing each page against its nearest neighbours by URL.

Pages with similar paths on a host share a template. Their lines are aligned by longest common
subsequence, and shared lines are treated as part of the template. Boilerplate that varies between
pages, such as adverts and comments, cannot be found this way and is detected from markup instead.

Neighbour lookup and alignment use line hashes. The text itself is compressed and shuffled once.
"""

from collections.abc import Sequence
from os.path import commonprefix

import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, size, struct, when

from riskgrove.llm.alignment import longest_common_subsequence
from riskgrove.llm.frames import (
    map_in_batches,
    pack_columns,
    stored,
    to_valid_text,
    unpack_columns,
)
from riskgrove.llm.html_lines import ARTICLE, MAIN, UNMARKED, Line, extract_page_lines
from riskgrove.llm.ranges import partition_by_range, with_neighbours
from riskgrove.llm.urls import url_host, url_path

# Number of preceding and following pages, in path order, used as a page's neighbours.
NEIGHBOURS_PER_SIDE = 2

# A neighbour sharing at least this fraction of a page's text is treated as a near-duplicate.
NEAR_DUPLICATE_RATIO = 0.9

# Minimum fraction of non-template text that `article` or `main` must hold to be the main content.
MARKED_CONTENT_RATIO = 0.25

LINE_SCHEMA = "struct<hash: long, size: int, zone: byte, prose: boolean>"
OUTLINE_SCHEMA = f"struct<digest: binary, lines: array<{LINE_SCHEMA}>>"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace each page's `html` with its main `text`, one line per block, using its `url`.

    A line is removed if it is shared by the two neighbours with the closest paths, or by the only
    neighbour. Prose inside `article` or `main` is removed only if all four neighbours share it and
    such lines make up less than half of the prose. `n_shared_lines` counts the lines removed by
    these rules.

    Pages on the same host with identical lines are deduplicated for comparison, using the minimum
    path, so duplicates do not remove each other's content and every input row is preserved. Ties on
    path are broken by a hash of the lines. If a page is the only one on its host, or its URL is null
    or has no host, only its markup is used. Null or empty HTML produces an empty string, and there
    is no page size limit. The two added columns overwrite existing columns with the same names.
    Empty input returns no rows.
    """
    host = url_host(to_valid_text("url"))
    path = url_path(to_valid_text("url"))
    html = to_valid_text("html")
    outline = map_in_batches(_extract_outline, OUTLINE_SCHEMA, html).alias("outline")
    deduplicated_df = stored(
        pages.select(host.alias("host"), path.alias("path"), outline)
        .groupBy("host", col("outline.digest").alias("digest"))
        .agg(F.min("path").alias("path"), first("outline.lines").alias("lines"))
        .filter(size("lines") > 0)
    )
    sort_columns = ["path", "digest"]
    page = when(col("host") != "", struct("path", col("lines.hash").alias("hashes")))
    partitioned_df = partition_by_range(
        deduplicated_df, "host", sort_columns
    ).withColumn("page", page)
    selection_schema = "struct<kept: array<int>, shared: int>"
    selection = map_in_batches(
        _select_main_lines, selection_schema, "path", "lines", "neighbours"
    ).alias("of")
    neighbours_df = with_neighbours(
        partitioned_df, "host", sort_columns, "page", NEIGHBOURS_PER_SIDE
    )
    selections_df = stored(neighbours_df.select("host", "digest", selection))

    body = map_in_batches(
        _extract_compressed_body, "struct<digest: binary, body: binary>", html
    )
    packed_df = pack_columns(pages, host=host, body=body)
    compressed_df = packed_df.select(
        col("row").dropFields("html").alias("row"), "host", "body.*"
    )
    return unpack_columns(
        compressed_df.join(selections_df, ["host", "digest"], "left"),
        text=map_in_batches(_join_selected_lines, "string", "body", "of.kept"),
        n_shared_lines=coalesce("of.shared", lit(0)),
    )


def _compute_page_digest(lines: Sequence[Line], text: bytes) -> bytes:
    line_flags = bytes(2 * line.zone + line.prose for line in lines)
    return xxhash.xxh3_128_digest(line_flags + b"\n" + text)


def _extract_outline(html: str) -> tuple[bytes, list[tuple]]:
    lines = extract_page_lines(html)
    encoded_lines = [line.text.encode() for line in lines]
    hashed_lines = zip(map(xxhash.xxh3_64_intdigest, encoded_lines), lines)
    rows = [
        (line_hash >> 1, len(line.text), line.zone, line.prose)
        for line_hash, line in hashed_lines
    ]
    return _compute_page_digest(lines, b"\n".join(encoded_lines)), rows


def _extract_compressed_body(html: str) -> tuple[bytes, bytes]:
    lines = extract_page_lines(html)
    text = "\n".join(line.text for line in lines).encode()
    return _compute_page_digest(lines, text), zstandard.compress(text, 1)


def _join_selected_lines(body: bytes, kept: list[int] | None) -> str:
    lines = zstandard.decompress(body).decode().split("\n")
    return "\n".join(lines[index] for index in kept or ())


def _select_main_lines(
    path: str, lines: list[dict], neighbours: list[dict]
) -> tuple[list[int], int]:
    """Return the indices of the main text lines and the number of template lines."""
    template_indices = _find_template_lines(path, lines, neighbours)
    candidate_indices = [
        index for index in range(len(lines)) if index not in template_indices
    ]
    for zone in (ARTICLE, MAIN, UNMARKED):
        selected_indices = [
            index for index in candidate_indices if lines[index]["zone"] >= zone
        ]
        if _size(lines, selected_indices) >= MARKED_CONTENT_RATIO * _size(
            lines, candidate_indices
        ):
            break
    return selected_indices, len(template_indices)


def _find_template_lines(
    path: str, lines: list[dict], neighbours: list[dict]
) -> set[int]:
    hashes = [line["hash"] for line in lines]
    nearest_first = sorted(
        neighbours, key=lambda page: -len(commonprefix([path, page["path"]]))
    )
    overlaps = [
        set(longest_common_subsequence(hashes, page["hashes"]))
        for page in nearest_first
    ]
    shared_by_all = (
        set.intersection(*overlaps)
        if len(overlaps) == 2 * NEIGHBOURS_PER_SIDE
        else set()
    )

    total_size = _size(lines, range(len(lines)))
    nearest_overlaps = [
        indices
        for indices in overlaps
        if _size(lines, indices) < NEAR_DUPLICATE_RATIO * total_size
    ][:2]
    shared_by_nearest = (
        set.intersection(*nearest_overlaps) if nearest_overlaps else shared_by_all
    )

    prose = {index for index, line in enumerate(lines) if line["prose"]}
    shared_prose = shared_by_all & prose
    return shared_by_nearest - prose | (
        shared_prose if 2 * _size(lines, shared_prose) < _size(lines, prose) else set()
    )


def _size(lines: list[dict], indices: Sequence[int] | set[int]) -> int:
    return sum(lines[index]["size"] for index in indices)
