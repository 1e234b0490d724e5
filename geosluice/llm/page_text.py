"""Extract the main text of web pages by diffing each page against the one with the nearest URL.

Pages are sorted by host and path so that neighbours share a template. The lines of a page and its
closest neighbour are aligned by longest common subsequence, and shared lines are removed as
boilerplate. Three rules cover the cases where a plain diff fails:

* Adverts and teasers vary between pages, so lines outside a detected article are aligned by DOM
  path rather than by text.
* Articles can share text, so a shared line is kept if its container holds page-specific content.
* A page may be the only one on its host, so a final filter removes any remaining content that the
  markup itself separates from the article.

Duplicates and recrawls reveal nothing about the template, so a page's neighbours are the nearest
pages on either side with both a different address and different text, regardless of distance.

Pages are range partitioned into equally sized spans, regardless of host skew. A first pass over text
digests finds the few pages that each partition needs from others, so the HTML is shuffled only once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from itertools import batched, groupby, islice, product
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geosluice.functions.sql import literal
from geosluice.llm.html_lines import Line, parse_html_lines
from geosluice.llm.page_layout import Layout
from geosluice.llm.texts import map_texts, text_blocks, sanitize_text
from geosluice.session import prepare_session

_RESULT_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("url", pa.binary()), ("text", pa.string())]
)
_URL_PATTERN = r"(?s)^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^?#]*)\??([^#]*)"
_TRACKING_PARAM_PATTERN = r"^(?:utm_[^&]*&?)++|&utm_[^&]*"
_SORT_KEY_SCHEMA = (
    "struct<host: string, path: string, html: bigint, query: string, tie: bigint>"
)
_SAMPLES_PER_PARTITION = 32
_PARSED_PAGES, _RESULTS_AT_ONCE = 8, 64


class SortKey(NamedTuple):
    """A row's sort key. ``html`` is a hash, so that duplicates of a page sort together."""

    host: str
    path: str
    html: int
    query: str
    tie: int

    @property
    def page(self) -> tuple[str, str, int]:
        """The deduplication key shared by all copies of a page."""
        return self.host, self.path, self.html


class Page(NamedTuple):
    """The first copy of a page. ``digest`` hashes its text before diffing, and is empty if it has no text."""

    key: SortKey
    digest: bytes
    html: str = ""

    @property
    def address(self) -> tuple[str, str]:
        """The URL path and query string."""
        return self.key.path, self.key.query

    def suits(self, other: Page) -> bool:
        """Return whether the pages can be diffed: same host, different address and different text."""
        return (
            self.key.host == other.key.host
            and self.address != other.address
            and self.digest != other.digest
        )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, url, text)`` for every row of ``pages`` (page_id, url, html).

    Blocks are joined by a single space, and ``text`` is empty if the HTML is null, empty or has no
    words. Ties between neighbours go to the earlier one. A page has no neighbours if its URL is null
    or has no host. Pages with no text, the same text, or the same path and query (ignoring ``utm_``
    parameters) are not used as neighbours. Rows with the same host, path and HTML each produce a row
    with the same text, other columns are ignored, and empty input returns no rows.
    """
    prepare_session(pages.sparkSession)
    host, path, query = (
        F.regexp_extract(sanitize_text("url"), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    html = sanitize_text("html")
    tiebreaker = F.xxhash64("page_id", "url")
    key_cols = (
        F.lower(host),
        path,
        F.xxhash64(html),
        F.regexp_replace(query, _TRACKING_PARAM_PATTERN, ""),
        tiebreaker,
    )
    sort_key = F.struct(
        *(col.alias(name) for col, name in zip(key_cols, SortKey._fields))
    )
    keyed_df = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("binary"),
        html.alias("text"),
        sort_key.alias("key"),
    )
    sorted_df = _range_partition_with_overlap(keyed_df).sortWithinPartitions("key")
    texts = sorted_df.mapInArrow(
        _extract_partition, "page_id bigint, url binary, text string"
    )
    return texts.withColumn("url", F.col("url").cast("string"))


def lcs_indices(source: Sequence, target: Sequence) -> list[int]:
    """Return the indices in ``source`` of a longest common subsequence, in linear space (Hirschberg)."""
    key_ids = {key: key_id for key_id, key in enumerate(set(source) & set(target))}
    source_indices = [i for i, key in enumerate(source) if key in key_ids]
    a, b = (
        [key_ids[key] for key in keys if key in key_ids] for keys in (source, target)
    )
    matches, stack = [], [(0, len(a), 0, len(b))]
    while stack:
        top, bottom, left, right = stack.pop()
        while top < bottom and left < right and a[top] == b[left]:
            matches.append(top)
            top, left = top + 1, left + 1
        while top < bottom and left < right and a[bottom - 1] == b[right - 1]:
            bottom, right = bottom - 1, right - 1
            matches.append(bottom)
        if bottom - top == 1 and a[top] in b[left:right]:
            matches.append(top)
        elif bottom - top > 1 and left < right:
            middle = (top + bottom) // 2
            b_slice = np.array(b[left:right])
            suffix_lengths = _lcs_prefix_lengths(a[middle:bottom][::-1], b_slice[::-1])[
                ::-1
            ]
            split = left + int(
                (_lcs_prefix_lengths(a[top:middle], b_slice) + suffix_lengths).argmax()
            )
            stack += [(top, middle, left, split), (middle, bottom, split, right)]
    return [source_indices[i] for i in sorted(matches)]


def _lcs_prefix_lengths(source: list[int], target: np.ndarray) -> np.ndarray:
    lengths = np.zeros(len(target) + 1, np.int32)
    for key in source:
        lengths[1:] = np.maximum.accumulate(
            np.where(target == key, lengths[:-1] + 1, lengths[1:])
        )
    return lengths


def _range_partition_with_overlap(keyed_df: DataFrame) -> DataFrame:
    """Range partition by ``key``, replicating rows needed by other partitions and flagging them as ``borrowed``.

    Only a fixed number of keys per partition is collected to the driver.
    """
    num_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = (
        keyed_df.select("key")
        .orderBy("key.tie")
        .limit(num_partitions * _SAMPLES_PER_PARTITION)
        .collect()
    )
    bounds = [
        key.asDict()
        for key in sorted({row.key for row in sample})[
            _SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION
        ]
    ]
    if not bounds:
        return keyed_df.selectExpr("*", "FALSE AS borrowed").repartition(1)
    strides = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]
    bound_check = f"get({literal(bounds)}, low + stride - 1) <= key"
    assigned_df = keyed_df.selectExpr(
        "*",
        f"aggregate({literal(strides)}, 0, (low, stride) -> if({bound_check}, low + stride, low)) AS span",
    )
    overlap_keys = keyed_df.sparkSession.createDataFrame(
        _find_overlap_rows(assigned_df, len(bounds) + 1),
        f"key {_SORT_KEY_SCHEMA}, spans array<int>",
    )
    overlap_df = keyed_df.join(F.broadcast(overlap_keys), "key").dropDuplicates(["key"])
    replicas = overlap_df.selectExpr(
        *keyed_df.columns, "explode(spans) AS span", "TRUE AS borrowed"
    )
    return (
        assigned_df.selectExpr("*", "FALSE AS borrowed")
        .unionByName(replicas)
        .repartitionById(len(bounds) + 1, "span")
    )


def _find_overlap_rows(
    assigned_df: DataFrame, num_partitions: int
) -> list[tuple[SortKey, list[int]]]:
    """Return the key and target partitions of each row that other partitions may need as a neighbour or first copy."""
    pages_with_host = assigned_df.filter("key.host != ''")
    digests = pages_with_host.select(
        "span",
        "key",
        map_texts("text", _compute_page_digests, "binary").alias("digest"),
    )
    sorted_df = digests.repartitionById(num_partitions, "span").sortWithinPartitions(
        "key"
    )
    boundary_pages = defaultdict(list)
    first_copies = {}
    partition_by_key = {}
    for partition_id, key, digest in sorted(
        sorted_df.mapInArrow(_partition_boundary_rows, sorted_df.schema).collect()
    ):
        page = Page(SortKey(*key), bytes(digest))
        partition_by_key[page.key] = partition_id
        boundary_pages[partition_id].append(
            first_copies.setdefault(page.key.page, page)
        )
    targets_by_key = defaultdict(set)
    for direction in (1, -1):
        candidates = []
        for partition_id in list(boundary_pages)[::direction]:
            for page in candidates:
                targets_by_key[page.key].add(partition_id)
            candidates = _neighbour_candidates(
                [*boundary_pages[partition_id][::-direction], *candidates]
            )
    return [
        (key, sorted(targets - {partition_by_key[key]}))
        for key, targets in targets_by_key.items()
    ]


def _partition_boundary_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's first page and the neighbour candidates at both ends of the remaining pages.

    The first page is handled separately because its first copy may be in an earlier partition.
    """
    first, head, tail, prev_page_key = [], [], [], None
    for batch in batches:
        for row in batch.to_pylist():
            page = Page(SortKey(**row["key"]), row["digest"])
            if page.digest and page.key.page != prev_page_key:
                if first:
                    head, tail = _neighbour_candidates(
                        [*head, page]
                    ), _neighbour_candidates([page, *tail])
                first, prev_page_key = first or [page], page.key.page
    if first:
        boundary_rows = [
            row | {"key": page.key._asdict(), "digest": page.digest}
            for page in {*first, *head, *tail}
        ]
        yield pa.RecordBatch.from_pylist(boundary_rows, batch.schema)


def _neighbour_candidates(pages_by_distance: list[Page]) -> list[Page]:
    """Return each page of the first host that, for some address and digest, is the nearest to differ in both.

    There are at most six such pages, and no other page can be a nearest neighbour.
    """
    candidates = pages_by_distance[:1]
    for page in pages_by_distance[1:]:
        if page.key.host != candidates[0].key.host:
            break
        addresses = {other.address for other in candidates} - {page.address} or {None}
        digests = {other.digest for other in candidates} - {page.digest} or {None}
        probes = product(addresses, digests)
        if any(
            all(
                other.address == address or other.digest == digest
                for other in candidates
            )
            for address, digest in probes
        ):
            candidates.append(page)
    return candidates


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parse = lru_cache(_PARSED_PAGES)(parse_html_lines)

    def iter_results() -> Iterator[dict]:
        for page, copies, neighbours in _with_neighbours(
            _distinct_pages(batches, parse)
        ):
            if copies:
                text = _select_main_text(
                    parse(page.html),
                    (parse(other.html) for other in _rank_neighbours(page, neighbours)),
                )
                yield from (
                    {"page_id": page_id, "url": url, "text": text}
                    for page_id, url in copies
                )

    for rows in batched(iter_results(), _RESULTS_AT_ONCE):
        yield pa.RecordBatch.from_pylist(list(rows), _RESULT_SCHEMA)


def _distinct_pages(
    batches: Iterator[pa.RecordBatch], parse: Callable[[str], list[Line]]
) -> Iterator[tuple[Page, list]]:
    """Yield each distinct page with the ids and URLs of its copies, excluding ``borrowed`` rows."""
    rows = (row for block in text_blocks(batches, 1 << 20) for row in block.to_pylist())
    for _, group in groupby(rows, lambda row: SortKey(**row["key"]).page):
        page, copies = None, []
        for row in group:
            page = page or Page(
                SortKey(**row["key"]), _digest_lines(parse(row["text"])), row["text"]
            )
            if not row["borrowed"]:
                copies.append((row["page_id"], row["url"]))
        yield page, copies


def _with_neighbours(
    pages: Iterable[tuple[Page, list]],
) -> Iterator[tuple[Page, list, list[Page]]]:
    """Attach each page's nearest eligible previous and next page, buffering it until the next one arrives."""
    prev_candidates, pending = [], {}
    for page, copies in pages:
        if not (page.key.host and page.digest):
            yield page, copies, []
            continue
        if prev_candidates and prev_candidates[0].key.host != page.key.host:
            yield from (entry for group in pending.values() for entry in group)
            pending = {}
        # Pending groups all share an address or all share a digest, so a page ineligible for two is ineligible for all.
        if any(page.suits(group[0][0]) for group in islice(pending.values(), 2)):
            for group_key in [
                group_key
                for group_key, group in pending.items()
                if page.suits(group[0][0])
            ]:
                yield from (
                    (other, rows, [*previous, page])
                    for other, rows, previous in pending.pop(group_key)
                )
        previous = [other for other in prev_candidates if page.suits(other)][:1]
        pending.setdefault((page.address, page.digest), []).append(
            (page, copies, previous)
        )
        prev_candidates = _neighbour_candidates([page, *prev_candidates])
    yield from (entry for group in pending.values() for entry in group)


def _compute_page_digests(pages: pa.Array) -> pa.Array:
    return pa.array(
        [_digest_lines(parse_html_lines(html)) for html in pages.to_pylist()],
        pa.binary(),
    )


def _digest_lines(lines: list[Line]) -> bytes:
    text = _select_main_text(lines, [])
    return blake2b(text.encode(), digest_size=16).digest() if text else b""


def _rank_neighbours(page: Page, neighbours: list[Page]) -> list[Page]:
    """Sort neighbours by the length of the path prefix they share with the page, longest first."""
    return sorted(
        neighbours,
        key=lambda other: -len(commonprefix([page.key.path, other.key.path])),
    )


def _select_main_text(lines: list[Line], neighbours: Iterable[list[Line]]) -> str:
    for neighbour in neighbours:
        common_texts = {line.text for line in lines} & {line.text for line in neighbour}
        layout = Layout.of(lines, common_texts)
        if text := layout.checked_text(
            _page_specific_lines(layout, Layout.of(neighbour, common_texts))
        ):
            return text
    return Layout.of(lines, set()).checked_text(range(len(lines)))


def _page_specific_lines(page: Layout, neighbour: Layout) -> list[int]:
    """Return the indices of lines that the neighbour lacks or whose container holds page-specific content."""
    shared_indices = set(lcs_indices(page.keys(), neighbour.keys()))
    content_containers = set(page.article_boxes)
    for i, line in enumerate(page.lines):
        if (
            i not in shared_indices
            and line.prose
            and line.place.box
            and not page.around[i]
        ):
            content_containers.add(line.place.box)
    return [
        i
        for i, line in enumerate(page.lines)
        if i not in shared_indices or line.place.box in content_containers
    ]
