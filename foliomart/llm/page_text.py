"""Extract the main text of web pages by diffing each page against its nearest neighbour by URL.

Pages under the same host and directory share a template. The lines of two such pages are aligned by
longest common subsequence (LCS), and the matching lines are removed. Markup heuristics handle the
two cases a diff cannot: ads, menus and comments that vary between pages, and paragraphs that two
articles legitimately share.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched, chain, takewhile
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws
from pyspark.sql.pandas.types import to_arrow_schema

from foliomart.llm.html_lines import Element, Line, Page, parse_page
from foliomart.llm.ranges import KeyRanges
from foliomart.llm.urls import url_host, url_path

_PROSE_TAGS = frozenset(
    "article blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_FLOW_TAGS = _PROSE_TAGS | {"dl", "figure", "ol", "section", "table", "ul"}
# If a headline's slot has at most this many lines (e.g. author and date), the body is elsewhere.
_HEADING_LINES = 4
# A slot with less than this fraction of the largest slot's text is not part of the article.
_MINOR_SLOT_RATIO = 0.3
# A neighbour that shares more than this fraction of a page's text may be a near-duplicate.
_NEAR_DUPLICATE_THRESHOLD = 0.5
_PAGES_PER_BATCH = 256


class _PageRow(NamedTuple):
    fields: dict
    page: Page


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``template_lines`` count.

    The text contains the remaining blocks in page order, one per line. Pages are range-partitioned
    and sorted by host and path, so a large host is spread over many tasks and each page is parsed
    once.

    Null HTML produces empty text. A page with no host, or no non-duplicate page on the same host,
    is cleaned using its markup alone. Duplicate rows are preserved; other columns are ignored.
    """
    keyed_pages = pages.select(
        "page_id",
        "url",
        _compress_html("html").alias("html"),
        url_host("url").alias("host"),
        url_path("url").alias("path"),
    ).withColumn("key", concat_ws("?", "host", "path", "page_id"))
    sorted_pages = (
        KeyRanges(keyed_pages)
        .deal_with_neighbours(keyed_pages)
        .sortWithinPartitions("key", "url", "html")
    )
    schema = keyed_pages.selectExpr(
        "page_id", "url", "'' AS text", "0 AS template_lines"
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(_extract_partition(batches), _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return sorted_pages.drop("key", "range").mapInArrow(extract_batches, schema)


def _compress_html(html_col: str) -> Column:
    """Compress HTML to less than half its size for the shuffle and sort. Null becomes empty."""

    @arrow_udf("binary")
    def compress(pages: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor()
        return pa.array(
            [compressor.compress(page.as_py() or b"") for page in pages], pa.binary()
        )

    return compress(col(html_col).cast("binary"))


def _extract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    decompress = zstandard.ZstdDecompressor().decompress
    rows = (
        _PageRow(
            fields, parse_page(decompress(fields.pop("html")).decode(errors="replace"))
        )
        for batch in batches
        for start in range(0, len(batch), _PAGES_PER_BATCH)
        for fields in batch.slice(start, _PAGES_PER_BATCH).to_pylist()
    )
    prev_row = row = None
    for next_row in chain(rows, [None]):
        if row and not row.fields["is_guest"]:
            template_indices = _find_template_lines(
                row.page, _find_shared_lines(row, prev_row, next_row)
            )
            text = "\n".join(
                line.text for line in _extract_article_lines(row.page, template_indices)
            )
            yield {**row.fields, "text": text, "template_lines": len(template_indices)}
        prev_row, row = row, next_row


def _find_shared_lines(row: _PageRow, *neighbours: _PageRow | None) -> set[int]:
    """Return the indices of lines shared with the nearest page on the same host.

    Also tries the next nearest page if the nearest looks like a near-duplicate.
    """
    host = row.fields["host"]
    path = row.fields["path"]
    lines = row.page.lines
    candidates = [
        other for other in neighbours if other and host and other.fields["host"] == host
    ]
    candidates.sort(key=lambda other: -len(commonprefix([path, other.fields["path"]])))
    content_lengths = [
        len(line.text) * _is_content_candidate(line, row.page) for line in lines
    ]
    best_indices = set()
    min_overlap = sum(content_lengths)
    for candidate in candidates:
        shared_indices = longest_common_subsequence(
            *([line.text for line in x.page.lines] for x in (row, candidate))
        )
        overlap = sum(content_lengths[i] for i in shared_indices)
        if overlap < min_overlap:
            best_indices = set(shared_indices)
            min_overlap = overlap
        if overlap <= _NEAR_DUPLICATE_THRESHOLD * sum(content_lengths):
            break
    return best_indices


def _find_template_lines(page: Page, shared_indices: set[int]) -> set[int]:
    """Return the shared line indices, excluding article content that appears on both pages."""
    if not shared_indices:
        return shared_indices

    def get_slot_key(line: Line) -> tuple[Element | None, str]:
        return line.block.block, line.block.tag

    lines = page.lines
    content_indices = [
        i for i, line in enumerate(lines) if _is_content_candidate(line, page)
    ]
    content_indices = [i for i in content_indices if i not in shared_indices]
    content_slot_keys = {get_slot_key(lines[i]) for i in content_indices}
    wrappers = {None, *lines[0].block.outwards()} & {None, *lines[-1].block.outwards()}

    def is_article_content(index: int) -> bool:
        block = lines[index].block
        if block.article and block.tag in _PROSE_TAGS and not block.is_furniture:
            return True
        if get_slot_key(lines[index]) not in content_slot_keys:
            return False
        return (
            content_indices[0] < index < content_indices[-1]
            or block.block not in wrappers
        )

    return {i for i in shared_indices if not is_article_content(i)}


def _extract_article_lines(page: Page, template_indices: set[int]) -> list[Line]:
    """Return the page's content lines, excluding those in minor template slots.

    Teasers, ads and comments occupy separate slots, which have no headline and usually much less
    text than the article's slot. If the page has ``<article>`` elements, those are the slots.
    """
    content_lines = [
        line for i, line in enumerate(page.lines) if i not in template_indices
    ]
    content_lines = [
        line for line in content_lines if _is_content_candidate(line, page)
    ]
    if page.has_article or not template_indices:
        slots = [line.block.article for line in content_lines]
    else:
        slots = _find_template_slots(
            content_lines, [page.lines[i] for i in template_indices]
        )
    sizes = Counter()
    for line, slot in zip(content_lines, slots):
        sizes[slot] += len(line.text)
    headline_slots = [
        slot for line, slot in zip(content_lines, slots) if line.block.tag == "h1"
    ]
    is_single_slot = (
        len(headline_slots) == 1 and slots.count(headline_slots[0]) > _HEADING_LINES
    )
    min_size = _MINOR_SLOT_RATIO * max(sizes.values(), default=0)
    main_slots = {
        *headline_slots,
        *(slot for slot in sizes if sizes[slot] >= min_size and not is_single_slot),
    }
    return [line for line, slot in zip(content_lines, slots) if slot in main_slots]


def _find_template_slots(
    content_lines: Sequence[Line], template_lines: Sequence[Line]
) -> list[Element]:
    """Return each content line's slot: its outermost ancestor that contains no template line."""
    template_elements: set[Element | None] = {None}
    for line in template_lines:
        template_elements.update(
            takewhile(
                lambda element: element not in template_elements, line.block.outwards()
            )
        )
    ancestor_cache: dict[Element, Element] = {}

    def find_slot(element: Element) -> Element:
        path = []
        while element not in ancestor_cache and element.block not in template_elements:
            path.append(element)
            element = element.block
        element = ancestor_cache.get(element, element)
        ancestor_cache.update(dict.fromkeys(path, element))
        # Sibling paragraphs directly under a template element belong to the same slot.
        return element.block if element.tag in _FLOW_TAGS else element

    return [find_slot(line.block) for line in content_lines]


def _is_content_candidate(line: Line, page: Page) -> bool:
    block = line.block
    if block.is_furniture:
        return False
    if page.has_article:
        return block.article is not None
    return (block.in_main or not page.has_main) and not line.is_mostly_links


def longest_common_subsequence(left: Sequence[str], right: Sequence[str]) -> list[int]:
    """Return the indices in ``left`` of an LCS with ``right``, using Hirschberg's algorithm."""
    codes = {line: code for code, line in enumerate(set(left) & set(right))}
    left_indices = [i for i, line in enumerate(left) if line in codes]
    encoded = (
        [codes[line] for line in lines if line in codes] for lines in (left, right)
    )
    return [left_indices[i] for i in _align(*encoded, 0)]


def _align(left: list[int], right: list[int], offset: int) -> list[int]:
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    head = list(range(offset, offset + prefix_len))
    tail = list(range(offset + len(left) - suffix_len, offset + len(left)))
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    offset += prefix_len
    if len(left) <= 1 or not right:
        return head + [offset for line in left if line in right] + tail
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int(np.argmax(forward + backward[::-1]))
    first_half = _align(left[:mid], right[:split], offset)
    return head + first_half + _align(left[mid:], right[split:], offset + mid) + tail


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    right_array = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        extended = lengths[:-1] + (right_array == line)
        lengths[1:] = np.maximum.accumulate(np.maximum(lengths[1:], extended))
    return lengths
