"""Detect license texts and notices in documents using patience alignment.

Words that occur exactly once in both a template and a text window serve as anchors. The longest increasing subsequence
of anchors is kept, and the process repeats in the gaps between them, where more words become unique. Coverage is the
fraction of template words that were aligned. Case, punctuation, comment markers and line breaks are ignored.

A window is limited to 1.5 times the template length or the template length plus eight words, whichever is larger. This
prevents scattered words from adding up to a match, and keeps anchors unique when a document repeats a notice.
"""

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chromatally.llm.arrays import split_batches_by_bytes
from chromatally.llm.license_templates import TEMPLATES, LicenseTemplate
from chromatally.llm.tables import sanitise_text

MIN_COVERAGE = 0.8

_WORD_RE = re.compile(r"[^\W_]+")
_WINDOW_SIZE_FACTOR = 1.5
_MIN_SLACK_WORDS = 8
_BOUNDARY_WORDS = 3

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_SCHEMA = pa.schema({"doc_id": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})

Alignment = list[tuple[int, int]]


class _CompiledTemplate(NamedTuple):
    license: str
    key_words: list[str]
    words: list[str]
    counts: Counter[str]
    least_aligned: int


def patience_alignment(text: Sequence[str], template: Sequence[str]) -> Alignment:
    """Return the (text, template) positions of aligned words, increasing in both sequences."""
    alignment = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        text_index, template_index = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        anchors = _longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        )
        anchors = anchors or _align_gap_ends(text, template, text_span, template_span)
        if anchors:
            alignment += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            subgaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps += filter(all, subgaps)
    return sorted(alignment)


def _unique_word_positions(words: Sequence[str], span: range) -> dict[str, int]:
    counts = Counter(words[span.start : span.stop])
    return {words[pos]: pos for pos in span if counts[words[pos]] == 1}


def _align_gap_ends(
    text: Sequence[str], template: Sequence[str], text_span: range, template_span: range
) -> Alignment:
    """Align a gap that has no anchors on its first word, or else its last, if the text and template agree on it."""
    endpoints = [
        (text_span[end], template_span[end])
        for end in (0, -1)
        if text_span and template_span
    ]
    return [(i, j) for i, j in endpoints if text[i] == template[j]][:1]


def _longest_increasing_subsequence(pairs: Alignment) -> Alignment:
    """Return the longest subsequence with increasing template positions, using patience sorting with back-pointers."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [
            (pair, chains[pile - 1] if pile else None)
        ]
    subsequence = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        subsequence.append(pair)
    return subsequence[::-1]


def _find_candidate_windows(
    words: list[str], template: _CompiledTemplate, window_size: int
) -> list[tuple[int, int]]:
    """Return (word overlap, start) for each window with enough template words, highest overlap first."""
    missing_counts = template.counts.copy()
    hits = [pos for pos, word in enumerate(words) if word in missing_counts]
    windows, overlap, next_hit = [], 0, 0
    for start in hits:
        while next_hit < len(hits) and hits[next_hit] < start + window_size:
            overlap += missing_counts[words[hits[next_hit]]] > 0
            missing_counts[words[hits[next_hit]]] -= 1
            next_hit += 1
        if overlap >= template.least_aligned:
            windows.append((overlap, start))
        missing_counts[words[start]] += 1
        overlap -= missing_counts[words[start]] > 0
    return sorted(windows, key=lambda window: -window[0])


def _find_alignments(
    words: list[str], template: _CompiledTemplate
) -> Iterator[Alignment]:
    """Yield the alignments that meet the template's coverage threshold.

    Short templates are tried with both narrow and wide windows, since a repeated word in a wide window can eliminate
    an anchor.
    """
    narrow_size = math.ceil(len(template.words) * _WINDOW_SIZE_FACTOR)
    for window_size in {
        narrow_size,
        max(narrow_size, len(template.words) + _MIN_SLACK_WORDS),
    }:
        yield from _find_window_alignments(words, template, window_size)


def _find_window_alignments(
    words: list[str], template: _CompiledTemplate, window_size: int
) -> Iterator[Alignment]:
    """Yield alignments in windows of ``window_size`` words, skipping windows that overlap a complete alignment."""
    matched_positions = set()
    for _, start in _find_candidate_windows(words, template, window_size):
        if (
            start in matched_positions
            or start + window_size - len(template.words) in matched_positions
        ):
            continue
        alignment = [
            (start + i, j)
            for i, j in patience_alignment(
                words[start : start + window_size], template.words
            )
        ]
        if len(alignment) >= template.least_aligned and {
            words[i] for i, _ in alignment
        }.issuperset(template.key_words):
            span = range(alignment[0][0], alignment[-1][0] + 1)
            if _is_complete_alignment(words[span.start : span.stop], template.words):
                matched_positions.update(span)
            yield alignment


def _is_complete_alignment(words: list[str], template: list[str]) -> bool:
    """Check that ``words`` starts and ends like the template, with no extra occurrence of its first or last word."""
    ends_match = (
        words[:_BOUNDARY_WORDS] == template[:_BOUNDARY_WORDS]
        and words[-_BOUNDARY_WORDS:] == template[-_BOUNDARY_WORDS:]
    )
    return ends_match and all(
        words.count(word) <= template.count(word)
        for word in (template[0], template[-1])
    )


def _can_reach_coverage(vocabulary: set[str], template: _CompiledTemplate) -> bool:
    """Check whether a text's ``vocabulary`` has enough template words to reach the coverage threshold."""
    return (
        sum(template.counts[word] for word in vocabulary.intersection(template.counts))
        >= template.least_aligned
    )


def _find_licenses(text: str, templates: Sequence[_CompiledTemplate]) -> list[dict]:
    """Return the best match per license, resolving overlaps by the highest score (aligned minus unaligned words)."""
    words = _extract_casefolded_words(text)
    vocabulary = set(words)
    candidate_templates = [
        template for template in templates if _can_reach_coverage(vocabulary, template)
    ]
    if not candidate_templates:
        return []
    spans = list(_WORD_RE.finditer(text))
    candidate_matches = []
    for template in candidate_templates:
        for alignment in _find_alignments(words, template):
            first, last = alignment[0][0], alignment[-1][0]
            num_unaligned = len(template.words) + last + 1 - first - 2 * len(alignment)
            coverage = len(alignment) / len(template.words)
            candidate_matches.append(
                (
                    num_unaligned - len(alignment),
                    first,
                    template.license,
                    last,
                    coverage,
                )
            )
    matches, matched_positions = {}, set()
    for _, first, license_id, last, coverage in sorted(candidate_matches):
        if matched_positions.isdisjoint(range(first, last + 1)):
            matched_positions.update(range(first, last + 1))
            match = {
                "license": license_id,
                "coverage": coverage,
                "start": spans[first].start(),
                "end": spans[last].end(),
            }
            matches.setdefault(license_id, match)
    return list(matches.values())


def _extract_casefolded_words(text: str) -> list[str]:
    return [word.casefold() for word in _WORD_RE.findall(text)]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Detect licenses in each document, without a shuffle.

    Returns ``doc_id``, the best match's ``license`` and ``coverage`` (null if nothing matches), and all ``matches``,
    best first. Each match has a ``license``, a ``coverage``, and zero-based ``start`` and ``end`` (exclusive) offsets
    in code points. Each license is listed once. Ties are broken by earliest position, then by license name.

    Every input row produces one output row, even if its ``doc_id`` is null or duplicated. Null or empty text has no
    matches.
    """
    compiled_templates = []
    for template in templates:
        words = _extract_casefolded_words(template.text)
        key_words = _extract_casefolded_words(template.key_words)
        min_aligned = max(math.ceil(min_coverage * len(words) - 1e-9), 1)
        compiled_templates.append(
            _CompiledTemplate(
                template.license, key_words, words, Counter(words), min_aligned
            )
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            matches = [
                _find_licenses(text, compiled_templates)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                [batch["doc_id"], pa.array(matches, pa.list_(_MATCH_TYPE))],
                _SCAN_SCHEMA,
            )

    scanned = docs.select(F.col("doc_id").cast("bigint"), sanitise_text()).mapInArrow(
        scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    best = F.get("matches", 0)
    return scanned.select(
        "doc_id",
        best["license"].alias("license"),
        best["coverage"].alias("coverage"),
        "matches",
    )
