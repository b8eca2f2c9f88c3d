"""License scanning that aligns templates with texts using the patience diff algorithm.

Words that occur exactly once in both the template and a span of text are anchors. The longest chain of anchors in the
same order on both sides is kept, and the gaps between them are aligned recursively, since repeated words may be unique
within a gap. Coverage is the fraction of a template's words that are aligned. Scanning requires no shuffle.
"""

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.frames import add_columns, text_or_empty
from blotter.llm.license_texts import Template, standard_templates

_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
# Maps spelling variants to their canonical form.
_SPELLING_VARIANTS = {
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "https": "http",
    "v": "version",
    "noderivs": "noderivatives",
    **{f"{name}v": name for name in ("gpl", "lgpl", "agpl")},
    **{f"{number}.0": str(number) for number in range(1, 10)},
}

_MATCH_TYPE = pa.struct(
    {
        "license": pa.string(),
        "coverage": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"license": pa.string(), "coverage": pa.float64(), "matches": pa.list_(_MATCH_TYPE)}
)


def scan_licenses(
    df: DataFrame,
    templates: Iterable[Template] | None = None,
    min_coverage: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Scan each text for ``templates`` and add its ``matches``, plus the best match's ``license`` and ``coverage``.

    Each match has a license, a coverage of at least ``min_coverage``, and ``start`` and ``end`` offsets in code points.
    Case, punctuation and whitespace are ignored. Matches are ranked by aligned words minus missing words, with ties
    going to the earlier match. They are returned in text order and do not overlap.

    Texts with no match, including null and empty texts, get an empty array, a null license and coverage 0. All rows
    are preserved, including duplicates; existing columns with the output names are overwritten.
    """
    scanner = LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage
    )

    def scan_batch(texts: pa.Array) -> list[list]:
        results = [scanner.scan(document) for document in texts.to_pylist()]
        return [
            [matches[0].license if matches else None for matches in results],
            [matches[0].coverage if matches else 0.0 for matches in results],
            [sorted(matches, key=lambda match: match.start) for matches in results],
        ]

    return add_columns(df, text_or_empty(text), _SCAN_RESULT_SCHEMA, scan_batch)


def align(left: Sequence[str], right: Sequence[str]) -> list[tuple[int, int]]:
    """Align two word sequences by patience diff. Return index pairs of matching words, ascending on both sides."""
    pairs = []
    gaps = [((-1, -1), (len(left), len(right)))]
    while gaps:
        (i, j), (end_i, end_j) = gaps.pop()
        while i + 1 < end_i and j + 1 < end_j and left[i + 1] == right[j + 1]:
            pairs.append((i := i + 1, j := j + 1))
        while (
            i + 1 < end_i
            and j + 1 < end_j
            and end_j < len(right)
            and left[end_i - 1] == right[end_j - 1]
        ):
            pairs.append((end_i := end_i - 1, end_j := end_j - 1))
        left_pos, right_pos = _index_unique_words(
            left, i + 1, end_i
        ), _index_unique_words(right, j + 1, end_j)
        if anchors := longest_increasing_subsequence(
            [
                (left_pos[word], right_pos[word])
                for word in left_pos
                if word in right_pos
            ]
        ):
            pairs += anchors
            gaps += pairwise([(i, j), *anchors, (end_i, end_j)])
    return sorted(pairs)


def _index_unique_words(words: Sequence[str], start: int, end: int) -> dict[str, int]:
    counts = Counter(words[start:end])
    return {words[pos]: pos for pos in range(start, end) if counts[words[pos]] == 1}


def longest_increasing_subsequence(
    pairs: Sequence[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return a longest subsequence of ``pairs`` with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        chain = pair, chains[pile - 1] if pile else None
        pile_tops[pile : pile + 1], chains[pile : pile + 1] = [pair[1]], [chain]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]


def _normalise(words: Iterable[str]) -> list[str]:
    return [_SPELLING_VARIANTS.get(word, word) for word in map(str.lower, words)]


class Match(NamedTuple):
    license: str
    coverage: float
    start: int
    end: int


class _Alignment(NamedTuple):
    """Candidate match that sorts best first. ``cost`` is the number of missing template words minus aligned words."""

    cost: int
    first_word: int
    last_word: int
    license: str
    coverage: float


class _CompiledTemplate:
    """A tokenized template and its seed positions. Every valid alignment contains at least one seed."""

    def __init__(self, template: Template, min_coverage: float):
        self.license = template.license
        self.words = _normalise(_WORD.findall(template.text))
        self.counts = Counter(self.words)
        self.required = set(_normalise(_WORD.findall(template.required)))
        if not self.words or not self.required <= self.counts.keys():
            raise ValueError(
                f"a template of {template.license} has no words, or lacks a required one"
            )
        self.needed = max(1, math.ceil(min_coverage * len(self.words) - 1e-9))
        # Seed with one required word, or else one more word than a match may omit. Prefer long words, which are rarer.
        by_length = sorted(
            self.required or self.words, key=lambda word: (-len(word), word)
        )
        seed_words = by_length[
            : 1 if self.required else len(self.words) - self.needed + 1
        ]
        self.seeds = [pos for pos, word in enumerate(self.words) if word in seed_words]

    def could_be_among(self, words: set[str]) -> bool:
        return (
            self.required <= words
            and sum(self.counts[word] for word in words & self.counts.keys())
            >= self.needed
        )

    def alignments(
        self, words: list[str], word_positions: dict[str, list[int]]
    ) -> Iterator[_Alignment]:
        """Yield valid alignments by extending each seed occurrence, so that repeated notices are all found."""
        resolved_pairs = set()
        for seed, pos in (
            (seed, pos)
            for seed in self.seeds
            for pos in word_positions.get(self.words[seed], ())
        ):
            if (seed, pos) in resolved_pairs:
                continue
            # On each side of the seed, the text may be about 1.5 times as long as the template.
            before, after = self.words[:seed][::-1], self.words[seed + 1 :]
            text_before = words[max(0, pos - _max_match_span(before)) : pos][::-1]
            text_after = words[pos + 1 : pos + 1 + _max_match_span(after)]
            if self.could_be_among({*text_before, words[pos], *text_after}):
                pairs = [
                    (seed - 1 - i, pos - 1 - j)
                    for i, j in reversed(align(before, text_before))
                ]
                pairs += [
                    (seed, pos),
                    *((seed + 1 + i, pos + 1 + j) for i, j in align(after, text_after)),
                ]
                if len(pairs) >= self.needed and self.required <= {
                    self.words[i] for i, _ in pairs
                }:
                    cost = len(self.words) - 2 * len(pairs)
                    coverage = len(pairs) / len(self.words)
                    yield _Alignment(
                        cost, pairs[0][1], pairs[-1][1], self.license, coverage
                    )
                # A misaligned seed also misaligns its neighbours, so only skip seeds covered by a full match.
                if len(pairs) == len(self.words):
                    resolved_pairs.update(pairs)


def _max_match_span(words: Sequence[str]) -> int:
    return len(words) * 3 // 2 + 2


class LicenseScanner:
    """Matches a set of license templates against a single text."""

    def __init__(self, templates: Iterable[Template], min_coverage: float):
        self.patterns = [
            _CompiledTemplate(template, min_coverage) for template in templates
        ]
        self.vocabulary = {
            word for pattern in self.patterns for word in pattern.words
        } | _SPELLING_VARIANTS.keys()

    def scan(self, text: str) -> list[Match]:
        """Return the non-overlapping matches in ``text``, best first."""
        raw_words = _WORD.findall(text)
        known_words = set(
            _normalise(self.vocabulary.intersection(map(str.lower, raw_words)))
        )
        patterns = [
            pattern for pattern in self.patterns if pattern.could_be_among(known_words)
        ]
        if not patterns:
            return []
        words = _normalise(raw_words)
        word_positions = defaultdict(list)
        for pos, word in enumerate(words):
            if word in known_words:
                word_positions[word].append(pos)
        ranked = sorted(
            alignment
            for pattern in patterns
            for alignment in pattern.alignments(words, word_positions)
        )
        spans = [word.span() for word in _WORD.finditer(text)] if ranked else []
        matches, matched_mask = [], bytearray(len(words))
        for _, first, last, license_id, coverage in ranked:
            if not any(matched_mask[first : last + 1]):
                matched_mask[first : last + 1] = b"\1" * (last + 1 - first)
                matches.append(
                    Match(license_id, coverage, spans[first][0], spans[last][1])
                )
        return matches
