"""Detect license notices in documents and report the coverage and span of each.

The templates' word trigrams are winnowed into an inverted index, which is probed with every trigram of a document.
Hits that occur in template order are chained into a candidate. Each candidate is then verified by banded alignment
against the template, which tolerates reflowed lines, comment markers, substituted names and missing words.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wardlake.llm.alignment import align_in_band, winnow
from wardlake.llm.arrays import KeyIndex, lengths_to_offsets, groups, hash_windows
from wardlake.llm.batches import annotate
from wardlake.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from wardlake.llm.words import split_words

LICENSES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)

_NGRAM_WORDS = 3

# A fingerprint hit: (position in the document, position in the template).
_Hit = tuple[int, int]


@dataclass(frozen=True)
class Scan:
    """License scan configuration.

    Fingerprints are winnowed over windows of ``winnow_window`` trigrams, and a candidate must contain at least
    ``min_fingerprint_share`` of a template's fingerprints. The alignment may deviate from those hits by up to ``band``
    words and must match at least ``min_coverage`` of the template's words.
    """

    winnow_window: int = 4
    min_fingerprint_share: float = 0.2
    band: int = 12
    min_coverage: float = 0.8


class _Pattern(NamedTuple):
    license: str
    words: list[int]
    key_words: frozenset[int]
    positions: np.ndarray
    fingerprints: np.ndarray


class _Match(NamedTuple):
    score: int
    coverage: float
    first_word: int
    last_word: int
    license: str


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    config: Scan = Scan(),
) -> DataFrame:
    """Add ``licenses``, listing each notice's ``license``, ``coverage``, ``start`` and ``end`` in text order.

    Spans are zero-based, end-exclusive code point offsets. Overlapping matches are resolved by highest alignment
    score, then highest coverage, earliest start and smallest license id. A null or empty text has no notices.
    """
    patterns = [_compile_pattern(template, config) for template in templates]
    return annotate(
        docs, _LicenseScanner(patterns, config).notices, f"licenses {LICENSES_SCHEMA}"
    )


def _compile_pattern(template: LicenseTemplate, config: Scan) -> _Pattern:
    tokenized = split_words(
        [template.text.encode(), template.key_words.encode()], at_punctuation=True
    )
    words = tokenized.of_text(0)
    keywords = frozenset(tokenized.of_text(1).tolist())
    if len(words) < _NGRAM_WORDS:
        raise ValueError(
            f"A template of {template.license} has fewer than {_NGRAM_WORDS} words"
        )
    ngram_hashes = hash_windows(words, _NGRAM_WORDS)
    positions = winnow(ngram_hashes, config.winnow_window)
    return _Pattern(
        template.license, words.tolist(), keywords, positions, ngram_hashes[positions]
    )


class _LicenseScanner:
    """Matches texts against license patterns. The inverted index is built lazily in each task."""

    def __init__(self, patterns: Sequence[_Pattern], config: Scan) -> None:
        self._patterns, self._scan = patterns, config
        self._postings = [
            (idx, int(pos))
            for idx, pattern in enumerate(patterns)
            for pos in pattern.positions
        ]

    @cached_property
    def _index(self) -> KeyIndex:
        return KeyIndex(
            np.array(
                [key for pattern in self._patterns for key in pattern.fingerprints],
                np.uint64,
            )
        )

    def notices(self, texts: list[bytes]) -> list[tuple]:
        """Return the license notices found in each text."""
        words = split_words(texts, at_punctuation=True)
        positions, postings = self._index.matches(
            hash_windows(words.hashes, _NGRAM_WORDS)
        )
        within_text = words.text_of(positions) == words.text_of(
            positions + _NGRAM_WORDS - 1
        )
        positions = positions[within_text]
        postings = postings[within_text]
        results: list[tuple] = [([],)] * len(texts)
        for text_idx, hits in groups(words.text_of(positions)):
            matches = self._matches(
                words.of_text(text_idx).tolist(),
                positions[hits] - words.bounds[text_idx],
                postings[hits],
            )
            results[text_idx] = (
                _locate_matches(
                    _drop_overlapping_matches(matches),
                    texts[text_idx],
                    words.spans_in(text_idx),
                ),
            )
        return results

    def _matches(
        self, words: list[int], positions: np.ndarray, postings: np.ndarray
    ) -> Iterator[_Match]:
        hits_by_pattern: dict[int, list[_Hit]] = defaultdict(list)
        for doc_pos, posting in zip(positions.tolist(), postings.tolist()):
            pattern_idx, template_pos = self._postings[posting]
            hits_by_pattern[pattern_idx].append((doc_pos, template_pos))
        for pattern_idx, hits in hits_by_pattern.items():
            pattern = self._patterns[pattern_idx]
            for chain in _chain_hits(hits, len(pattern.words), self._scan.band):
                if len(chain) >= self._scan.min_fingerprint_share * len(
                    pattern.positions
                ):
                    yield from self._aligned(pattern, words, chain)

    def _aligned(
        self, pattern: _Pattern, words: list[int], chain: list[_Hit]
    ) -> Iterator[_Match]:
        offsets = [doc_pos - template_pos for doc_pos, template_pos in chain]
        # Narrow the band for short notices, which could otherwise align to an adjacent copy.
        band = min(self._scan.band, len(pattern.words) // 2)
        min_offset = min(offsets) - band
        max_offset = max(offsets) + band
        if not pattern.key_words.issubset(
            words[max(min_offset, 0) : max_offset + len(pattern.words)]
        ):
            return
        score, matches = align_in_band(pattern.words, words, min_offset, max_offset)
        coverage = len(matches) / len(pattern.words)
        if coverage >= self._scan.min_coverage and pattern.key_words.issubset(
            words[doc_pos] for _, doc_pos in matches
        ):
            yield _Match(
                score, coverage, matches[0][1], matches[-1][1], pattern.license
            )


def _chain_hits(hits: list[_Hit], template_length: int, band: int) -> list[list[_Hit]]:
    """Group hits, given in document order, into collinear chains with at most ``band`` words of drift per step."""
    chains: list[list[_Hit]] = []
    active_chains: list[list[_Hit]] = []
    for doc_pos, template_pos in hits:
        active_chains = [
            chain
            for chain in active_chains
            if doc_pos - chain[-1][0] <= template_length + band
        ]
        drifts = [
            (abs(doc_pos - chain[-1][0] - (template_pos - chain[-1][1])), chain_idx)
            for chain_idx, chain in enumerate(active_chains)
            if chain[-1][0] < doc_pos and chain[-1][1] < template_pos
        ]
        if drifts and min(drifts)[0] <= band:
            active_chains[min(drifts)[1]].append((doc_pos, template_pos))
        else:
            chains.append([(doc_pos, template_pos)])
            active_chains.append(chains[-1])
    return chains


def _drop_overlapping_matches(matches: Iterator[_Match]) -> list[_Match]:
    selected, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda match: (
            -match.score,
            -match.coverage,
            match.first_word,
            match.license,
        ),
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_positions.isdisjoint(span):
            selected.append(match)
            covered_positions.update(span)
    return sorted(selected, key=lambda match: match.first_word)


def _locate_matches(
    matches: list[_Match], text: bytes, byte_spans: np.ndarray
) -> list[tuple]:
    code_point_offsets = lengths_to_offsets(
        np.frombuffer(text, np.uint8) & 0xC0 != 0x80
    )
    starts, ends = code_point_offsets[byte_spans].T.tolist()
    return [
        (match.license, match.coverage, starts[match.first_word], ends[match.last_word])
        for match in matches
    ]
