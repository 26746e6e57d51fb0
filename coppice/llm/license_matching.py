"""Detect licenses by cosine similarity between sparse TF-IDF vectors of text passages and license templates."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from coppice.llm.license_templates import (
    LICENSE_KEYWORDS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)

WORD_PATTERN = re.compile(r"\d+(?:\.\d+)+|[^\W_]+")
SEGMENT_END_PATTERN = re.compile(r"\n|(?<=[.!?])\s")
# Among matches within this tolerance of the best cosine, prefer the longer template because it is more specific.
TOLERANCE = 0.02


class Match(NamedTuple):
    license: str
    cosine: float
    template_norm: float


class LicenseMatcher:
    """Match text passages against templates, given as ``(license ID, template text)`` pairs.

    Terms are word unigrams and bigrams, weighted by IDF across licenses. Out-of-vocabulary terms get the highest
    weight, so unrelated words lower the similarity to every template. A passage is a sequence of whole lines or
    sentences that starts at, or just before, one containing a keyword. Comment markers, case and line breaks are
    ignored.
    """

    def __init__(
        self,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        keywords: Sequence[str] = LICENSE_KEYWORDS,
        min_cosine: float = 0.7,
    ):
        self.min_cosine = min_cosine
        self.cue = re.compile("(?i)" + "|".join(map(re.escape, keywords)))
        if unmatchable_licenses := [
            name for name, text in templates if not self.cue.search(text)
        ]:
            raise ValueError(
                f"Templates of {unmatchable_licenses} hold no cue, so they would never be found"
            )
        self._licenses = [name for name, _ in templates]
        term_freqs = [Counter(_extract_terms(_words(text))) for _, text in templates]
        doc_freqs = Counter(
            term
            for _, term in {
                (name, term)
                for name, tf in zip(self._licenses, term_freqs)
                for term in tf
            }
        )
        self._unknown_idf = 1 + math.log(1 + len(set(self._licenses)))
        self._idf = {
            term: self._unknown_idf - math.log(1 + doc_freq)
            for term, doc_freq in doc_freqs.items()
        }
        self._postings = {
            term: idf * np.array([tf[term] for tf in term_freqs])
            for term, idf in self._idf.items()
        }
        self._norms = np.sqrt(
            sum(self._postings[term] ** 2 for term in sorted(self._postings))
        )
        self._max_words = 2 * max(len(_words(text)) for _, text in templates)

    def best_match(self, text: str) -> Match | None:
        """Return the best template match across all passages, or ``None`` if none reaches ``min_cosine``.

        A license grant takes precedence over the "All rights reserved" notice that often precedes it.
        """
        segments = [
            segment
            for segment in SEGMENT_END_PATTERN.split(text)
            if WORD_PATTERN.search(segment)
        ]
        keyword_indices = [
            index for index, segment in enumerate(segments) if self.cue.search(segment)
        ]
        starts = sorted(
            {
                max(index - lookback, 0)
                for index in keyword_indices
                for lookback in (0, 1)
            }
        )
        matches = [
            match
            for start in starts
            for match in self._matches(segments[start : start + self._max_words])
        ]
        matches = [
            match for match in matches if match.license != ALL_RIGHTS_RESERVED
        ] or matches
        best_cosine = max((match.cosine for match in matches), default=0.0)
        candidates = (
            match for match in matches if match.cosine >= best_cosine - TOLERANCE
        )
        return max(
            candidates,
            key=lambda match: (match.template_norm, match.cosine, match.license),
            default=None,
        )

    def _matches(self, segments: Sequence[str]) -> Iterator[Match]:
        """Yield the best template match for each prefix of ``segments``, if it reaches ``min_cosine``."""
        words: list[str] = []
        term_freqs: Counter[str] = Counter()
        dot_products = np.zeros(len(self._norms))
        squared_norm = 0.0
        for segment_words in map(_words, segments):
            if len(words) + len(segment_words) > self._max_words:
                return
            for term in _extract_terms(segment_words, words[-1:]):
                idf = self._idf.get(term, self._unknown_idf)
                squared_norm += (2 * term_freqs[term] + 1) * idf**2
                term_freqs[term] += 1
                if term in self._postings:
                    dot_products += idf * self._postings[term]
            words += segment_words
            cosines = dot_products / (self._norms * math.sqrt(squared_norm))
            if cosines[best := cosines.argmax()] >= self.min_cosine:
                yield Match(
                    self._licenses[best],
                    min(float(cosines[best]), 1.0),
                    float(self._norms[best]),
                )


def _words(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower().replace("licenc", "licens"))


def _extract_terms(words: Sequence[str], preceding: Sequence[str] = ()) -> list[str]:
    return [*words, *map(" ".join, pairwise([*preceding, *words]))]
