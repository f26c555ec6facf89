"""Match paragraphs against known license declarations, checking for both missing and added terms.

Names and short phrases must match exactly within one sentence. The longest match is used, so
"Attribution-NonCommercial" is never matched as "Attribution". Long passages are scored by edit distance to the closest
span of the paragraph. A match is rejected if it is negated, or if the paragraph contains a restriction that is not
covered by any match.
"""

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

from guildbook.llm import license_notices as notices

VERSION_TOKEN = "#"

Words = tuple[str, ...]

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TYPOGRAPHIC_MARKS = re.compile(rb"\xe2\x80[\x80-\xbf]")
_NUMBER = re.compile(r"v?[0-9]+")
_SENTENCE_BREAK = re.compile(rb"(?<!\bv)[.!?;]\s")
_RESTRICTIONS = {
    word: re.compile(rf"\b(?:{pattern})\b")
    for word, pattern in notices.RESTRICTIONS.items()
}
_MIN_PASSAGE_WORDS = 8


def plain(text: bytes) -> bytes:
    """Lowercase the text, replace punctuation with spaces and normalize "licence" to "license"."""
    cleaned = (
        _TYPOGRAPHIC_MARKS.sub(b" ", text)
        .replace(b"\xc2\xa0", b" ")
        .translate(_PUNCTUATION_TO_SPACE)
    )
    return cleaned.lower().replace(b"licenc", b"licens")


def without_number(word: str) -> str:
    """Replace a numeric token with ``VERSION_TOKEN`` so that all versions of a license map to the same family."""
    return VERSION_TOKEN if word[-1:].isdigit() and _NUMBER.fullmatch(word) else word


def tokenize_license_text(text: bytes) -> Words:
    """Tokenize text, removing stop words, normalizing restrictions and collapsing each version number to one token."""
    normalized = " ".join(plain(text).decode().split())
    for token, pattern in _RESTRICTIONS.items():
        normalized = pattern.sub(token, normalized)
    tokens = [
        without_number(token)
        for token in normalized.split()
        if token not in notices.STOP_WORDS
    ]
    return tuple(
        token
        for previous, token in zip([None, *tokens], tokens)
        if not previous == token == VERSION_TOKEN
    )


def substring_edit_distance(template: Words, tokens: Words) -> int:
    """Return the minimum token-level edit distance between ``template`` and any span of ``tokens`` (Sellers, 1980)."""
    token_array = np.array(tokens, object)
    positions = np.arange(len(tokens) + 1)
    costs = np.zeros(len(positions), np.int64)
    for prefix_length, expected in enumerate(template, 1):
        costs = np.concatenate(
            [
                [prefix_length],
                np.minimum(costs[1:] + 1, costs[:-1] + (token_array != expected)),
            ]
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return int(costs.min())


class Templates:
    """Matcher for the built-in license names and passages, plus custom ``declarations`` as (family, text) pairs."""

    def __init__(self, declarations: Sequence[tuple[str, str]] = ()):
        prefixes = [
            tokenize_license_text(phrasing.partition("{")[0].encode())
            for phrasing in notices.PHRASINGS
        ]
        self._phrasing_words = {token for prefix in prefixes for token in prefix}
        cue_words = {"or", "and", *(prefix[-1] for prefix in prefixes)}
        self.formulas: dict[Words, str] = {
            variant: family
            for family, name in notices.names()
            for variant in _unambiguous_name_variants(
                tokenize_license_text(name.encode()), cue_words
            )
        }
        self.passages: dict[str, list[Words]] = defaultdict(list)
        self._longest = max(_MIN_PASSAGE_WORDS, *map(len, self.formulas))
        for family, text in [*notices.passages(), *declarations]:
            tokens = tokenize_license_text(text.encode())
            if len(tokens) < _MIN_PASSAGE_WORDS and not _SENTENCE_BREAK.search(
                text.strip().encode()
            ):
                self.formulas[tokens] = family
            # Match a passage that names its license by name only, as it may differ from another family's by one word.
            elif tokens and not any(
                matched_family == family
                for _, _, matched_family in self._mentions(tokens)
            ):
                self.passages[family].append(tokens)

    def named_in(self, paragraph: bytes) -> set[str]:
        """Return the families whose name or exact phrase appears in the paragraph, regardless of context."""
        return {
            family for _, _, family in self._mentions(tokenize_license_text(paragraph))
        }

    def similarities(self, paragraph: bytes, families: Sequence[str]) -> list[float]:
        """Return the paragraph's template similarity, from 0 to 1, for each family."""
        sentences = [
            tokenize_license_text(sentence)
            for sentence in _SENTENCE_BREAK.split(paragraph)
        ]
        matched_families, is_restricted = set(), False
        for tokens in sentences:
            mentions = list(self._mentions(tokens))
            matched_positions = {
                position
                for start, stop, _ in mentions
                for position in range(start, stop)
            }
            unmatched = {
                token
                for position, token in enumerate(tokens)
                if position not in matched_positions
            }
            is_restricted |= not unmatched.isdisjoint(notices.RESTRICTIONS)
            matched_families |= {
                family
                for start, _, family in mentions
                if not self._is_denied(tokens, start)
                and unmatched.isdisjoint(notices.RESTRICTING_SUFFIXES.get(family, ()))
            }

        all_tokens = tuple(token for tokens in sentences for token in tokens)

        def score_family(family: str) -> float:
            if is_restricted and family not in notices.RESTRICTIVE_FAMILIES:
                return 0.0
            passages = self.passages.get(family, ())
            scores = (
                1 - substring_edit_distance(passage, all_tokens) / len(passage)
                for passage in passages
            )
            return (
                1.0
                if family in matched_families
                else round(max(scores, default=0.0), 4)
            )

        return [score_family(family) for family in families]

    def _mentions(self, tokens: Words) -> Iterator[tuple[int, int, str]]:
        """Yield (start, stop, family) for each known name or phrase, using leftmost-longest matching."""
        start = 0
        while start < len(tokens):
            stops = range(min(len(tokens), start + self._longest), start, -1)
            if stop := next(
                (stop for stop in stops if tokens[start:stop] in self.formulas), None
            ):
                yield start, stop, self.formulas[tokens[start:stop]]
            start = stop or start + 1

    def _is_denied(self, tokens: Words, start: int) -> bool:
        """Return whether a negation directly precedes the match at ``start``, ignoring standard declaration wording."""
        preceding = (tokens[position] for position in reversed(range(start)))
        return (
            next(
                (token for token in preceding if token not in self._phrasing_words),
                None,
            )
            in notices.NEGATIONS
        )


def _unambiguous_name_variants(name: Words, cue_words: set[str]) -> Iterator[Words]:
    """Yield unambiguous variants of a license name: with "license", with a version, or preceded by a cue word."""
    qualified_name = name if "license" in name else (*name, "license")
    yield from (
        qualified_name,
        tuple(token for token in qualified_name if token != VERSION_TOKEN),
    )
    if any(token == VERSION_TOKEN or token[-1].isdigit() for token in name):
        yield name
    elif name != qualified_name:
        yield from ((cue_word, *name) for cue_word in cue_words)
