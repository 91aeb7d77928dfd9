"""Weighted lexicon matching with Aho-Corasick, on text normalised to remove obfuscation."""

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Cyrillic and Greek homoglyphs and leetspeak digits for each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "ВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙı1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Replace symbols only before a word character, and "!" only between two lowercase letters.
_SYMBOL_LETTERS = {"@": "a", "$": "s", "!": "i"}
_SYMBOL_IN_WORD = re.compile(r"[@$!](?:(?<=[@$])(?=[@$]?\w)|(?<=[a-z]!)(?=[a-z]))")

# Smoothing term added to the word count, so a single match in a very short text doesn't give an extreme score.
_LENGTH_OFFSET = 50


class _NormalisationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code))
        visible = (
            _HOMOGLYPH_TO_LATIN.get(char, char)
            for char in decomposed
            if unicodedata.category(char) not in ("Mn", "Cf")
        )
        lowercased = (
            _HOMOGLYPH_TO_LATIN.get(char, char) for char in "".join(visible).lower()
        )
        self[code] = "".join(
            char if unicodedata.category(char)[0] in "LMN" else " "
            for char in lowercased
        )
        return self[code]


_NORMALISATION_TABLE = _NormalisationTable()


def normalise_words(text: str | None) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and stripping accents and invisible characters."""
    substituted = _SYMBOL_IN_WORD.sub(
        lambda match: _SYMBOL_LETTERS[match[0]], text or ""
    )
    return substituted.translate(_NORMALISATION_TABLE).split()


@dataclass(frozen=True)
class Lexicon:
    """A lexicon that assigns ``weights`` to whole words, phrases and stems (terms ending in ``*``).

    ``exceptions`` use the same syntax, and matches contained in an exception are ignored. Every other
    occurrence of a word is scored with the weight of the most specific matching term.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def density(self, text: str | None) -> float:
        """Return the length-normalised weight of the lexicon matches in a text.

        Distinct matches saturate as a text grows, so they are divided by the square root of its length. Repeats are
        divided by the length itself, so a steady match rate is detected at any length while occasional matches don't
        accumulate. In a very short text, a repeat weighs about the same as a first occurrence.
        """
        words = normalise_words(text)
        normalised = f" {' '.join(words)} "
        matches = self._automaton.iter(normalised) if len(self._automaton) else ()
        span_weights, exception_end = {}, -1
        for start, is_scored, end, weight in sorted(
            (end - size + 1, w is not None, end, w) for end, (size, w) in matches
        ):
            if not is_scored:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                span_weights[start, normalised.index(" ", end)] = weight
        distinct_weight = sum(
            {
                normalised[start:end]: weight
                for (start, end), weight in span_weights.items()
            }.values()
        )
        repeat_weight = sum(span_weights.values()) - distinct_weight
        smoothed_length = len(words) + _LENGTH_OFFSET
        return (
            distinct_weight / smoothed_length**0.5
            + _LENGTH_OFFSET**0.5 * repeat_weight / smoothed_length
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """The automaton that yields ``(length, weight)`` for each match. Exceptions have a weight of ``None``."""
        automaton = ahocorasick.Automaton()
        for term, weight in (
            *self.weights.items(),
            *((phrase, None) for phrase in self.exceptions),
        ):
            if words := normalise_words(term):
                key = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                automaton.add_word(key, (len(key), weight))
        automaton.make_automaton()
        return automaton
