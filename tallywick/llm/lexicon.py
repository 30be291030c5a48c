"""A weighted lexicon of abusive terms, and a matcher that handles obfuscated text."""

from __future__ import annotations

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick

# Digits and symbols that replace letters in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# Cyrillic and Greek homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "һНΗ",
    "i": "іІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Default English abusive terms, grouped by weight. A trailing asterisk matches any suffix.
SEED_TERMS = {
    2.0: ["kill yourself", "fuck you", "piece of shit", "go to hell"],
    1.0: [
        "idiot*",
        "moron*",
        "imbecile*",
        "cretin*",
        "scum",
        "scumbag*",
        "asshole*",
        "bastard*",
    ],
    0.5: [
        "stupid",
        "dumb",
        "loser",
        "losers",
        "pathetic",
        "worthless",
        "disgusting",
        "shut up",
    ],
    0.25: ["trash", "garbage", "clown", "jerk", "ugly", "fool"],
}

# Allowlist of harmless phrases that contain a lexicon term.
ALLOWED_PHRASES = (
    "trash can",
    "trash bag",
    "take out the trash",
    "garbage collect*",
    "garbage truck",
    "pond scum",
    "soap scum",
    "circus clown",
    "clown fish",
    "idiot proof",
    "knee jerk",
    "jerk chicken",
    "dumb terminal",
    "april fool",
)

# Smoothing term added to the word count, so that one mild word does not flag a very short text.
PRIOR_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases, and the density threshold for toxic text."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    toxic_density: float = 0.005


SEED_LEXICON = Lexicon(
    {term: weight for weight, terms in SEED_TERMS.items() for term in terms}
)


class TextNormalizer(dict):
    """Normalizes text to lowercase words, undoing leetspeak and homoglyph obfuscation.

    Acts as a translation table that computes and caches each character's mapping on first lookup.
    """

    def __init__(self) -> None:
        glyph_to_letter = {
            glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
        }
        self._plain = str.maketrans(LEET_SUBSTITUTIONS | glyph_to_letter)

    def __missing__(self, codepoint: int) -> str:
        category = unicodedata.category(chr(codepoint))
        if codepoint in self._plain or category[0] in "LNM":
            self[codepoint] = (
                chr(codepoint).translate(self._plain).lower().translate(self._plain)
            )
        else:
            # Drop invisible format characters, which are used to split words and evade matching.
            self[codepoint] = "" if category == "Cf" else " "
        return self[codepoint]

    def words(self, text: str) -> list[str]:
        """Split a text into normalized words."""
        return unicodedata.normalize("NFKC", text).translate(self).split()


class LexiconMatcher:
    """Finds all terms and exceptions of a lexicon in one pass of an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon) -> None:
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        for term, weight in {
            **lexicon.weights,
            **dict.fromkeys(lexicon.exceptions, 0.0),
        }.items():
            if normalized := " ".join(self._folding.words(term)):
                suffix = "" if term.endswith("*") else " "
                self._automaton.add_word(
                    f" {normalized}{suffix}", (len(normalized + suffix), weight)
                )
        self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """Return the total match weight divided by the smoothed word count.

        Matches nested inside another match are ignored. A word is therefore scored once, by its
        longest entry, and an exception, which has zero weight, suppresses the terms it contains.
        """
        words = self._folding.words(text)
        raw_matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        matches = sorted(
            (end - length, -end, weight) for end, (length, weight) in raw_matches
        )
        total_weight, max_end = 0.0, -1
        for _, negated_end, weight in matches:
            if -negated_end > max_end:
                total_weight = total_weight + weight
                max_end = -negated_end
        return total_weight / (len(words) + PRIOR_WORDS)
