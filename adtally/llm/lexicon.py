"""A weighted lexicon, with text normalization for matching obfuscated spellings."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Maps lowercase Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
HOMOGLYPHS = {
    **dict(zip("авекмнорстухіјѕԁԛԝ", "abekmhopctyxijsdqw")),
    **dict(zip("αβεζηικμνορτυχω", "abezhikmnoptuxw")),
    "ı": "i",
}

# Digits and symbols commonly substituted for letters.
LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_LEETSPEAK_SYMBOLS = "@$!"


class _NormalizationTable(dict):
    """A lazily populated translation table that strips invisible characters and maps punctuation to spaces."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        if unicodedata.category(character) in ("Cf", "Mn", "Me"):
            normalized = ""
        else:
            normalized = (
                HOMOGLYPHS.get(character, character)
                if character.isalnum() or character in _LEETSPEAK_SYMBOLS
                else " "
            )
        return self.setdefault(code_point, normalized)


_NORMALIZATION_TABLE = _NormalizationTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits adjacent to a letter, or a single symbol before a letter (except a leading ``!``)."""
    prev_char = run.string[run.start() - 1 : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    candidate = run[0] if next_char.isalpha() else run[0].rstrip(_LEETSPEAK_SYMBOLS)
    if prev_char.isalpha() or (
        next_char.isalpha() and (candidate.isdigit() or candidate in ("@", "$"))
    ):
        return candidate.translate(LEETSPEAK_TABLE)
    return re.sub(r"\D", " ", run[0])


def fold(text: str | None) -> list[str]:
    """Split text into words after normalizing case, width variants, invisible characters, homoglyphs and leetspeak."""
    normalized = (
        unicodedata.normalize("NFKC", text or "")
        .casefold()
        .translate(_NORMALIZATION_TABLE)
    )
    return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. An entry ending in ``*`` also matches as a word prefix.

    Matches inside one of the ``exceptions`` are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if (
            not all(map(fold, [*self.weights, *self.exceptions]))
            or min(self.weights.values(), default=0) < 0
        ):
            raise ValueError("every entry needs a word, and no weight may be negative")


class Matcher:
    """An Aho-Corasick automaton that finds all entries and exceptions of a lexicon in one pass."""

    def __init__(self, lexicon: Lexicon):
        self._automaton = ahocorasick.Automaton()
        # Pad patterns with spaces to match whole words. Exceptions use None as their index.
        for index, entry in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            pattern = f" {' '.join(fold(entry))}{'' if entry.endswith('*') else ' '}"
            self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, words: Sequence[str]) -> list[int]:
        """Return the lexicon index of each entry found in the normalized words, once per match."""
        if not len(self._automaton):
            return []
        padded = f" {' '.join(words)} "
        matches = [
            (index, last_pos + 1 - length, last_pos + 1)
            for last_pos, (index, length) in self._automaton.iter(padded)
        ]
        exception_ends = {}
        for index, start, end in matches:
            if index is None:
                exception_ends.update(dict.fromkeys(range(start, end), end))
        return [
            index for index, start, end in matches if exception_ends.get(start, 0) < end
        ]


# Common abusive English terms and the harmless phrases that contain them. A baseline for unlabeled corpora.
ENGLISH = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "asshole*",
                "bastard*",
                "bitch*",
                "fuck*",
                "kill yourself",
                "piece of shit",
                "scumbag*",
            ],
            2.0,
        ),
        **dict.fromkeys(
            ["cretin*", "dumbass*", "idiot*", "imbecile*", "moron*", "scum", "shut up"],
            1.2,
        ),
        **dict.fromkeys(
            [
                "disgusting",
                "dumb",
                "jerk",
                "loser*",
                "pathetic",
                "stupid*",
                "worthless",
            ],
            0.8,
        ),
    },
    exceptions=[
        "dumb luck",
        "idiot proof",
        "idiotype*",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "soap scum",
    ],
)
