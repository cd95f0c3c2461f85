"""Line-first quality rules.

Every line is judged first: lines of symbols, shouting, menus, boilerplate and
repetition fail, and so do teasers that break off.  Failed lines are removed.  A
document is rejected when they held too much of its text, or when it is very
short or mostly repeats itself.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.texts import TextSlice, cover, mix, range_hashes, with_text_columns

#: Phrases of page furniture; a short line with one of them fails.
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "cookie policy",
    "privacy policy",
    "terms of service",
    "terms of use",
    "sign up for our newsletter",
    "subscribe to our newsletter",
    "click here to",
    "enable javascript",
    "share on facebook",
    "skip to main content",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.  Shares are of the line's or the document's word characters."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    line_symbols: float = 0.1
    line_capitals: float = 0.7
    #: Lines of fewer words are not judged for capitals: they may be headings.
    capitals_from_words: int = 6
    line_repeats: float = 0.5
    #: Words that only say the word before once more.
    line_stutter: float = 0.4
    #: Separators such as ``|`` standing alone, as a share of the line's words.
    line_menu_marks: float = 0.2
    boilerplate: tuple[str, ...] = BOILERPLATE
    boilerplate_words: int = 15
    #: So many short lines in a row, none of which ends a sentence, are a navigation list.
    list_lines: int = 4
    list_words: int = 3
    max_lost: float = 0.5


_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), list(range(65, 91)))
_LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
#: Marks at the end of a line that is whole, and of one that breaks off.
_SENTENCE_ENDS = (".", "!", "?", ":", ";", '"', "'", ")", "]", "»", "”", "’", "。", "！", "？", "؟", "।")
_BREAKS_OFF = ("...", "…", "[…]", "[...]")


def _ends_with(part: TextSlice, at: np.ndarray, marks: Sequence[str]) -> np.ndarray:
    """Whether one of ``marks`` stands before each place, and in the same document."""
    found = np.zeros(len(at), dtype=bool)
    begin = part.bounds[np.searchsorted(part.bounds, at, side="left") - 1] if len(at) else at
    for mark in marks:
        body = mark.encode()
        same = at - begin >= len(body)
        for k, byte in enumerate(reversed(body)):
            same &= part.data[np.maximum(at - 1 - k, 0)] == byte
        found |= same
    return found


def _in_long_runs(flags: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """The flags that stand in at least ``least`` in a row with one owner."""
    n = len(flags)
    change = np.ones(n, dtype=bool)
    change[1:] = (flags[1:] != flags[:-1]) | (owner[1:] != owner[:-1])
    run = np.cumsum(change) - 1
    return flags & (np.bincount(run, minlength=1)[run] >= least)


def _without(part: TextSlice, lines: TextSlice, failed: np.ndarray) -> pa.Array:
    """The text of each document without its failed lines and their line breaks."""
    stays = np.repeat(~failed, np.diff(lines.bounds))
    ends = np.concatenate([[0], np.cumsum(stays)])[part.bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(part), pa.py_buffer(ends), pa.py_buffer(part.data[stays]))


def _measure(part: TextSlice, rules: QualityRules, cleaned: bool) -> tuple:
    n = len(part)
    # Code points: bytes that do not continue a character.
    characters = part.in_word & ((part.data & 0xC0) != 0x80)
    word_chars, n_symbols = part.per_doc(characters), part.per_doc(_SYMBOLS[part.data])

    at, found = part.windows(rules.repeat_window)
    keys = mix(found + part.doc[at].astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(at), dtype=bool)
    later[order[1:][same]] = True
    again = later.copy()
    again[order[:-1][same]] = True
    repeated = cover(at[again], rules.repeat_window, len(part.starts))
    # Lines are only blamed for what the text has said before.
    echoed = cover(at[later], rules.repeat_window, len(part.starts))
    n_repeat_words = np.bincount(part.doc[repeated], minlength=n)

    # Lines are documents of the same bytes with closer bounds.
    breaks = np.flatnonzero(part.data == 0x0A) + 1
    lines = TextSlice(part.data, np.unique(np.concatenate([part.bounds, breaks])))
    begin, end = lines.bounds[:-1], lines.bounds[1:]
    owner = np.searchsorted(part.bounds, begin, side="right") - 1
    words = np.diff(lines.first)
    worded = words > 0
    body = end - (part.data[end - 1] == 0x0A) if len(end) else end
    texts = mix(range_hashes(part.data, begin, body, 0xC2B2AE3D27D4EB4F) + owner.astype(np.uint64))
    earliest = np.zeros(len(begin), dtype=bool)
    earliest[np.flatnonzero(worded)[np.unique(texts[worded], return_index=True)[1]]] = True
    duplicate = worded & ~earliest
    n_dup_lines = np.bincount(owner[duplicate], minlength=n)

    chars = lines.per_doc(characters)
    letters = np.maximum(lines.per_doc(_LETTERS[part.data]), 1)
    marks = _SYMBOLS[part.data[lines.starts]] & (lines.ends - lines.starts == 1)
    stutter = np.zeros(len(part.starts), dtype=bool)
    stutter[1:] = (part.hashes[1:] == part.hashes[:-1]) & (lines.doc[1:] == lines.doc[:-1])
    furniture = np.zeros(len(begin), dtype=bool)
    if rules.boilerplate:
        phrases = re.compile(b"|".join(re.escape(p.encode()) for p in rules.boilerplate), re.IGNORECASE)
        spots = [m.start() for m in phrases.finditer(part.data.tobytes())]
        furniture[np.searchsorted(lines.bounds, spots, side="right") - 1] = True
    # The end of each line's last word; lines without a word are not judged.
    last = np.zeros(len(begin), dtype=np.int64)
    last[worded] = lines.ends[lines.first[1:][worded] - 1]
    breaks_off, whole = np.zeros((2, len(begin)), dtype=bool)
    breaks_off[worded] = _ends_with(lines, last[worded], _BREAKS_OFF)
    whole[worded] = _ends_with(lines, last[worded], _SENTENCE_ENDS)
    # Lines without a word do not part a list.
    listed = np.zeros(len(begin), dtype=bool)
    listed[worded] = _in_long_runs((~whole & (words <= rules.list_words))[worded], owner[worded], rules.list_lines)
    failed = (
        duplicate
        | (lines.per_doc(_SYMBOLS[part.data]) > rules.line_symbols * chars)
        | ((words >= rules.capitals_from_words) & (lines.per_doc(_CAPITALS[part.data]) > rules.line_capitals * letters))
        | (np.bincount(lines.doc[echoed], minlength=len(lines)) > rules.line_repeats * words)
        | (np.bincount(lines.doc[stutter], minlength=len(lines)) > rules.line_stutter * words)
        | (np.bincount(lines.doc[marks], minlength=len(lines)) > rules.line_menu_marks * words)
        | (furniture & (words <= rules.boilerplate_words))
        | breaks_off
        | listed
    )
    lost = np.bincount(owner[failed], weights=chars[failed], minlength=n)

    n_words = np.diff(part.first)
    base_failed = (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeat_percent * n_words)
    kept = ~base_failed & (lost <= rules.max_lost * word_chars)
    found = n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, lost / np.maximum(word_chars, 1)
    return (*found, _without(part, lines, failed)) if cleaned else found


def quality_verdicts(
    docs: DataFrame, text: str, rules: QualityRules = QualityRules(), keep: Sequence[str] | None = None, cleaned: bool = True
) -> DataFrame:
    """Add the counts and the verdict of the rules to every row.

    * ``n_words`` and ``word_chars``: words and the code points in them
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: lines with a word that equal an earlier line of the text
    * ``n_repeat_words``: words in windows that the text holds more than once
    * ``base_failed``: too few words, or too many repeated ones
    * ``kept``: neither failed so nor lost too much text with its failed lines
    * ``lost_share``: the share of word characters in failed lines
    * ``cleaned_text``: the text without its failed lines; left out unless ``cleaned``

    Null and empty texts have no words and fail; what is left of them is empty.  Columns of the input that
    have one of these names are replaced; ``keep`` names those to return
    (default: all).
    """
    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, lost_share double"
    fields += ", cleaned_text string" if cleaned else ""
    return with_text_columns(docs, text, lambda part: _measure(part, rules, cleaned), fields, keep=keep)
