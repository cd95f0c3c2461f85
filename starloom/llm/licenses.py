"""Licence notices and identifiers in texts.

One automaton of all phrases runs over each text's words.  Where it finds an
SPDX tag, the expression behind it is parsed with two stacks (shunting yard)
and evaluated: *or* leaves a choice, *and* binds to both sides, and *with* adds
an exception to a licence.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import ahocorasick
from pyspark.sql import DataFrame

from starloom.llm.texts import LOWER, NOT_ALPHANUMERIC, TextSlice, with_text_columns

#: Phrases that are counted, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices that give a label.
NOTICE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "released into the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
_TAG = "spdx license identifier"

#: How freely text under a licence may be used again, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0,
    "mit": 0.95,
    "isc": 0.95,
    "bsd": 0.95,
    "apache": 0.9,
    "cc-by": 0.9,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "proprietary": 0.0,
}
#: Of an identifier that names none of these.
UNKNOWN_FREEDOM = 0.1
#: What an exception adds to its licence.
EXCEPTION_FREEDOM = 0.2

#: Beginnings of SPDX identifiers, and the labels they give.
_FAMILIES = {"cc0": "public-domain", "unlicense": "public-domain", "mit": "mit", "isc": "isc", "bsd": "bsd", "0bsd": "bsd", "apache": "apache", "cc-by": "cc-by", "mpl": "mpl", "epl": "epl", "lgpl": "lgpl", "agpl": "agpl", "gpl": "gpl"}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")


def identifier_label(identifier: str) -> str:
    """The family that an SPDX identifier belongs to, or the identifier itself."""
    return next((label for start, label in _FAMILIES.items() if re.match(rf"{re.escape(start)}(?![a-z])", identifier)), identifier)


def parse_expression(text: str) -> tuple[list[str], float] | None:
    """Labels and freedom of a licence expression at the start of ``text``.

    Reading stops where the expression can no longer go on, so words that follow
    it on the line do no harm.  None if there is no complete expression.
    """
    values: list[tuple[list[str], float]] = []
    waiting: list[str] = []
    best = None

    def apply(values: list, operator: str) -> None:
        (right, b), (left, a) = values.pop(), values.pop()
        if operator == "with":
            values.append((left, min(1.0, a + EXCEPTION_FREEDOM)))
        else:
            values.append((left + right, max(a, b) if operator == "or" else min(a, b)))

    operand_next = True
    for token in _TOKEN.findall(text.lower()):
        if operand_next:
            if token == "(":
                waiting.append(token)
                continue
            if token == ")" or token in _PRECEDENCE:
                break
            label = identifier_label(token)
            if label == token and values and not re.search(r"[\d-]", token):
                break  # an ordinary word after "and" or "or"
            values.append(([label], FREEDOM.get(label, UNKNOWN_FREEDOM)))
            operand_next = False
        elif token == ")":
            while waiting and waiting[-1] != "(":
                apply(values, waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif token in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                apply(values, waiting.pop())
            waiting.append(token)
            operand_next = True
            continue
        else:
            break
        if "(" not in waiting:
            rest = list(values)
            for operator in reversed(waiting):
                apply(rest, operator)
            best = rest[0]
    return best


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICE_PHRASES, _TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def _scan(part: TextSlice) -> tuple[list, ...]:
    automaton = _automaton()
    n_base, first, last, base, labels, scores = [], [], [], [], [], []
    for i, words in enumerate(part.joined()):
        places, names, all_names, score = [], set(), set(), 1.0
        # One character for each byte keeps places comparable.
        line = f" {words.decode('latin-1')} "
        text, seen, spaces = part.text(i), 0, 0
        for end, phrase in automaton.iter(line):
            # Finds come in order of their ends, so each stretch is counted once.
            spaces += line.count(" ", seen, end)
            seen = end
            word = spaces - 1 - phrase.count(" ")
            if phrase in BASE_PHRASES:
                places.append(word)
                names.add(BASE_PHRASES[phrase])
            elif phrase in NOTICE_PHRASES:
                all_names.add(NOTICE_PHRASES[phrase])
            else:
                behind = int(part.ends[part.first[i] + word + 2] - part.bounds[i])
                line_end = text.find(b"\n", behind)
                rest = text[behind : line_end if line_end >= 0 else None]
                if parsed := parse_expression(rest.decode(errors="replace").lstrip(": \t")):
                    all_names.update(parsed[0])
                    score = min(score, parsed[1])
        stated = {x for x in names | all_names if x in FREEDOM} if score == 1.0 else names
        all_names |= names
        score = min([score, *(FREEDOM[x] for x in stated)]) if all_names else 0.0
        n_base.append(len(places))
        first.append(min(places, default=None))
        last.append(max(places, default=None))
        base.append(",".join(sorted(names)))
        labels.append(",".join(sorted(all_names)))
        scores.append(score)
    return part.first[1:] - part.first[:-1], n_base, first, last, base, labels, scores


def license_notices(docs: DataFrame, text: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Add what each text says about its licence.

    * ``n_words``: words of digits, letters and all characters beyond ASCII
    * ``n_base``, ``first_word``, ``last_word``: number of places of the base
      phrases, and the smallest and largest word at which one starts (else null)
    * ``base_labels`` and ``labels``: sorted and joined by commas; the latter
      also from other notices and SPDX expressions
    * ``score``: how freely the text may be used again, the least that its
      notices allow; 0 without any notice

    Only A-Z are lowered.  Null counts as empty.  Columns of the input that have
    one of these names are replaced; ``keep`` names those to return (default: all).
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return with_text_columns(docs, text, lambda part: _scan(part.mapped(LOWER, NOT_ALPHANUMERIC)), fields, keep=keep)
