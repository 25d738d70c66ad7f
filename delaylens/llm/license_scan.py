"""License notices and license expressions in texts.

One Aho-Corasick automaton finds identifier tags and notice phrases in a single pass over the words
of a text.  Where a tag is found, the license expression behind it is parsed with the
shunting-yard algorithm and evaluated: ``AND`` binds tighter than ``OR``, ``WITH`` tighter
than both, and parentheses group.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaylens.llm.common import plain_words

# Notice phrases that always count, and the label of each.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notice phrases, with the label and how surely the phrase means that the text is licensed so.
MORE_PHRASES = {
    "gnu general public license version 2": ("gpl-2", 0.9),
    "gnu general public license version 3": ("gpl-3", 0.9),
    "gnu lesser general public license": ("lgpl", 0.9),
    "gnu affero general public license": ("agpl", 0.9),
    "mozilla public license": ("mpl", 0.9),
    "eclipse public license": ("epl", 0.9),
    "bsd 2 clause": ("bsd-2", 0.8),
    "bsd 3 clause": ("bsd-3", 0.8),
    "creative commons attribution": ("cc-by", 0.6),
    "cc by sa": ("cc-by-sa", 0.8),
    "cc0 1 0": ("cc0", 0.7),
    "released into the public domain": ("public-domain", 0.8),
    "all rights reserved": ("proprietary", 0.4),
}
BASE_CERTAINTY = 0.9
TAG = "spdx license identifier"
TAG_CERTAINTY = 1.0
# How much each license asks of those who pass a work on: 0 nothing or a notice, 1 changes to
# the files, 2 the whole work, 3 no free use.
DUTIES = {"mit": 0, "apache": 0, "bsd": 0, "isc": 0, "cc0": 0, "unlicense": 0, "cc-by-nc": 3, "cc-by-sa": 2,
          "cc-by": 0, "mpl": 1, "epl": 1, "lgpl": 1, "gpl": 2, "agpl": 2}
STRENGTH = {"or": 1, "and": 2, "with": 3}

_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\s*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")

SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, expressions array<struct<expression: string, valid: boolean, duty: int>>")


def _duty(license_id: str) -> int:
    """Duties of one license; unknown ones count as the strictest."""
    named = [d for name, d in sorted(DUTIES.items(), key=lambda x: -len(x[0])) if license_id.startswith(name)]
    return named[0] if named else 3


def parse_expression(text: str) -> tuple[list[str], int] | None:
    """License ids of an expression and its duty; None when it is malformed.

    An ``OR`` leaves the choice, so the lighter duty counts; an ``AND`` joins, so the heavier does;
    an exception after ``WITH`` lightens the license before it by one.  Trailing comment
    marks are ignored.
    """
    text = re.sub(r"\s*(\*/|-->|#|//).*$", "", text).strip()
    output: list[tuple[str, int] | str] = []
    waiting: list[str] = []
    operand_next, at = True, 0
    while at < len(text):
        found = _TOKEN.match(text, at)
        if not found:
            return None
        at = found.end()
        token = found[1]
        word = token.lower()
        if word in STRENGTH:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[word]:
                output.append(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif token == "(":
            if not operand_next:
                return None
            waiting.append(token)
        elif token == ")":
            if operand_next:
                return None
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        else:
            if not operand_next:
                return None
            output.append((word, _duty(word)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    values: list[tuple[list[str], int]] = []
    for item in [*output, *reversed(waiting)]:
        if isinstance(item, tuple):
            values.append(([item[0]], item[1]))
            continue
        (right, right_duty), (left, left_duty) = values.pop(), values.pop()
        if item == "with":
            values.append(([f"{left[0]} with {right[0]}", *left[1:]], max(0, left_duty - 1)))
        else:
            values.append((left + right, (min if item == "or" else max)(left_duty, right_duty)))
    return values[0]


def notice_automaton() -> ahocorasick.Automaton:
    """Automaton over ``' word word ... '``: every phrase stands between blanks."""
    automaton = ahocorasick.Automaton()
    phrases = {p: (label, BASE_CERTAINTY, True) for p, label in BASE_PHRASES.items()}
    phrases |= {p: (label, sure, False) for p, (label, sure) in MORE_PHRASES.items()}
    phrases[TAG] = ("", TAG_CERTAINTY, False)
    for phrase, (label, sure, base) in phrases.items():
        automaton.add_word(f" {phrase} ", (len(phrase) + 1, label, sure, base))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """One row of ``SCHEMA`` for a text."""
    text = text or ""
    words = plain_words(text)
    # One character for each byte, so that positions and phrases stay plain.
    line = f" {b' '.join(words).decode('latin-1')} "
    starts, base_labels, labels, doubt, tagged = [], set(), set(), 1.0, False
    counted, at = 0, 0
    for end, (size, label, sure, base) in automaton.iter(line):
        if base:
            start = end - size
            counted, at = counted + line.count(" ", at, start), start
            starts.append(counted)
            base_labels.add(label)
        if label:
            if label not in labels:
                doubt *= 1 - sure
            labels.add(label)
        else:
            tagged = True
    expressions = []
    for found in _EXPRESSION.finditer(text) if tagged else ():
        parsed = parse_expression(found[1])
        expressions.append({"expression": found[1].strip(), "valid": parsed is not None,
                            "duty": parsed[1] if parsed else None})
        if parsed:
            labels.update(parsed[0])
            doubt = 0.0
    return (len(words), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), 1 - doubt, expressions)


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "license") -> DataFrame:
    """Add a struct of ``SCHEMA`` with what the text says about its license.

    Word positions count from 0; ``first_word`` and ``last_word`` are null without a base phrase.
    ``score`` is the certainty, from 0 to 1, that the text states a license.  Null texts count as
    empty; repeated rows and other columns stay as they are.
    """

    @F.pandas_udf(SCHEMA)
    def scan(texts: pd.Series) -> pd.DataFrame:
        automaton = notice_automaton()
        columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "expressions"]
        found = pd.DataFrame([scan_text(t, automaton) for t in texts], columns=columns)
        return found.astype({"n_words": "int64", "n_base": "int64", "first_word": "Int64", "last_word": "Int64"})

    return docs.withColumn(into, scan(F.col(text)))
