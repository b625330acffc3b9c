"""Find licence tags and notices in texts and evaluate licence expressions."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import functions as F

from ampere.llm.words import plain_words

# Notices in lower-case words and the label each stands for.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "apache license": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl-2.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "permission is hereby granted free of charge": "mit",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
# How far a licence restricts reuse: 0 not at all, 1 fully. Unlisted names count as OTHER.
RESTRICTION = {
    "public-domain": 0.0, "cc0-1.0": 0.0, "unlicense": 0.0, "mit": 0.1, "bsd": 0.1, "apache-2.0": 0.1, "isc": 0.1,
    "cc-by": 0.2, "mpl-2.0": 0.4, "lgpl": 0.5, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7, "cc-by-nd": 0.8,
    "cc-by-nc": 0.8, "reserved": 1.0,
}
OTHER = 0.5
_EXPRESSION = re.compile(r"spdx-license-identifier:([^\n]*)", re.I | re.A)
_PART = re.compile(r"[()]|[A-Za-z0-9.+\-]+")
_ORDER = {"or": 1, "and": 2, "with": 3}


def restriction(name: str) -> float:
    """The table's entry for a licence name, or for the longest listed name that it starts with."""
    known = [k for k in RESTRICTION if name == k or name.startswith(k + "-")]
    return RESTRICTION[max(known, key=len)] if known else OTHER


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licence names of an expression and its restriction, or None if it is malformed.

    Two stacks order the operators: ``with`` binds closest, then ``and``, then ``or``. With ``or`` the
    reader may choose the milder side, with ``and`` both hold; an exception after ``with`` eases its
    licence by a tenth. Anything after the first complete expression on the line is ignored.
    """
    values, operators, names, expect = [], [], [], True

    def apply() -> None:
        right, left, sign = values.pop(), values.pop(), operators.pop()
        values.append(min(left, right) if sign == "or" else max(left, right) if sign == "and" else max(0.0, left - 0.1))

    for part in _PART.findall(expression):
        word = part.lower()
        if expect:
            if word == "(":
                operators.append(word)
            elif word in _ORDER or word == ")":
                return None
            else:
                if not operators or operators[-1] != "with":
                    names.append(word)
                values.append(restriction(word))
                expect = False
        elif word in _ORDER:
            while operators and operators[-1] != "(" and _ORDER[operators[-1]] >= _ORDER[word]:
                apply()
            operators.append(word)
            expect = True
        elif word == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if expect or "(" in operators:
        return None
    while operators:
        apply()
    return names, values[0]


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **PHRASES, TAG: None}.items():
        found.add_word(f" {phrase} ", (phrase, label))
    found.make_automaton()
    return found


def scan(text: str | None, finder) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text.

    Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z lower-cased.
    """
    words = plain_words(text)
    line = b" ".join([b"", *words, b""]).decode("utf-8")
    places, base, labels, score, tagged = [], set(), set(), 0.0, False
    for end, (phrase, label) in finder.iter(line):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        score = max(score, RESTRICTION[label])
        if phrase in PHRASES:
            base.add(label)
            places.append((end - len(phrase) - 1, phrase.count(" ")))
    for expression in _EXPRESSION.findall(text) if tagged else []:
        if (value := evaluate(expression)) is not None:
            labels.update(value[0])
            score = max(score, value[1])
    first = last = None
    if places:
        at, seen, starts = 0, 0, []
        for place, extra in sorted(places):
            seen, at = seen + line.count(" ", at, place), place
            starts.append((seen, seen + extra))
        first, last = starts[0][0], starts[-1][0]
    return len(words), len(places), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), score


def licence_columns(text_col):
    """Struct column with the scan of each whole text; a null text counts as empty.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` concern the base phrases: how many
    places, the first word of the first and last place, and their labels. ``labels`` has also those of
    further notices and of tagged licence expressions. ``score`` says how far the strictest finding
    restricts reuse, from 0 (nothing found, or free) to 1 (all rights reserved).
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
    def licences(texts: pd.Series) -> pd.DataFrame:
        finder = automaton()
        rows = pd.DataFrame([scan(t, finder) for t in texts],
                            columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return licences(text_col)
