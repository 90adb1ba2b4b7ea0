"""Licence evidence in texts: notice phrases, identifier tags and licence expressions.

An Aho-Corasick automaton finds every notice phrase in one pass over the words of
a text.  The expression after an identifier tag is read by a shunting-yard parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence outright.
NAMED = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Further wording of licence notices, and the licence it belongs to.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier[ \t]*:[ \t]*([^\r\n]*)", re.I)
TOKEN = re.compile(r"[A-Za-z0-9.+:-]+|[()]")
# Identifiers that begin so ask nothing of later users but a notice.
PERMISSIVE = ("mit", "apache-", "bsd-", "isc", "0bsd", "zlib", "bsl-", "unlicense", "cc0-", "cc-by-1", "cc-by-2", "cc-by-3", "cc-by-4")
BINDS = {"or": 1, "and": 2, "with": 3}

# ASCII letters in lower case; every other ASCII character but digits ends a word.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
FOUND = ("n_words long, n_named long, first_word long, last_word long, named_labels array<string>, "
         "labels array<string>, score double")


def read_expression(text: str) -> tuple[list[str], bool] | None:
    """Licence identifiers of an expression, and whether it can be met by permissive ones.

    ``with`` binds tighter than ``and``, and ``and`` tighter than ``or``.  An
    exception after ``with`` only adds permissions, so the licence before it
    decides.  Reading stops at the first token that cannot follow; null if the
    expression is not complete there.
    """
    values: list[bool] = []
    operators: list[str] = []
    names: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        values.append(left if operator == "with" else left and right if operator == "and" else left or right)

    operand_next = True
    for token in TOKEN.findall(text.lower()):
        if operand_next:
            if token == "(":
                operators.append(token)
                continue
            if token == ")" or token in BINDS:
                return None
            if not (operators and operators[-1] == "with"):
                names.append(token)
            values.append(token.startswith(PERMISSIVE))
            operand_next = False
        elif token in BINDS:
            while operators and operators[-1] != "(" and BINDS[operators[-1]] >= BINDS[token]:
                apply()
            operators.append(token)
            operand_next = True
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    while operators and not operand_next and operators[-1] != "(":
        apply()
    return (sorted(set(names)), values[0]) if len(values) == 1 and not operators and not operand_next else None


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**NOTICES, **NAMED, TAG: ""}.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    words = (text or "").encode().translate(WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    places, named, labels, tagged = [], set(), set(), False
    last_end = words_before = 0
    for end, (phrase, label) in automaton.iter(joined):
        words_before += joined.count(" ", last_end, end)
        last_end = end
        if phrase in NAMED:
            places.append(words_before - phrase.count(" ") - 1)
            named.add(label)
        elif phrase == TAG:
            tagged = True
            continue
        labels.add(label)
    strength = len(labels)
    for line in TAG_LINE.findall(text) if tagged else ():
        if read := read_expression(line):
            labels.update(read[0])
            labels.add("permissive" if read[1] else "restricted")
            strength += 3
    labels |= named
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            sorted(named), sorted(labels), 1 - 0.5 ** strength)


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``license``, a struct of what the whole text says about its licence.

    ``n_words``: words are runs of ASCII letters and digits and of characters
    beyond ASCII; case of A-Z is ignored.  ``n_named``: places where a phrase of
    ``NAMED`` stands, with the first and last place as ``first_word`` and
    ``last_word`` (null if none) and their labels in ``named_labels``.
    ``labels`` adds further notices, the identifiers of tagged expressions, and
    ``permissive`` or ``restricted`` for each expression.  ``score`` rises with
    the evidence from 0 towards 1.  A null text is empty.  A column named
    ``license`` is replaced.
    """
    return docs.withColumn("license", license_column(F.col(text_col)))


def license_column(text: Column) -> Column:
    @F.pandas_udf(FOUND)
    def evidence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = phrase_automaton()
        names = [part.split()[0] for part in FOUND.split(", ")]
        for batch in batches:
            found = pd.DataFrame([scan(t, automaton) for t in batch], columns=names)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return evidence(text)
