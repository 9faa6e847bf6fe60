"""Counts that describe the form of a text, from built-in expressions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.llm.frames import evaluate_once, index_array

# In Java, \S is anything but the blank and the controls from tab to carriage return.
_WORD = r"\S+"
_SYMBOL = "[#*$%&|<>]"
_CAPITAL = r"\p{Lu}"

REPEAT_WINDOW = 3


def text_signals(text: Column) -> Column:
    """A struct of counts over the whole text. They are all zero for a null or empty one.

    - ``n_words``, ``word_chars``: runs without ASCII white space, and their code points.
    - ``n_symbols``, ``n_capitals``: characters of ``#*$%&|<>``, and upper-case letters.
    - ``n_lines``, ``n_dup_lines``: lines with a word, and those that equal an earlier line.
    - ``n_repeat_words``: words in a window of three words that occurs twice or more in the text.
    """
    text = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(_CAPITAL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeats(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    all_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(all_lines, lambda lines: counts(words, lines)),
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Sorting hashes finds the few windows that may repeat; only those are compared as text."""
    steps = range(REPEAT_WINDOW)

    def hash_and_start(start: Column) -> Column:
        return (
            F.shiftleft(F.xxhash64(*(words[start + step] for step in steps)), 32)
            + start
        )

    def text_and_start(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        window = F.concat_ws(" ", *(words[start + step] for step in steps))
        return F.struct(window.alias("text"), start.alias("start"))

    hashed = F.transform(index_array(F.size(words) - REPEAT_WINDOW + 1), hash_and_start)
    suspects = _filter_shared_prefix(hashed, lambda packed: F.shiftright(packed, 32))
    repeats = _filter_shared_prefix(
        F.transform(suspects, text_and_start), lambda window: window["text"]
    )
    covered = F.transform(
        repeats, lambda window: F.array(*(window["start"] + s for s in steps))
    )
    return F.size(F.array_distinct(F.flatten(covered)))


def _filter_shared_prefix(
    items: Column, leading_part: Callable[[Column], Column]
) -> Column:
    """The items that share the part by which they sort with another item."""

    def beside_an_equal(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, at: (
                leading_part(item) == leading_part(F.get(ordered, at - 1))
            )
            | (leading_part(item) == leading_part(F.get(ordered, at + 1))),
        )

    return evaluate_once(F.sort_array(items), beside_an_equal)
