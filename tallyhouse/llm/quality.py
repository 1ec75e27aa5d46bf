"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    col,
    concat_ws,
    flatten,
    get,
    left,
    length,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    let,
    find_all_matches,
    or_empty,
    sliding_windows,
    with_struct_fields,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEATED_NGRAM_SIZE = 3

# The commonest function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = """
    the of and to a in is that it for with as was on be by this are from have
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para es al
    il di che per non della sono
    o do da em um uma com não os
    het een van dat op te zijn voor
""".split()


class QualityRule(NamedTuple):
    """Inclusive limits on a measure or, with ``per``, on its ratio to another. No ratio fails at 0 to 0."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


# For languages that STOP_WORDS does not cover, leave out "stop_words".
DEFAULT_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.02),
    QualityRule("repeated_words", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# What rules can measure, from a document's text, its words, and those of its lines that hold a word.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: size(doc.words),
    "word_chars": lambda doc: length(array_join(doc.words, "")),
    "n_symbols": lambda doc: size(find_all_matches(doc.text, SYMBOL_PATTERN)),
    "n_stop_words": lambda doc: _count_matching(
        doc.words, lambda word: word.isin(*STOP_WORDS, *map(str.title, STOP_WORDS))
    ),
    "n_repeat_words": lambda doc: _words_in_repeated_ngrams(doc.words),
    "n_lines": lambda doc: size(doc.lines),
    "n_dup_lines": lambda doc: size(doc.lines) - size(array_distinct(doc.lines)),
    "n_bullet_lines": lambda doc: _count_matching(
        doc.lines, lambda line: left(_trim_line(line), lit(1)).isin(*"-*•‣◦▪")
    ),
    "n_ellipsis_lines": lambda doc: _count_matching(
        doc.lines, lambda line: _ends_in_ellipsis(_trim_line(line))
    ),
}


def assess_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """Add the measures that the rules use, the names of the ``failed_rules``, and ``kept`` if none failed.

    Each row is judged by its own text, without a shuffle, so repeated rows get the same verdict. A
    null or empty text measures 0 throughout. A text of any length is measured whole.

    An empty table stays empty, and columns named like the added ones are replaced.
    """
    return with_struct_fields(docs, evaluate_quality_rules(col("text"), rules))


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> DataFrame:
    """The rows that pass every rule, unchanged."""
    return docs.filter(evaluate_quality_rules(col("text"), rules)["kept"])


def evaluate_quality_rules(
    text: Column, rules: Sequence[QualityRule] = DEFAULT_RULES
) -> Column:
    """The rules as one struct expression, which splits the text once and takes each measure once."""
    used = {name for rule in rules for name in (rule.measure, rule.per) if name}
    if not used or used - METRICS.keys():
        raise ValueError(
            f"Give at least one rule, and only on these measures: {', '.join(METRICS)}"
        )

    def measured(doc: Column) -> Column:
        return struct(
            *[
                measure(doc).cast("long").alias(name)
                for name, measure in METRICS.items()
                if name in used
            ]
        )

    def judged(measures: Column) -> Column:
        failed = array_compact(
            array(*[when(_violates_rule(rule, measures), rule.name) for rule in rules])
        )
        values = [measures[name].alias(name) for name in METRICS if name in used]
        return struct(
            *values, failed.alias("failed_rules"), (size(failed) == 0).alias("kept")
        )

    text = or_empty(text)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    doc = struct(
        text.alias("text"),
        find_all_matches(text, WORD_PATTERN).alias("words"),
        lines.alias("lines"),
    )
    return let(let(doc, measured), judged)


def _violates_rule(rule: QualityRule, measures: Column) -> Column:
    """True if the rule is broken; false or null otherwise."""
    value = (
        try_divide(measures[rule.measure], measures[rule.per])
        if rule.per
        else measures[rule.measure]
    )
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _count_matching(values: Column, condition: Callable[[Column], Column]) -> Column:
    return size(F.filter(values, condition))


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _ends_in_ellipsis(line: Column) -> Column:
    return line.endswith("...") | line.endswith("…")


def _words_in_repeated_ngrams(words: Column) -> Column:
    """Sorting brings equal windows together, so a long text costs n log n however much it repeats."""

    def window(parts: list[Column], start: Column) -> Column:
        return struct(concat_ws(" ", *parts).alias("text"), start.alias("start"))

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda it, at: (it.text == get(ordered, at - 1).text)
            | (it.text == get(ordered, at + 1).text),
        )

    repeats = let(
        sort_array(sliding_windows(words, REPEATED_NGRAM_SIZE, window)), repeated
    )
    covered = transform(
        repeats,
        lambda it: array(*[it.start + step for step in range(REPEATED_NGRAM_SIZE)]),
    )
    return size(array_distinct(flatten(covered)))
