"""Quality rules: a table of thresholds, compiled into one projection of built-in functions."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from txrisk.llm.expressions import bind_once
from txrisk.llm.tasks import sanitize_text, with_struct_fields


class QualityRule(NamedTuple):
    """``measure``, or its ratio to the measure ``per``, must lie within the bounds. A ratio to zero passes."""

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repetitive", "n_repeat_words", "n_words", at_most=0.5),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=3, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("few_letters", "n_letterless_words", "n_words", at_most=0.2),
    QualityRule("shouting", "n_upper_words", "n_words", at_most=0.5),
    QualityRule("few_stop_words", "n_stop_words", "n_words", at_least=0.05),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by at this are from have
    der die das und in den von zu mit sich des auf für ist im nicht ein eine als
    de la le et les des en un du une que est pour qui dans par sur avec
    de la que el en y los del se las por un para con no una su al lo es
    """.split())

_SPACE = r"\x20\x09-\x0D"
_WORD = f"[^{_SPACE}]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET_LINE = rf"\A[{_SPACE}]*+[-*•‣◦▪]"
_ELLIPSIS_LINE = rf"(?:\.\.\.|…)[{_SPACE}]*+\z"


def assess_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the :func:`measures` of ``text``, the names of the ``failed_rules``, and ``kept`` where there is none.

    Every row is judged alone, so repeated rows get equal verdicts and nothing is shuffled. A null text is an empty
    one, with all measures zero. The new columns replace those of the same names.
    """

    def verdict(measured: Column) -> Column:
        names = [when(_violates_rule(rule, measured), rule.name) for rule in rules]
        failed = array_compact(array(*names).cast("array<string>"))
        return measured.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    return with_struct_fields(
        documents, bind_once(compute_text_metrics(sanitize_text(), stop_words), verdict)
    )


def compute_text_metrics(
    text: Column, stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """A struct of the counts that rules can name, in time that grows as n log n with the words of ``text``.

    Words lie between ASCII white space, and only lines with a word count. ``n_dup_lines`` counts the lines equal to an
    earlier one, and ``n_repeat_words`` the words inside any run of three that the text holds more than once.
    """

    def counted(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(parts["text"], lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_stop_words": _count_matching(
                words, lambda word: lower(word).isin(*sorted(stop_words))
            ),
            "n_letterless_words": _count_matching(
                words, lambda word: ~word.rlike(r"\p{L}")
            ),
            "n_upper_words": _count_matching(
                words, lambda word: word.rlike(r"\A\P{L}*+\p{Lu}\P{Ll}*+\z")
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(_BULLET_LINE)
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(_ELLIPSIS_LINE)
            ),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    def split(whole: Column) -> Column:
        words = regexp_extract_all(whole, lit(_WORD), 0)
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        return bind_once(
            struct(whole.alias("text"), words.alias("words"), lines.alias("lines")),
            counted,
        )

    return bind_once(text, split)


def _count_matching(values: Column, condition) -> Column:
    return size(F.filter(values, condition))


def _count_repeated_words(words: Column) -> Column:
    """Sorting the runs of three words puts equal ones side by side."""
    runs = size(words) - 2
    shifted = (
        F.slice(words, place + 1, runs).alias(f"word{place}") for place in range(3)
    )
    in_order = sort_array(arrays_zip(*shifted, sequence(lit(1), runs).alias("at")))

    def same(run: Column, other: Column) -> Column:
        return (
            (run["word2"] == other["word2"])
            & (run["word1"] == other["word1"])
            & (run["word0"] == other["word0"])
        )

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda run, i: same(run, get(ordered, i - 1))
            | same(run, get(ordered, i + 1)),
        )

    covered = transform(
        bind_once(in_order, repeated),
        lambda run: array(run["at"], run["at"] + 1, run["at"] + 2),
    )
    return size(array_distinct(flatten(covered)))


def _violates_rule(rule: QualityRule, measured: Column) -> Column:
    value = (
        try_divide(measured[rule.measure], measured[rule.per])
        if rule.per
        else measured[rule.measure]
    )
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))
