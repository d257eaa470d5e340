"""Quality filtering in which rules vote and none has a veto. Only built-in functions are used.

`cast_votes` measures each text and asks the rules, `fit_label_model` learns from all votes how far
to trust each rule, and `judge_quality` turns a document's votes into a probability.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    log,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from spendwatch.llm.frames import let, sanitized_text, with_struct_fields, split_words
from spendwatch.llm.label_model import LabelModel, fit_label_model
from spendwatch.sources.folders import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_REPEAT_WINDOW = 5


def vote(*, good: Column | None = None, bad: Column | None = None) -> Column:
    """-1 where ``bad`` holds, else 1 where ``good`` holds, else 0 to abstain."""
    never = lit(False)
    against = when(never if bad is None else bad, -1)
    return against.when(never if good is None else good, 1).otherwise(0)


def default_rules() -> dict[str, Column]:
    """Rules for prose, over the measures of `cast_votes`. All abstain on a text without words."""
    letters = 1 - try_divide("n_non_letters", "word_chars")
    plain = 1 - try_divide("n_odd_words", "n_words")
    capitals = try_divide("n_capitals", col("word_chars") - col("n_non_letters"))
    word_length = try_divide("word_chars", "n_words")
    repeats = try_divide("n_repeat_words", "n_words")
    variety = try_divide(log("n_distinct_words"), log("n_words"))
    return {
        "letters": vote(good=letters >= 0.9, bad=letters < 0.8),
        "plain_words": vote(good=plain >= 0.85, bad=plain < 0.6),
        "symbols": vote(bad=try_divide("n_symbols", "n_words") > 0.1),
        "non_words": vote(bad=try_divide("n_letterless_words", "n_words") > 0.2),
        "shouting": vote(bad=capitals > 0.5),
        "punctuation_runs": vote(bad=try_divide("n_punctuation_runs", "n_words") > 0.1),
        "word_length": vote(bad=~word_length.between(3, 10)),
        "repeated_lines": vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=repeats > 0.15),
        "variety": vote(bad=variety < 0.7),
    }


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Add measures of each whole text, and ``votes``: a struct with each rule's vote on them.

    Words are the runs between ASCII white space; a null text has none. The measures are:

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words;
    - ``n_non_letters`` and ``n_capitals`` among those, and ``n_symbols`` of ``#*$%&|<>``;
    - ``n_letterless_words``, ``n_punctuation_runs``, and ``n_odd_words``, which have a digit, a
      symbol or two capitals in a row;
    - ``n_lines`` with a word, and ``n_dup_lines`` of them that equal an earlier one;
    - ``n_repeat_words``, the words in five-word windows that occur more than once.
    """
    measures = let(
        sanitized_text(),
        lambda text: let(split_words(text), lambda w: _text_metrics(text, w)),
    )
    votes = [cast.alias(name) for name, cast in (rules or default_rules()).items()]
    return with_struct_fields(docs, measures).withColumn("votes", struct(*votes))


def score_quality(
    voted: DataFrame, model: LabelModel, *, min_quality: float = 0.5
) -> DataFrame:
    """Add the posterior ``quality`` of each row of `cast_votes`, ``base_failed`` and ``kept``.

    A text fails the base, whatever the votes, if it has under `MIN_WORDS` words or over
    `MAX_REPEAT_PERCENT` of them are repeats. Otherwise it is kept from ``min_quality`` up.
    """
    words = col("n_words")
    failed = (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    )
    quality = model.posterior(col("votes"))
    kept = ~failed & (quality >= min_quality)
    return voted.withColumns({"base_failed": failed, "kept": kept, "quality": quality})


def quality_report(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    *,
    min_quality: float = 0.5,
) -> DataFrame:
    """The ``doc_id``, measures, votes and verdict of each row, from a single pass over the texts.

    Accuracies are estimated from all rows. Ids may be null or repeated: each row is measured on its
    own and counts once. Null and empty texts fail the base, and an empty table gives an empty one.
    """
    voted = materialize(
        apply_quality_rules(docs.select("doc_id", "text"), rules).drop("text")
    )
    return score_quality(voted, fit_label_model(voted), min_quality=min_quality)


def _text_metrics(text: Column, words: Column) -> Column:
    def matches(pattern: str) -> Column:
        return size(regexp_extract_all(text, lit(pattern), 0))

    def characters(kind: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(f"{kind}+"), 0), ""))

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    measures = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": characters("[#*$%&|<>]"),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_non_letters": characters(r"[^\p{L}\p{M}\s]"),
        "n_capitals": characters(r"\p{Lu}"),
        "n_letterless_words": matches(r"[^\p{L}\s](?<!\S\S)[^\p{L}\s]*+(?!\S)"),
        "n_punctuation_runs": matches(r"[!?#*$%&|<>=_~]{2,}"),
        "n_odd_words": matches(
            r"[^a-z ](?:(?<=[\p{N}\p{S}#*%&@_])|(?<=\p{Lu})\p{Lu})\S*"
        ),
    }
    return struct(
        *(measure.cast("long").alias(name) for name, measure in measures.items())
    )


def _count_duplicates(values: Column) -> Column:
    """How many elements equal an earlier one."""
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    def window(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(_REPEAT_WINDOW))
        )

    def covered(starts: Column) -> Column:
        def newly(start: Column, at: Column) -> Column:
            return least(lit(_REPEAT_WINDOW), start - get(starts, at - 1))

        return aggregate(
            transform(starts, newly), lit(0), lambda total, more: total + more
        )

    def count(windows: Column) -> Column:
        return when(
            _count_duplicates(windows) > 0, let(_duplicate_positions(windows), covered)
        ).otherwise(0)

    last = size(words) - _REPEAT_WINDOW
    every_window = transform(sequence(lit(0), last), window)
    return when(last > 0, let(every_window, count)).otherwise(0)


def _duplicate_positions(values: Column) -> Column:
    """In order, the positions of the elements that occur more than once. Sorting pairs them up."""

    def places(ordered: Column) -> Column:
        def equals_neighbour(entry: Column, at: Column) -> Column:
            return entry["value"].isin(
                *(get(ordered, at + step)["value"] for step in (-1, 1))
            )

        return sort_array(F.filter(ordered, equals_neighbour)["at"])

    numbered = transform(
        values, lambda value, at: struct(value.alias("value"), at.alias("at"))
    )
    return let(sort_array(numbered), places)
