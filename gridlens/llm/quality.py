"""Heuristic quality rules for documents, as one projection of built-in functions.

The rules are a table of thresholds over measures of length, symbols, stop
words and lines. :func:`quality_report` compiles the table into a single Spark
projection, so a corpus is judged in one scan without a shuffle or a Python
worker.

Defined results: a null text counts as an empty one (no words, rejected as too
short); repeated rows are judged one by one; an empty table gives an empty
result; other columns of the input are not looked at.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.columns import WHITESPACE, let, split_words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, Spanish and German, in lower case.
STOP_WORDS = (
    "the of and to in a is that for it was on as with be by at this have from or an they you "
    "de la le et les des en un une que est pour dans qui sur pas du par au ce il elle "
    "el los las y se del con una su al lo como no es "
    "der die und das den von zu mit sich auf für ist im dem nicht ein eine"
).split()


class Threshold(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves that side open."""

    measure: str
    low: float | None
    high: float | None


#: Measures, see :func:`_ratios`. Case matters for stop words: text in capitals has none.
DEFAULT_RULES = (
    Threshold("mean_word_length", 2.5, 12.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("exclamations_per_word", None, 0.5),
    Threshold("stop_word_share", 0.03, None),
    Threshold("duplicate_line_share", None, 0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _words_in_repeats(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text."""
    windows = F.when(
        F.size(words) >= 3,
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])),
    ).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        # A window covers three words, or fewer if the next repeated one begins earlier.
        steps = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, s: a + s)

    def repeated(ordered: Column) -> Column:
        def start(x: Column, i: Column) -> Column:
            twin = (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
            return F.when(twin, x["i"])

        return let(F.sort_array(F.array_compact(F.transform(ordered, start))), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, repeated))

    return let(windows, count)


def _measures(text: Column) -> Column:
    """Counts of one text as a struct."""
    whole = F.coalesce(text, F.lit(""))

    def without(chars: str) -> Column:
        return F.length(F.translate(whole, chars, ""))

    lines = F.filter(F.split(whole, "\n"), lambda x: F.length(F.btrim(x, F.lit(WHITESPACE))) > 0)

    def of_words(words: Column) -> Column:
        return let(
            lines,
            lambda ls: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                without(WHITESPACE).cast("bigint").alias("word_chars"),
                (F.length(whole) - without(SYMBOLS)).cast("bigint").alias("n_symbols"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
                _words_in_repeats(words).cast("bigint").alias("n_repeat_words"),
                F.size(ls).cast("bigint").alias("n_lines"),
                (F.length(whole) - without("!")).cast("bigint").alias("n_exclamations"),
                F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
            ),
        )

    return let(split_words(text), of_words)


def _ratios(m: Column) -> dict[str, Column]:
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    return {
        "mean_word_length": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "exclamations_per_word": m["n_exclamations"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "duplicate_line_share": m["n_dup_lines"] / lines,
    }


def _judged(text: Column, rules: tuple[Threshold, ...]) -> Column:
    """Measures and verdict of one text as a struct."""

    def judge(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
        ratios, broken = _ratios(m), []
        for r in rules:
            x = ratios[r.measure]
            out = (x < r.low if r.low is not None else F.lit(False)) | (x > r.high if r.high is not None else F.lit(False))
            broken.append(F.when(out, F.lit(r.measure)))
        fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
        reasons = F.array_compact(F.array(*broken)) if broken else F.array().cast("array<string>")
        return let(
            reasons,
            lambda why: F.struct(
                *(m[f].alias(f) for f in fields),
                failed.alias("base_failed"),
                (~failed & (F.size(why) == 0)).alias("kept"),
                why.alias("broken_rules"),
            ),
        )

    return let(_measures(text), judge)


def passes_quality(text: Column, rules: tuple[Threshold, ...] = DEFAULT_RULES) -> Column:
    """Whether a text passes the length and repetition limits and every rule."""
    return _judged(text, rules)["kept"]


def quality_report(
    docs: DataFrame, rules: tuple[Threshold, ...] = DEFAULT_RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its counts, the rules it breaks and whether to keep it."""
    judged = docs.select(F.col(id_col).alias("doc_id"), _judged(F.col(text_col), rules).alias("q"))
    return judged.select("doc_id", "q.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
