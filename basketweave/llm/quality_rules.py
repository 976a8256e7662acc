"""Quality rules whose cutoffs are proven on labelled documents.

Every document gets a few measures of how unlike prose it is.  A measure's
cutoff is not guessed: labelled documents are the holdout, and a cutoff is
admitted for a stratum only if an exact binomial test shows that it rejects no
more than the allowed share of that stratum's good documents.  The tests share
one error budget (Bonferroni), so all admitted cutoffs hold together with the
stated confidence.  Among the admitted cutoffs the strictest is used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketweave.llm.text import bind, broadcast_small, words
from basketweave.session import save_counted
from basketweave.sources.tables import read_table

#: Candidate cutoffs of every measure; a document above a measure's cutoff is rejected.
CUTOFFS = {
    "symbols_per_word": (0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.8, 1.0),
    "marks_per_word": (0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.2),
    "capital_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8),
    "duplicate_line_share": (0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6),
    "repeated_word_share": (0.1, 0.15, 0.2, 0.25, 0.3, 0.4),
}
MAX_FALSE_REJECTION = 0.05
ERROR_PROBABILITY = 0.05

#: Enough for every position in an array; the hash keeps the other 33 bits.
_INDEX_BITS = 31


def _window_hash(*window: Column) -> Column:
    return F.xxhash64(*window)


def _with_equal_neighbour(ordered: Column, same: Callable[[Column, Column], Column]) -> Column:
    """Elements of a sorted array that are the ``same`` as the one before or after."""
    return bind(
        ordered,
        lambda s: F.filter(s, lambda x, i: F.coalesce(same(x, F.get(s, i + 1)), F.lit(False)) | F.coalesce((i > 0) & same(x, F.get(s, i - 1)), F.lit(False))),
    )


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``tokens``.

    Windows are first sorted as longs of a hash with the start in the low bits.
    Those that share their hash are sorted again by their words, so a hash
    collision neither adds nor hides a repeat.
    """
    low = (1 << _INDEX_BITS) - 1

    def window(w: Column, i: Column) -> list[Column]:
        return [F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)]

    def starts(w: Column) -> Column:
        keys = F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.shiftleft(_window_hash(*window(w, i)), _INDEX_BITS).bitwiseOR(i.cast("long")),
        )
        alike = _with_equal_neighbour(F.sort_array(keys), lambda x, y: F.shiftright(x, _INDEX_BITS) == F.shiftright(y, _INDEX_BITS))
        at = F.transform(alike, lambda x: x.bitwiseAND(F.lit(low)).cast("int"))
        spelled = F.transform(at, lambda i: F.struct(F.struct(*window(w, i)).alias("words"), i.alias("at")))
        twice = _with_equal_neighbour(F.sort_array(spelled), lambda x, y: x["words"] == y["words"])
        return F.sort_array(F.transform(twice, lambda x: x["at"]))

    covered = bind(
        starts(tokens),
        lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))),
            F.lit(0).cast("long"),
            lambda total, x: total + x,
        ),
    )
    return F.when(F.size(tokens) < 4, F.lit(0).cast("long")).otherwise(covered)


def text_measures(text: Column) -> Column:
    """Struct of counts over one whole text; a null text counts as empty.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word equal to an earlier line), n_repeat_words
    (words in three-word windows found twice or more), n_lines (lines with a
    word), n_marks (characters that are no letter, digit or blank) and
    n_capitals.
    """
    text = F.coalesce(text, F.lit(""))

    def only(kind: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^ \\t-\\r]"))
    return F.struct(
        bind(
            words(text),
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                _repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("words"),
        bind(
            lines,
            lambda a: F.struct(
                F.size(a).cast("long").alias("n_lines"),
                (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("lines"),
        only("#*$%&|<>").alias("n_symbols"),
        only("\\p{P}\\p{S}").alias("n_marks"),
        only("\\p{Lu}").alias("n_capitals"),
    )


def measure_documents(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, the stratum (null: empty string) and the counts of every document."""
    # generated rather than projected, so that the measures are computed once for all columns
    measured = docs.select(
        "doc_id", F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), F.explode(F.array(text_measures(F.col("text")))).alias("m")
    )
    return measured.select(
        "doc_id", "stratum", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.lines.n_dup_lines",
        "m.words.n_repeat_words", "m.lines.n_lines", "m.n_marks", "m.n_capitals",
    ).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def rates() -> dict[str, Column]:
    """The measures that cutoffs apply to, from the counts of :func:`measure_documents`."""
    words_, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbols_per_word": F.col("n_symbols") / words_,
        "marks_per_word": F.col("n_marks") / words_,
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / lines,
        "repeated_word_share": F.col("n_repeat_words") / words_,
    }


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of ``n!``: Stirling's series at n + 11, then stepped down exactly."""
    x = n.cast("double") + 11
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5))) - 1 / (1680 * F.pow(x, F.lit(7)))
    steps = F.lit(0.0)
    for k in range(1, 11):
        steps = steps + F.log(n.cast("double") + k)
    return series - steps


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below n * p; 1 elsewhere.

    Terms are added from the largest, k, downwards; those left out are below
    1e-20 of it.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    last = F.greatest(F.lit(1).cast("long"), k - F.ceil(12 * F.sqrt(n * p)) - 60)
    down = F.when(k >= 1, F.sequence(k, last, F.lit(-1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(
        down,
        F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum")),
        lambda a, i: bind(
            a["term"] * i * (1 - p) / ((n - i + 1) * p),
            lambda t: F.struct(t.alias("term"), (a["sum"] + t).alias("sum")),
        ),
        lambda a: a["sum"],
    )
    return F.when(k >= n * p, F.lit(1.0)).otherwise(F.exp(top) * total)


def select_cutoffs(
    labelled: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
    cutoffs: dict[str, Sequence[float]] = CUTOFFS,
) -> DataFrame:
    """The proven cutoff of each stratum and measure: ``stratum, measure, cutoff, n_good, n_lost``.

    ``labelled`` has measured documents with ``good`` (boolean).  With
    probability ``1 - error_probability``, in every stratum at most
    ``max_false_rejection`` of the good documents exceed any chosen cutoff.
    A stratum with too few labels to prove a cutoff gets none.
    """
    values = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(float(c)).alias("cutoff"), (rates()[m] > c).alias("above"))
        for m, cs in cutoffs.items() for c in cs
    ])
    counted = (
        labelled.where("good").select("stratum", F.explode(values).alias("v")).select("stratum", "v.*")
        .groupBy("stratum", "measure", "cutoff")
        .agg(F.count(F.lit(1)).alias("n_good"), F.sum(F.col("above").cast("long")).alias("n_lost"))
    )
    strata = max(1, labelled.select("stratum").distinct().count())
    share = max_false_rejection / len(cutoffs)
    tests = sum(map(len, cutoffs.values()))
    proven = counted.where(binomial_tail(F.col("n_lost"), F.col("n_good"), share) <= error_probability / (tests * strata))
    return proven.groupBy("stratum", "measure").agg(
        F.min("cutoff").alias("cutoff"), F.min_by("n_good", "cutoff").alias("n_good"), F.min_by("n_lost", "cutoff").alias("n_lost")
    )


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Every document with its counts, ``base_failed`` and ``kept``.

    A document fails the base rule with under 50 words or with more than half
    of its words in repeated three-word windows.  Others are kept unless they
    exceed a proven cutoff (:func:`select_cutoffs`) of their stratum.  Cutoffs
    are proven on the labelled documents that pass the base rule; a null label
    is no label, and without labels only the base rule rejects.  Repeated rows
    are judged alike; null and empty texts fail the base rule.
    """
    measured, _ = save_counted(measure_documents(docs, stratum), "quality-measures")
    good = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = select_cutoffs(measured.where("not base_failed").join(good, "doc_id"))
    table = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("measure", "cutoff"))).alias("cutoffs"))
    table, rows = save_counted(table, "quality-cutoffs")
    above = F.lit(False)
    for name, rate in rates().items():
        above = above | F.coalesce(rate > F.col("cutoffs")[name], F.lit(False))
    return measured.join(broadcast_small(table, rows), "stratum", "left").withColumn("kept", ~F.col("base_failed") & ~above).drop("cutoffs")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every row of ``documents``, with cutoffs proven on ``labels``."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "stratum", "n_marks", "n_capitals",
    )
