"""Quality rules: one table of thresholds, compiled into one projection of Spark expressions.

No row leaves the JVM. Counts that several rules need are computed once per row by
binding them to a lambda variable (`let`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[ \t\n\x0B\f\r]+"
SPACES = (" ", "\t", "\n", "\x0b", "\f", "\r")
SYMBOLS = tuple("#*$%&|<>")
WINDOW = 8
#: Languages whose frequent function words are listed here; the rule on stop words holds for them and for texts without a language.
LISTED_LANGUAGES = ("en", "de", "fr", "es")
STOP_WORDS = (
    "the and of to in that is was with for as on be at by this from are a it "
    "der die und das den von zu mit ist des dem ein eine nicht für auf im sich "
    "le la les et de des du un une est en que qui dans pour pas sur par au "
    "el los las y que del se por con una su para es al lo como"
).split()
#: (measure, least, most): a text is kept if every measure lies within its bounds.
THRESHOLDS = (
    ("n_words", 20, None),
    ("mean_word_chars", 2.0, 14.0),
    ("symbol_ratio", None, 0.10),
    ("shout_ratio", None, 0.30),
    ("stop_word_ratio", 0.02, None),
    ("dup_line_ratio", None, 0.30),
    ("repeat_word_ratio", None, 0.30),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def occurrences(text: Column, parts: tuple[str, ...]) -> Column:
    """How many characters of a text are one of `parts`, each a single character."""
    rest = text
    for part in parts:
        rest = F.replace(rest, F.lit(part), F.lit(""))
    return F.length(text) - F.length(rest)


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of eight words that the text holds twice or more.

    Runs are compared by fingerprints built by doubling: of two, four, then eight words.
    """

    def doubled(hashes: Column, step: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, step + 1, F.greatest(F.size(hashes), F.lit(1))), lambda a, b: F.xxhash64(a, b))

    def covered(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return let(placed, lambda p: let(F.array_sort(F.filter(
            F.transform(p, lambda x, i: F.when(
                (x.run == F.get(p, i - 1).run) | (x.run == F.get(p, i + 1).run), x["at"])),
            lambda at: at.isNotNull())), spans))

    def spans(at: Column) -> Column:
        following = F.slice(at, 2, F.greatest(F.size(at), F.lit(1)))
        return F.aggregate(F.zip_with(at, following, lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))),
                           F.lit(0), lambda total, x: total + x)

    def of_runs(runs: Column) -> Column:
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(covered(runs))

    one = F.transform(words, lambda w: F.xxhash64(w))
    runs = let(one, lambda h1: let(doubled(h1, 1), lambda h2: let(doubled(h2, 2), lambda h4: F.slice(
        doubled(h4, 4), 1, F.greatest(F.size(h4) - (WINDOW - 1), F.lit(0))))))
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(runs, of_runs))


def measures(text: Column) -> Column:
    """A struct with the counts and ratios of one text; a null text counts as empty."""

    def of_text(t: Column) -> Column:
        words = F.filter(F.split(t, SPACE), lambda w: w != "")
        lines = F.filter(F.split(t, "\n"), lambda line: occurrences(line, SPACES) < F.length(line))
        return let(F.struct(words.alias("words"), lines.alias("lines")), lambda v: let(F.struct(
            F.size(v.words).cast("long").alias("n_words"),
            (F.length(t) - occurrences(t, SPACES)).cast("long").alias("word_chars"),
            occurrences(t, SYMBOLS).cast("long").alias("n_symbols"),
            (F.size(v.lines) - F.size(F.array_distinct(v.lines))).cast("long").alias("n_dup_lines"),
            repeated_words(v.words).cast("long").alias("n_repeat_words"),
            F.size(v.lines).alias("n_lines"),
            F.size(F.filter(F.split(F.lower(t), SPACE), lambda w: w.isin(STOP_WORDS))).alias("n_stop_words"),
            F.regexp_count(t, F.lit("[A-Z]")).alias("n_capitals"),
        ), ratios))

    def ratios(m: Column) -> Column:
        words, chars = F.greatest(m.n_words, F.lit(1)), F.greatest(m.word_chars, F.lit(1))
        return F.struct(
            *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
            (m.word_chars / words).alias("mean_word_chars"),
            (m.n_symbols / chars).alias("symbol_ratio"),
            (m.n_capitals / chars).alias("shout_ratio"),
            (m.n_stop_words / words).alias("stop_word_ratio"),
            (m.n_dup_lines / F.greatest(m.n_lines, F.lit(1))).alias("dup_line_ratio"),
            (m.n_repeat_words / words).alias("repeat_word_ratio"),
        )

    return let(F.coalesce(text, F.lit("")), of_text)


def verdict(measured: Column, thresholds=THRESHOLDS) -> Column:
    """Whether every measure lies within its bounds."""
    kept = F.lit(True)
    for name, least, most in thresholds:
        kept &= F.lit(True) if least is None else measured[name] >= least
        kept &= F.lit(True) if most is None else measured[name] <= most
    return kept


def apply_rules(documents: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """(doc_id, all measures, base_failed, kept) of every document (doc_id, text, lang).

    Empty and null texts have no words and fail. `base_failed` marks texts of under
    20 words, or with over 30 % of them in repeated runs; they are never kept.
    """
    listed = F.coalesce(F.col("lang").isin(*LISTED_LANGUAGES), F.lit(True)).alias("listed")
    measured = documents.select("doc_id", listed, F.explode(F.array(measures(F.col("text")))).alias("m"))
    failed = (F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    unlisted = verdict(F.col("m"), [t for t in thresholds if t[0] != "stop_word_ratio"])
    kept = ~failed & F.when(F.col("listed"), verdict(F.col("m"), thresholds)).otherwise(unlisted)
    return measured.select("doc_id", "m.*", failed.alias("base_failed"), kept.alias("kept"))
