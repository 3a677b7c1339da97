"""Document quality rules: a table of thresholds compiled into one projection of built-in functions.

Each rule bounds a ratio measured on the whole text. The measures are Spark column expressions, so the
filter runs inside the scan's stage, without user functions and without a shuffle. Intermediate arrays
are columns of their own, because a column that several expressions use is computed once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on are with as be at by this from or an a have not but they which "
    "der die das und ist von mit den dem ein eine nicht zu auf für im sich des als auch es "
    "le la les et des un une est que qui dans pour pas sur au du de ce avec par il elle "
    "el los las y en una por con del se su para al lo como más o pero"
).split()


class Rule(NamedTuple):
    """A document passes if ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None
    high: float | None


RULES = (
    Rule("chars_per_word", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_share", 0.06, None),
    Rule("repeated_line_share", None, 0.5),
    Rule("ellipsis_line_share", None, 0.3),
    Rule("bullet_line_share", None, 0.9),
)


def _repeated_words(windows: str) -> Column:
    """Words inside windows whose hash occurs twice or more in the array column ``windows``.

    Sorting the hashes with their positions puts equal ones side by side; the positions of all of them,
    sorted again, cover ``WINDOW`` words each, less what the next one covers.
    """
    return F.expr(f"""
        CASE WHEN size(array_distinct({windows})) = size({windows}) THEN 0L
        ELSE aggregate(
            transform(
                array(sort_array(flatten(transform(
                    array(sort_array(transform({windows}, (h, i) -> struct(h, i)))),
                    s -> flatten(zip_with(s, slice(s, 2, size(s)),
                                          (a, b) -> IF(a.h = b.h, array(a.i, b.i), CAST(array() AS array<int>)))
                    ))))),
                p -> aggregate(zip_with(p, slice(p, 2, size(p)), (a, b) -> least({WINDOW}, coalesce(b - a, {WINDOW}))),
                               0L, (n, x) -> n + x)),
            0L, (n, x) -> n + x)
        END""")


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus a struct ``measures`` of counts and ratios over the whole text; a null text counts as empty."""
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), body.alias("body"))
    rows = rows.select("row", "body", F.filter(F.split("body", WHITE_SPACE), lambda w: w != "").alias("words"))
    rows = rows.select(
        "row",
        "words",
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace("body", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
    )
    for step in (1, 2, 4):  # hashes of single words become those of 2, 4 and 8 words
        joined = F.expr(f"zip_with(hashes, slice(hashes, {step + 1}, size(hashes)), (a, b) -> xxhash64(a, b))")
        rows = rows.withColumn("hashes", joined)
    rows = rows.select(
        "row",
        "n_symbols",
        "word_chars",
        F.size("words").cast("long").alias("n_words"),
        F.slice("hashes", 1, F.greatest(F.size("hashes") - (WINDOW - 1), F.lit(0))).alias("windows"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipsis_lines"),
        F.size(F.filter("lines", lambda line: line.rlike(r"^\s*[-*•‣▪]\s"))).alias("n_bullet_lines"),
    )

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    measures = F.struct(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        _repeated_words("windows").alias("n_repeat_words"),
        per("word_chars", "n_words").alias("chars_per_word"),
        per("n_symbols", "n_words").alias("symbols_per_word"),
        per("n_stop_words", "n_words").alias("stop_word_share"),
        per("n_dup_lines", "n_lines").alias("repeated_line_share"),
        per("n_ellipsis_lines", "n_lines").alias("ellipsis_line_share"),
        per("n_bullet_lines", "n_lines").alias("bullet_line_share"),
    )
    # Exploding the one struct keeps the optimizer from moving a later filter, and with it a copy of all
    # these expressions, below the columns that they share.
    return rows.select("row", F.explode(F.array(measures)).alias("measures")).select("row.*", "measures")


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of the rules that a document breaks, as an array, from the ``measures`` column."""
    checks = []
    for rule in rules:
        value, broken = F.col(f"measures.{rule.measure}"), F.lit(False)
        if rule.low is not None:
            broken = broken | (value < rule.low)
        if rule.high is not None:
            broken = broken | (value > rule.high)
        checks.append(F.when(broken, F.lit(rule.measure)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` plus measures, base_failed, failed_rules and kept; input columns of these names are replaced.

    A text of fewer than 20 words, or with over 30 % of its words in repeated windows of 8 words, fails
    whatever the rules say; so empty and null texts fail.
    """
    taken = ["measures", "base_failed", "failed_rules", "kept"]
    judged = measure_quality(docs.drop(*[c for c in taken if c != text]), text)
    n_words, n_repeat = F.col("measures.n_words"), F.col("measures.n_repeat_words")
    judged = judged.withColumns(
        {"base_failed": (n_words < 20) | (100 * n_repeat > 30 * n_words), "failed_rules": failed_rules(rules)}
    )
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
