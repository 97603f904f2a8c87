"""Rule-based document quality: a threshold table compiled into one Spark projection.

Each text is measured with built-in functions only (no user functions, no shuffle): word and symbol
counts, stop words, repeated lines and repeated five-word passages. ``RULES`` states which share of
which measure is acceptable; ``verdict`` turns the table into one boolean column.

A word is a run of characters other than the six ASCII white-space characters. A NULL or empty text
has no words and fails the base rule. Every row is judged alone, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on that the this to was with "
    "au dans de des du elle en est et la le les par pas pour que qui sur un une "
    "das dem den der die ein eine ist mit nicht und von zu "
    "con del el las los no para por se su una y"
).split()


@dataclass(frozen=True)
class Rule:
    """``low <= measure / per <= high``; a bound that is None does not apply.

    A ratio says little about a short text, so a rule can start at ``from_words`` words.
    """

    name: str
    measure: str
    per: str | None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def passes(self) -> Column:
        value = F.col(self.measure).cast("double")
        if self.per:
            value = value / F.greatest(F.col(self.per), F.lit(1))
        ok = F.lit(True)
        if self.low is not None:
            ok = ok & (value >= self.low)
        if self.high is not None:
            ok = ok & (value <= self.high)
        return ok | (F.col("n_words") < self.from_words)


#: Prose passes all of these; markup, shouted or padded text and menus fail at least one.
RULES = (
    Rule("mean word length", "word_chars", "n_words", 2.0, 20.0),
    Rule("symbols per word", "n_symbols", "n_words", None, 0.1),
    Rule("exclamation marks per word", "n_exclamations", "n_words", None, 0.2),
    Rule("repeated lines", "n_dup_lines", "n_lines", None, 0.5),
    Rule("stop words", "n_stop_words", "n_words", 0.01, None, from_words=50),
)


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words covered by five-word windows that occur at least twice in the text.

    Most texts repeat no window, which a distinct count settles; only the others sort their windows.
    """
    size = F.size("_words")
    hashed = df.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    windows = F.transform(
        F.slice("_hashes", 1, size - (WINDOW - 1)),
        lambda h, i: F.xxhash64(h, *[F.get("_hashes", i + k) for k in range(1, WINDOW)]),
    )
    hashed = hashed.withColumn("_windows", F.when(size > WINDOW, windows))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn("_by_hash", F.when(repeats, by_hash))
    twice = F.filter(
        "_by_hash",
        lambda x, i: F.get("_by_hash", i - 1)["h"].eqNullSafe(x["h"])
        | F.get("_by_hash", i + 1)["h"].eqNullSafe(x["h"]),
    )
    hashed = hashed.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        "_starts",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")
        ),
        lambda a: a["n"],
    )
    return hashed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of its ``text`` column added; columns of these names are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))
    pieces = F.filter(F.split(body, SPACE), lambda w: w != "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumn("_words", pieces).withColumn("_lines", lines)
    n_lines = F.size("_lines")
    out = (
        _with_repeated_words(out)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.char_length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(body, F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_exclamations", F.regexp_count(body, F.lit("!")).cast("long"))
        .withColumn("n_lines", n_lines.cast("long"))
        .withColumn("n_dup_lines", (n_lines - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_stop_words", F.size(F.filter("_words", lambda w: w.isin(STOP_WORDS))).cast("long"))
    )
    return out.drop("_words", "_lines", "_hashes", "_windows", "_by_hash", "_starts")


def base_failed() -> Column:
    """Texts of fewer than ten words, or with over a fifth of their words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """True where a measured text passes every rule of the table."""
    passed = F.lit(True)
    for rule in rules:
        passed = passed & rule.passes()
    return passed


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept`` (neither the base rule nor the table fails)."""
    measured = measure(docs, text).withColumn("base_failed", base_failed())
    # The last term is always true. It keeps Spark from pushing a filter on the verdict below the measures,
    # where every word would be measured again for each of its neighbours.
    once = F.monotonically_increasing_id() >= 0
    return measured.withColumn("kept", ~F.col("base_failed") & verdict(rules) & once)


def judge_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return judge(docs).drop("text")
