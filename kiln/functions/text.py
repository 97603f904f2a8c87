"""String column functions: stripping, word tokens, BLEU tokens and label parsing.

All of them are built-in Spark expressions (regular expressions run in the JVM), so they stay inside
whole-stage code generation and scale with the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it: ASCII spaces and controls, NEL, the file and
# group separators, and every Unicode space, line or paragraph separator (no-break space included).
WHITESPACE_CLASS = r"\s\p{Z}\x{85}\x{1C}-\x{1F}"

STRIP_PATTERN = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+\z"

# A word token is a maximal run of letters, marks and digits; any other single character that is
# not white space is a token by itself.
TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}]+|[^\p{{L}}\p{{M}}\p{{N}}{WHITESPACE_CLASS}]"

# The 13a BLEU tokenizer (mteval-v13a): pad the text with spaces, then apply these four rewrites in
# order and split on white space. Pattern, replacement pairs in Java regular-expression syntax.
BLEU_13A_RULES = [
    (r"([{-~\[-` -&(-+:-@/])", " $1 "),
    (r"([^0-9])([.,])", "$1 $2 "),
    (r"([.,])([^0-9])", " $1 $2"),
    (r"([0-9])(-)", "$1 $2 "),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space of every kind; inner spaces stay. NULL stays NULL."""
    return F.regexp_replace(_col(c), STRIP_PATTERN, "")


def tokenize(c) -> Column:
    """Word and punctuation tokens of a text, case kept; NULL text gives NULL."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def bleu_tokens(c) -> Column:
    """13a tokens of a text, as BLEU counts them. NULL is read as the empty text."""
    text = F.coalesce(_col(c), F.lit(""))
    text = F.regexp_replace(text, "<skipped>", "")
    text = F.regexp_replace(text, "-\n", "")
    text = F.regexp_replace(text, "\n", " ")
    text = F.replace(text, F.lit("&quot;"), F.lit('"'))
    text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    text = F.replace(text, F.lit("&lt;"), F.lit("<"))
    text = F.replace(text, F.lit("&gt;"), F.lit(">"))
    text = F.concat(F.lit(" "), text, F.lit(" "))
    for pattern, replacement in BLEU_13A_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    parts = F.split(strip(text), rf"[{WHITESPACE_CLASS}]+")
    return F.filter(parts, lambda t: F.length(t) > 0)


#: A decimal number; casts alone would also take forms such as 2d or 0x1p1.
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_label(c, allowed=(0, 1, 2)) -> Column:
    """A label stored as text: trimmed, read as a number, kept only when it is one of ``allowed``.

    '2.0', ' 2 ' and '2' give 2; 'n/a', '2.5' and NULL give NULL.
    """
    text = strip(c)
    value = F.when(text.rlike(DECIMAL), text.try_cast("double"))
    ok = value.isin([float(a) for a in allowed]) & ~F.isnan(value)
    return F.when(ok, value.cast("long"))


def file_name(path) -> Column:
    """The last segment of a slash-separated path."""
    return F.substring_index(_col(path), "/", -1)


def dashed_fields(path, fields: list[str], suffix: str = ".wav") -> Column:
    """A struct of the two-digit dash-separated fields of a file name, as ints, named by ``fields``.

    '03-01-06-01-02-01-12.wav' with seven field names gives (3, 1, 6, 1, 2, 1, 12). Every field is
    NULL when the name does not have exactly that shape.
    """
    pattern = "^" + "-".join(["(\\d{2})"] * len(fields)) + suffix.replace(".", "\\.") + "$"
    name = file_name(path)
    ok = name.rlike(pattern)
    return F.struct(
        *[F.when(ok, F.regexp_extract(name, pattern, i + 1).cast("int")).alias(f) for i, f in enumerate(fields)]
    )
