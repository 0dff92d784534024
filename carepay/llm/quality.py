"""Line-first quality cleaning, in built-in functions only.

Rules look at each line of a document by itself. Lines that fail are removed,
and a document that loses too much of its text that way is rejected, as is one
that is too short or repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Last characters of a line of prose.
LINE_ENDS = ".!?:;,…\"'”’»)]。！？"
#: Phrases that mark site furniture, compared with the lower-cased line.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "use cookies",
    "enable javascript", "lorem ipsum", "subscribe to our newsletter", "sign up for our newsletter",
    "click here to", "powered by", "follow us on",
)


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "")


def repeated_window_words(tokens: Column, size: int) -> Column:
    """Number of words inside a window of ``size`` words that occurs at least twice.

    Windows are compared by 64-bit hash. Texts without a repeated window, nearly
    all of them, stop at a distinct count. For the others the windows are sorted
    by hash, equal neighbours give the places of repeated windows, and the union
    of their spans is summed from the gaps between places: n log n, so a text of
    millions of words is no special case.
    """
    starts = F.sequence(F.lit(1), F.size(tokens) - F.lit(size - 1))
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(tokens, i, F.lit(size))))

    def places(ordered: Column) -> Column:
        same = lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"])
        return F.sort_array(F.transform(F.filter(ordered, same), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(size), F.coalesce(F.get(at, i + 1) - p, F.lit(size))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        spans = bound(bound(ordered, places), covered)
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(spans)

    return F.when(F.size(tokens) > size, bound(hashes, count)).otherwise(F.lit(0).cast("long"))


def line_fails(line: Column) -> Column:
    """True for a line that is no prose: a list of links or cells, markup noise, or site furniture.

    * navigation: at least three ``|``, ``»`` or ``•`` separators, one to every 40 characters or more;
    * punctuation: over a fifth of the characters are symbols, or a line of 200 characters
      or more ends without a closing mark and has none inside;
    * boilerplate: a line under 300 characters holds one of the known phrases.
    """
    length = F.length(line)
    separators = length - F.length(F.translate(line, "|»•", ""))
    symbols = length - F.length(F.translate(line, SYMBOLS, ""))
    unpunctuated = (length >= 200) & (F.length(F.translate(line, LINE_ENDS, "")) == length)
    phrase = (length < 300) & F.lower(line).rlike("|".join(BOILERPLATE))
    return ((separators >= 3) & (separators * 40 >= length)) | (symbols * 5 > length) | unpunctuated | phrase


def clean_lines(
    docs: DataFrame,
    text: str = "text",
    window: int = 8,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    max_removed_percent: int = 50,
) -> DataFrame:
    """Adds the measures, the verdict and the text that is left to every row.

    ``clean_text`` has the lines that pass, in order; ``removed_chars`` counts the
    characters of lines that fail. ``base_failed`` marks documents of under
    ``min_words`` words, or with over ``max_repeat_percent`` percent of their words
    in repeated windows; ``kept`` is false for them and for documents whose failing
    lines hold over ``max_removed_percent`` percent of the characters.

    A null text counts as empty: all measures are 0 and it is not kept. Columns of
    the input stay, except one that has the name of an added column.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    length_without = lambda chars: F.length(F.translate(body, chars, ""))
    measured = docs.withColumns({
        "_words": words(body),
        "_lines": F.filter(F.split(body, "\n"), lambda x: F.length(F.translate(x, BLANKS, "")) > 0),
        "word_chars": length_without(BLANKS).cast("long"),
        "n_symbols": (F.length(body) - length_without(SYMBOLS)).cast("long"),
    })
    judged = measured.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_window_words(F.col("_words"), window),
        "_good": F.filter("_lines", lambda x: ~line_fails(x)),
    }).drop("_words")
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, x: n + F.length(x))
    summed = judged.withColumns({
        "clean_text": F.array_join("_good", "\n"),
        "_all": chars(F.col("_lines")),
        "removed_chars": chars(F.col("_lines")) - chars(F.col("_good")),
        "base_failed": (F.col("n_words") < min_words)
        | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent),
    })
    kept = ~F.col("base_failed") & (F.col("removed_chars") * 100 <= F.col("_all") * max_removed_percent)
    return summed.withColumn("kept", kept).drop("_lines", "_good", "_all")
