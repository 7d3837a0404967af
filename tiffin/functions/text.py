"""Text matching. In a pattern, `%` matches any sequence of characters and `_` exactly one; all else is literal."""

from __future__ import annotations

from unicodedata import decomposition, normalize

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_pattern(text: str, pattern: str) -> Column:
    """Return whether `pattern` occurs anywhere in `text`.

    Equivalent to SQL's `LIKE '%pattern%'` without an escape character. Each segment between two `%` is matched in an
    atomic group, so a wildcard-heavy pattern cannot stall a task through catastrophic backtracking on long text.
    """
    escaped = rf"regexp_replace({pattern}, r'[\\^$.|?*+()\[\]{{}}]', r'\\$0')"
    regex = rf"concat(r'(?s)\A(?>.*?', replace(replace({escaped}, '_', '.'), '%', ')(?>.*?'), ')')"
    has_wildcard = f"contains({pattern}, '%') or contains({pattern}, '_')"
    return F.expr(
        f"if({has_wildcard}, regexp_like({text}, {regex}), contains({text}, {pattern}))"
    )


def char_ngrams(text: str) -> Column:
    """Return the distinct character trigrams and unigrams of `text`, plus the empty string."""
    ngram_arrays = f"regexp_extract_all({text}, '(?s)(?=(...))'), regexp_extract_all({text}, '(?s)(.)'), array('')"
    return F.expr(f"array_distinct(concat({ngram_arrays}))")


def required_ngram(pattern: str) -> Column:
    """Return the longest n-gram guaranteed to be in the `char_ngrams` of any text that contains `pattern`."""
    return F.expr(
        f"coalesce(regexp_substr({pattern}, '[^%_]{{3}}'), regexp_substr({pattern}, '[^%_]'), '')"
    )


def normalise_text(text: str) -> Column:
    """Lowercase `text`, then collapse and trim whitespace. Returns null if the result is empty."""
    return F.expr(
        rf"nullif(trim(regexp_replace(lower({text}), r'[ \t\r\n]+', ' ')), '')"
    )


def normalise_words(text: str) -> Column:
    """Lowercase `text`, strip Latin accents and punctuation, and separate words with single spaces."""
    accented = [
        letter
        for letter in map(chr, range(0xE0, 0x180))
        if letter.islower() and decomposition(letter)
    ]
    base_letters = "".join(normalize("NFKD", letter)[0] for letter in accented)
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), "".join(accented), base_letters),
        r"[\u0300-\u036f]",
        "",
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{M}\p{N}_]+", " "))


def word_spans(words: str) -> Column:
    """Return `(span, start, width)` for each word unigram and bigram in space-separated `words`."""
    patterns_by_width = {1: r"(\S+)", 2: r"(?<!\S)(?=(\S+ \S+))"}
    spans = (
        f"transform(regexp_extract_all({words}, r'{pattern}'), (span, start) -> struct(span, start, {width} as width))"
        for width, pattern in patterns_by_width.items()
    )
    return F.expr(f"concat({', '.join(spans)})")
