"""Column expressions that clean and tokenise text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quirelab.functions.arrays import bind_once

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java's \w and \s are ASCII only, so use explicit Unicode classes.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_SYMBOL = r"[^\p{L}\p{N}_\p{IsWhite_Space}]"

TOKEN_PATTERNS = {
    "words": f"{_WORD_CHARACTER}+",
    "long_words": f"{_WORD_CHARACTER}{{2,}}",
    "pieces": r"\P{IsWhite_Space}+",
    "words_and_symbols": f"{_WORD_CHARACTER}+|{_SYMBOL}",
}


def join_lines(lines: Column | str) -> Column:
    """Join lines with a single space. Blank lines produce consecutive spaces."""
    return F.array_join(lines, " ")


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_and_strip(text: Column, separator: str) -> Column:
    """Split on a regex, strip each part and drop empty ones. Null text gives an empty array."""
    parts = F.transform(F.split(F.coalesce(text, F.lit("")), separator), strip)
    return F.array_remove(parts, "")


def tokenize(text: Column, mode: str = "words", lower: bool = True) -> Column:
    """Split text into tokens, preserving order. ``mode`` is a key of ``TOKEN_PATTERNS``.

    Tokens are extracted before lowercasing, because lowercasing can add combining marks. Whitespace splitting
    is unaffected by this, so in ``pieces`` mode the whole text is lowercased first.
    """
    if lower and mode == "pieces":
        return tokenize(F.lower(text), mode, lower=False)
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERNS[mode]), 0)
    return F.transform(tokens, lambda token: F.lower(token)) if lower else tokens


def replace_punctuation(text: Column, replacement: str = " ") -> Column:
    """Replace each of the 32 ASCII punctuation characters with ``replacement``."""
    return F.regexp_replace(text, r"\p{Punct}", replacement)


def remove_symbols(text: Column) -> Column:
    """Remove everything except word characters and whitespace."""
    return F.regexp_replace(text, _SYMBOL, "")


def ngrams(tokens: Column, n: int) -> Column:
    """Return all n-grams of ``tokens`` as space-joined strings."""
    if n == 1:
        return tokens

    def build_ngrams(words: Column) -> Column:
        first_words = F.slice(words, 1, F.greatest(F.size(words) - n + 1, F.lit(0)))
        return F.transform(
            first_words,
            lambda word, i: F.concat_ws(
                " ", word, *(F.get(words, i + k) for k in range(1, n))
            ),
        )

    return bind_once(tokens, build_ngrams)


def split_sentences(text: Column) -> Column:
    """Split text into stripped sentences. A sentence ends at ``.``, ``!`` or ``?`` followed by whitespace."""
    return F.array_remove(F.split(strip(text), r"(?<=[.!?])\p{IsWhite_Space}+"), "")
