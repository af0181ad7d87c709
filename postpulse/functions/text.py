"""Post-text cleaning, topic assignment and the default lexicon score.

Every function returns a native Spark expression, so cleaning and scoring stay
inside whole-stage code generation and never cross into Python workers.

Whitespace follows Python's Unicode definition (``NOT_SPACE`` below), and word
characters are Unicode letters, numbers and ``_``. Java's ASCII ``\\s``/``\\w``
would give different results on non-ASCII text, so the classes are spelled out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One non-whitespace character: not U+0009-U+000D, U+001C-U+001F, U+0085 or a
# Unicode separator (Zs, Zl, Zp).
NOT_SPACE = r"[^\x09-\x0D\x1C-\x1F\x85\p{Z}]"

URL_PATTERN = r"https?://" + NOT_SPACE + "+"
# Emoji and every code point from U+24C2 upward (this takes CJK and Hangul too),
# plus the joiner U+200D and three symbols below U+24C2.
EMOJI_PATTERN = r"[\x{200D}\x{231A}\x{23CF}\x{23E9}\x{24C2}-\x{10FFFF}]+"
MENTION_PATTERN = "@" + NOT_SPACE + "+"
AMP_PATTERN = "&amp" + NOT_SPACE + "+"
NON_WORD_PATTERN = r"[^\p{L}\p{N}_]+"

# Topic keyword lists as the scoring job runs them: "ukrainiankyiv" is one
# word because a comma is missing between "ukrainian" and "kyiv".
UKRAINE_WORDS = ("ukraine", "kiev", "ukranian", "ukrainiankyiv", "zelensky")
RUSSIA_WORDS = ("russia", "putin")
# The same lists with the missing comma restored.
UKRAINE_WORDS_CORRECTED = ("ukraine", "kiev", "ukranian", "ukrainian", "kyiv", "zelensky")

# Default sentiment lexicon.
POSITIVE_WORDS = ("good", "peace")
NEGATIVE_WORDS = ("bad", "worthless", "idiot", "stupid")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(c: Column | str) -> Column:
    """Delete ``http://`` or ``https://`` and the non-whitespace run after it."""
    return F.regexp_replace(_col(c), URL_PATTERN, "")


def strip_emoji(c: Column | str) -> Column:
    """Delete emoji and every code point at or above U+24C2."""
    return F.regexp_replace(_col(c), EMOJI_PATTERN, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete ``@`` and the non-whitespace run after it."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, "")


def strip_amp(c: Column | str) -> Column:
    """Delete ``&amp`` and the non-whitespace run after it."""
    return F.regexp_replace(_col(c), AMP_PATTERN, "")


def normalize_text(c: Column | str) -> Column:
    """Collapse each run of non-word characters to one space, then lowercase."""
    return F.lower(F.regexp_replace(_col(c), NON_WORD_PATTERN, " "))


def clean_text(c: Column | str) -> Column:
    """Links, emoji, mentions and escaped ampersands removed, punctuation
    collapsed, lower case. The steps run in this order; NULL stays NULL."""
    return normalize_text(strip_amp(strip_mentions(strip_emoji(strip_urls(c)))))


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        term = text.contains(F.lit(w))
        cond = term if cond is None else (cond | term)
    return cond if cond is not None else F.lit(False)


def assign_topic(
    text: Column | str,
    ukraine_words: Sequence[str] = UKRAINE_WORDS,
    russia_words: Sequence[str] = RUSSIA_WORDS,
) -> Column:
    """1 when only the first list occurs in ``text`` (substring match), 2 when
    only the second does, else 0. NULL text gives 0."""
    t = _col(text)
    a = F.coalesce(_contains_any(t, ukraine_words), F.lit(False))
    b = F.coalesce(_contains_any(t, russia_words), F.lit(False))
    return F.when(a & ~b, F.lit(1)).when(b & ~a, F.lit(2)).otherwise(F.lit(0)).cast("int")


def count_pieces_in(text: Column | str, words: Sequence[str]) -> Column:
    """Pieces of ``text`` split on single spaces that equal one of ``words``."""
    pieces = F.split(_col(text), " ")
    hits = F.filter(pieces, lambda x: x.isin(*words))
    return F.coalesce(F.size(hits), F.lit(0)).cast("int")


def lexicon_score(
    text: Column | str,
    positive: Sequence[str] = POSITIVE_WORDS,
    negative: Sequence[str] = NEGATIVE_WORDS,
) -> Column:
    """``(p + 1) / (p + n + 2)``: 0.5 without hits, higher is more positive."""
    p = count_pieces_in(text, positive)
    n = count_pieces_in(text, negative)
    return (p + F.lit(1)) / (p + n + F.lit(2))


def space_count(c: Column | str) -> Column:
    """Number of U+0020 characters; NULL for NULL text."""
    s = _col(c)
    return F.length(s) - F.length(F.replace(s, F.lit(" "), F.lit("")))
