"""Text helpers: ASCII-only case folding and the plant's phrase matching rule.

Names in the plant's tables carry umlauts, decomposed (NFD) characters, blanks and
stray ``%`` or ``_``.  Searches follow the rule of the original SQLite tools:
``lower(text) LIKE '%phrase%'`` where only the ASCII letters A-Z are folded, ``%``
and ``_`` in the phrase stay wildcards and a backslash is an ordinary character.
Spark's ``lower`` folds every script and its LIKE treats a backslash as an escape,
so both differences are handled here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 26 ASCII capitals and their lower-case forms; no other character is folded.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def ascii_fold(col: Column | str) -> Column:
    """Fold A-Z to a-z and leave every other character untouched."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(c, _UPPER, _LOWER)


def fold_text(value: str) -> str:
    """Python-side twin of :func:`ascii_fold` for literal phrases."""
    return value.translate(str.maketrans(_UPPER, _LOWER))


def phrase_match(text: Column | str, phrase: Column | str, text_folded: bool = False) -> Column:
    """True when ``text`` contains ``phrase`` under the ASCII-folded LIKE rule.

    ``phrase`` may be a Python string (compiled once, and reduced to a plain
    substring test when it holds no wildcard) or a column, for joins of many
    phrases against many texts.  With ``text_folded`` the text column already went
    through :func:`ascii_fold`, so a join folds each long text once instead of once
    per phrase.  A null text or phrase gives null.
    """
    if text_folded:
        folded_text = F.col(text) if isinstance(text, str) else text
    else:
        folded_text = ascii_fold(text)
    if isinstance(phrase, str):
        p = fold_text(phrase)
        if not any(ch in p for ch in "%_\\"):
            return folded_text.contains(p)
        pattern = "%" + p.replace("\\", "\\\\") + "%"
        return F.like(folded_text, F.lit(pattern))
    folded_phrase = ascii_fold(phrase)
    pattern = F.concat(F.lit("%"), F.regexp_replace(folded_phrase, r"\\", r"\\\\"), F.lit("%"))
    return F.when(folded_phrase.rlike(r"[%_\\]"), F.like(folded_text, pattern)).otherwise(
        folded_text.contains(folded_phrase)
    )


def shorten(col: Column | str, max_chars: int = 20, keep: int = 18) -> Column:
    """Names longer than ``max_chars`` become their first ``keep`` characters and '…'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) > max_chars, F.concat(F.substring(c, 1, keep), F.lit("…"))).otherwise(c)


def tidy_label(col: Column | str) -> Column:
    """A short label in lower case and composed Unicode, without outer white space.

    Characters are composed by the ICU library that comes with Spark; apply it after grouping
    by the raw labels, when few rows are left.
    """
    c = F.col(col) if isinstance(col, str) else col
    composed = F.when(c.isNotNull(), F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)))
    return F.trim(F.lower(composed), F.lit(_BLANKS))
