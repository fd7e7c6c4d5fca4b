"""Search tokenization. Tokens are lowercased runs of letters and numbers, with Latin accents removed.

No stemming or stop word removal is applied. Stored text is tokenized in the JVM by :func:`tokens`;
:func:`tokenize_string` applies the same pattern and folding table to short search queries in Python.
"""

import string
import unicodedata
from collections.abc import Iterable

import regex
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    split,
    transform,
    translate,
    when,
)

_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))
_ACCENT = f"[{_ACCENTS[0]}-{_ACCENTS[-1]}]"
_CHARACTER = r"[\p{L}\p{N}\p{Co}]"

# A combining accent continues a token only after a Latin letter. Possessive quantifiers prevent
# Java's regex engine from recursing, so long tokens cannot overflow the stack.
TOKEN_PATTERN = (
    rf"{_CHARACTER}++(?:{_ACCENT}(?<=\p{{IsLatin}}.){_ACCENT}*+{_CHARACTER}*+)*+"
)


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin letter to its lowercase base letter.

    Uppercase ASCII letters are included so that lowercasing ``I`` does not depend on the JVM locale.
    """
    base_letters = dict(zip(string.ascii_uppercase, string.ascii_lowercase))
    for letter in map(chr, range(ord("À"), ord("\N{ANGSTROM SIGN}") + 1)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks and unicodedata.name(base, "").startswith("LATIN"):
            base_letters[letter] = base.lower()
    return base_letters


_BASE_LETTER_MAP = _build_base_letter_map()
_FOLD_FROM = "".join(_BASE_LETTER_MAP)
_FOLD_TO = "".join(_BASE_LETTER_MAP.values())
_FOLDING_TABLE = str.maketrans(_FOLD_FROM, _FOLD_TO, _ACCENTS)

# Unicode ranges covering every non-ASCII character that folds to an ASCII letter.
_LATIN_VARIANTS = r"\u00C0-\u024F\u1E00-\u1EFF\u212A-\u212B"
_SIGNIFICANT_LETTERS = 16


def extract_raw_tokens(text: Column) -> Column:
    """Extract the tokens of ``text`` without normalizing them. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)


def extract_separators(text: Column) -> Column:
    """Return the separator before each token in ``text``, plus the trailing text after the last token."""
    return split(text, TOKEN_PATTERN, -1)


def fold(token: Column) -> Column:
    """Lowercase a raw token and strip its Latin accents. ASCII tokens skip the expensive accent lookup."""
    is_ascii = octet_length(token) == length(token)
    return lower(
        when(is_ascii, token).otherwise(
            translate(token, _FOLD_FROM + _ACCENTS, _FOLD_TO)
        )
    )


def tokens(text: Column) -> Column:
    """Return the normalized tokens of ``text`` in order, including duplicates. Null text yields an empty array."""
    return transform(extract_raw_tokens(text), fold)


def tokenize_string(text: str) -> tuple[str, ...]:
    """Split a Python string into normalized search tokens."""
    return tuple(
        token.translate(_FOLDING_TABLE).lower()
        for token in regex.findall(TOKEN_PATTERN, text)
    )


def may_hold(text: Column, prefixes: Iterable[str]) -> Column:
    """Check whether ``text`` may contain a token that starts with any of ``prefixes``.

    This prefilter is much cheaper than tokenizing. It can return false positives but never false negatives.
    """

    def build_char_pattern(char: str) -> str:
        if not char.isascii():
            return rf"[^\x00-\x7F{_ACCENTS[0]}-{_ACCENTS[-1]}]"
        return (
            f"[{char}{char.upper()}{_LATIN_VARIANTS}]"
            if char.isalpha()
            else regex.escape(char)
        )

    return text.rlike(
        "|".join(
            f"{_ACCENT}*+".join(map(build_char_pattern, p[:_SIGNIFICANT_LETTERS]))
            for p in prefixes
        )
    )
