"""Text helpers: decimal formatting, list splitting and name normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def plain_decimal(c: Column) -> Column:
    """Plain decimal text without trailing fractional zeros; whole numbers have no point.

    Decimal-to-string casts never use an exponent, so stripping zeros after
    the point is all that is left to do.  NULL stays NULL.
    """
    s = c.cast("decimal(38,16)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def split_items(text: Column, sep: str = ",") -> Column:
    """Array of trimmed, non-empty items of a separated list (duplicates kept)."""
    parts = F.split(text, _regex_quote(sep))
    return F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != F.lit(""))


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def is_integer_text(c: Column) -> Column:
    """Decimal digits with an optional leading minus that fit in 64 bits."""
    return c.rlike(r"^-?[0-9]+$") & c.try_cast("bigint").isNotNull()


def collapse_spaces(c: Column) -> Column:
    """Trimmed text with every inner run of white space made a single space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


@pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC normal form (composed characters), NULL kept."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t) if isinstance(t, str) else None)


def name_key(c: Column) -> Column:
    """Comparable form of a person's name: NFC, trimmed, single spaces, lower case."""
    return F.lower(collapse_spaces(nfc(c)))


def normalized_tax_number(c: Column) -> Column:
    """Tax number without white space and apostrophes; NULL unless exactly 12 digits."""
    cleaned = F.regexp_replace(c, r"[\s']", "")
    return F.when(cleaned.rlike(r"^[0-9]{12}$"), cleaned)


# Latin spellings of the Cyrillic letters; the hard and soft signs have none.
LATIN = {
    "а": "a", "б": "b", "в": "v", "г": "g", "д": "d", "е": "e", "ё": "e", "ж": "zh", "з": "z", "и": "i", "й": "y", "к": "k",
    "л": "l", "м": "m", "н": "n", "о": "o", "п": "p", "р": "r", "с": "s", "т": "t", "у": "u", "ф": "f", "х": "kh", "ц": "ts",
    "ч": "ch", "ш": "sh", "щ": "shch", "ъ": "", "ы": "y", "ь": "", "э": "e", "ю": "yu", "я": "ya",
}


def spelling_key(name: Column) -> Column:
    """A normalised name in Latin letters, without marks that transliterations differ in.

    Words are sorted, j and y count as i, kh as h, and a repeated letter as one.
    """
    short = {k: v for k, v in LATIN.items() if len(v) < 2}
    letters = sorted(short, key=lambda k: not short[k])
    out = F.translate(name, "".join(letters), "".join(short[k] for k in letters))
    for cyrillic, latin in LATIN.items():
        if len(latin) > 1:
            out = F.replace(out, F.lit(cyrillic), F.lit(latin))
    out = F.translate(F.replace(out, F.lit("kh"), F.lit("h")), "jy", "ii")
    out = F.regexp_replace(F.regexp_replace(out, r"[^\p{L} ]", ""), r"(\p{L})\1+", "$1")
    return F.array_join(F.array_sort(F.split(out, " ")), " ")


def one_letter_less(text: Column) -> Column:
    """The text and every text that is left when one of its characters is dropped.

    Texts that differ in one letter, or in two that changed places, share one of them.
    """
    cut = F.transform(F.sequence(F.lit(1), F.char_length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))
    return F.array_distinct(F.concat(F.array(text), cut))
