"""Text clean-up for free-typed names and review texts.

Accent removal runs inside the JVM: a ``translate`` table maps every
precomposed letter with diacritics to its base letter, and combining
marks (decomposed input) are deleted by a regular expression.  The table is
derived from the Unicode database at import time.  Unicode NFC composition has
no built-in Spark function, so :func:`nfc` is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import functools
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Precomposed letters of all scripts that are one other letter plus marks, and those letters."""
    src, dst = [], []
    for code in range(0x00C0, 0x10000):
        ch = chr(code)
        base = [c for c in unicodedata.normalize("NFD", ch) if not unicodedata.category(c).startswith("M")]
        if ch.isalpha() and len(base) == 1 and base != [ch]:
            src.append(ch)
            dst += base
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _nfc_batch(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


@functools.cache
def _nfc_udf():
    return F.pandas_udf(_nfc_batch, "string")


def nfc(c) -> Column:
    """Unicode NFC composition of a string column (NULL stays NULL)."""
    return _nfc_udf()(_col(c))


def strip_accents(c) -> Column:
    """Remove diacritics from letters of any script, composed or decomposed."""
    return F.translate(F.regexp_replace(_col(c), r"\p{M}+", ""), ACCENTED, UNACCENTED)


def squeeze_spaces(c) -> Column:
    """Trim white space, no-break spaces included, and collapse inner runs of it to one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"(?U)\s+", " "), r"^ | $", "")


def fold_name(c) -> Column:
    """Accent-, case- and padding-insensitive form of a name."""
    return squeeze_spaces(F.lower(strip_accents(_col(c))))


def canonical_city(c) -> Column:
    """Folded city name with any ``/ state`` suffix removed."""
    return squeeze_spaces(F.regexp_replace(fold_name(c), "/.*$", ""))


def tidy_state(c) -> Column:
    """State code trimmed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def words(c) -> Column:
    """Array of words of a text: NFC, lower case, maximal runs of letters."""
    text = F.lower(nfc(_col(c)))
    return F.filter(F.split(text, r"[^\p{L}]+"), lambda w: F.length(w) > 0)
