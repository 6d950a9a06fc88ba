"""Text cleaning: trimming, case folding, null tokens and category maps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spellings that mean "no value" once a code is trimmed and upper-cased.
NULL_TOKENS = ("", "NAN", "NONE", "NULL")

# Every character that Unicode counts as white space, tabs and no-break spaces included; plain trim() strips only the ASCII
# space.  Trimming by a list of characters takes a fraction of the time of a regular expression.
_SPACES = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space and upper-case."""
    return F.upper(F.btrim(_col(c), F.lit(_SPACES)))


def nullify_tokens(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Turn any of ``tokens`` (compared exactly) into NULL."""
    col = _col(c)
    return F.when(~col.isin(list(tokens)), col)


def clean_code(c: str | Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trim, upper-case and null out placeholder tokens: ``' none '`` -> NULL."""
    return nullify_tokens(normalize_text(c), tokens)


def map_categories(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map spellings to canonical values; anything else, NULL included, is ``default``."""
    pairs = []
    for key, value in mapping.items():
        pairs.extend([F.lit(key), F.lit(value)])
    lookup = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def repair_characters(c: str | Column, wrong: str, right: str) -> Column:
    """Replace every character of ``wrong`` by the one at the same place in ``right``."""
    return F.translate(_col(c), wrong, right)


def default_blank_code(c: str | Column, code: str) -> Column:
    """A NULL or empty code becomes ``code``; nothing is trimmed, so ``' '`` stays."""
    col = _col(c)
    return F.when(col.isNull() | (col == F.lit("")), F.lit(code)).otherwise(col)
