"""Text normalisation expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_trim(c: Column | str) -> Column:
    """Trimmed, lower-cased text; an empty result becomes NULL."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def upper_trim(c: Column | str) -> Column:
    """Trimmed, upper-cased text; an empty result becomes NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def trim_or_null(c: Column | str) -> Column:
    """Trimmed text; an empty result becomes NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def column_name(title: str) -> str:
    """A column title as a name: trimmed, lower-cased, with ``_`` for each run of blanks."""
    return "_".join(title.lower().split())


def normalize_delimited(c: Column | str, sep: str = "|") -> Column:
    """Remove blanks around each delimiter and leading/trailing delimiters."""
    esc = re.escape(sep)
    out = F.regexp_replace(_col(c), rf"\s*{esc}\s*", sep)
    out = F.regexp_replace(out, rf"^{esc}+|{esc}+$", "")
    return F.nullif(F.trim(out), F.lit(""))


# A plain decimal number after thousands separators and blanks are removed.
_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_amount(c: Column | str) -> Column:
    """Parse money text such as ' 1,750,000 ' to double.

    Thousands commas and blanks are dropped; placeholders like ' - ', the empty
    string, 'nan' or '1d' do not match the number pattern and give NULL (a plain
    cast would read 'nan' as NaN and '1d' as 1.0).
    """
    cleaned = F.regexp_replace(_col(c), r"[,\s]", "")
    return F.when(cleaned.rlike(_NUMBER), cleaned.try_cast("double"))


def ordinal_code(c: Column | str, levels: list[str]) -> Column:
    """Position (from 0) of the trimmed, lower-cased value in ordered ``levels``; unknown or missing gives NULL.

    Levels are matched after the same trimming and lower-casing, so the codes
    follow the order given and can feed rank statistics.
    """
    wanted = F.array(*[F.lit(level.strip().lower()) for level in levels])
    pos = F.array_position(wanted, F.lower(F.trim(_col(c))))
    return F.when(pos > 0, (pos - 1).cast("int"))
