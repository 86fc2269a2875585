"""Normalisation of free-text codes typed by operators and sent by controllers."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text without leading or trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def code_upper(c: Column | str) -> Column:
    """A code trimmed and upper-cased (states, reason codes, kinds, statuses); NULL stays NULL."""
    return F.upper(trimmed(c))


def signal_name(c: Column | str) -> Column:
    """A sensor signal name trimmed and lower-cased."""
    return F.lower(trimmed(c))


def family_label(c: Column | str) -> Column:
    """A product family trimmed, with only its first letter upper-case ('BRACKET ' -> 'Bracket')."""
    t = trimmed(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substr(t, F.lit(2))))


def _canonical(text: str | None) -> str | None:
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text)
    return re.sub(r"[\s\-]", "", folded).upper()


@F.pandas_udf(StringType())
def canonical_reason_text(texts: pd.Series) -> pd.Series:
    """NFKC-fold a typed reason, drop white space and hyphens and upper-case it.

    Full-width letters and digits become ASCII, so 'ｓｒ－０７', 'sr 07' and
    'SR-07' all give 'SR07'.  Spark has no Unicode normalisation function, so
    this runs as a vectorised pandas UDF; callers apply it to distinct texts
    only and join the result back.
    """
    return texts.map(_canonical)
