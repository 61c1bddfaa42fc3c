"""String helpers that reproduce line splitting and field validation rules.

``split_dropping_trailing`` follows the splitting rule of the original jobs,
which used a plain string split without a limit: the input is cut at every
separator, trailing empty fields are dropped, an empty input yields one empty
field, and an input made only of separators yields no field at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest epoch second accepted in a text feed: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799


def split_dropping_trailing(line: Column, sep: str) -> Column:
    """Split ``line`` at every occurrence of the single character ``sep``.

    Trailing empty fields are removed; ``""`` gives ``[""]``; a line made only
    of ``sep`` gives ``[]``.  Null stays null.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    esc = re.escape(sep)
    body = F.regexp_replace(line, f"(?:{esc})+\\z", "")
    return (
        F.when(line.isNull(), F.lit(None))
        .when((line != F.lit("")) & (body == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(body, esc, -1))
    )


def is_epoch_seconds(field: Column) -> Column:
    """True when ``field`` is only ASCII digits with value at most ``MAX_EPOCH_SECONDS``.

    Leading zeros are allowed; signs, spaces, carriage returns and letters are not.
    """
    digits = field.rlike("^[0-9]+\\z")
    stripped = F.regexp_replace(field, "^0+", "")
    value = F.when(stripped == F.lit(""), F.lit(0)).otherwise(stripped.try_cast("long"))
    ok = digits & (F.length(stripped) <= F.lit(12)) & (value <= F.lit(MAX_EPOCH_SECONDS))
    return F.coalesce(ok, F.lit(False))


def epoch_seconds_ts(field: Column) -> Column:
    """Timestamp of a validated epoch-seconds field (see ``is_epoch_seconds``)."""
    stripped = F.regexp_replace(field, "^0+", "")
    secs = F.when(stripped == F.lit(""), F.lit(0)).otherwise(stripped.try_cast("long"))
    return F.timestamp_seconds(secs)
