"""Text expressions for messages and payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(c: Column | str) -> Column:
    """A double as the shortest decimal text that reads back to it.

    Small numbers are written out (``0.0005``); from 1E7 up the exponent form stays (``1.0E7``).
    """
    text = (F.col(c) if isinstance(c, str) else c).cast("string")
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E-(\d+)$", k) for k in (1, 2, 3, 4))
    zeros = F.repeat(F.lit("0"), exponent.try_cast("int") - 1)
    return F.when(text.contains("E-"), F.concat(sign, F.lit("0."), zeros, first, F.when(rest == "0", "").otherwise(rest))).otherwise(text)
