"""Text-to-value expressions: strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction; nothing else.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def parse_plain_number(col, trim: bool = False) -> Column:
    """The text as a double when it is a plain decimal number, else NULL.

    Unlike a bare cast, this rejects forms such as ``NaN``, ``1.5f``, ``2d``, ``1_000`` and ``<5``.
    """
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))
