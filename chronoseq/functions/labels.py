"""Human-readable token labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _rounded(c: Column, digits: int) -> Column:
    # Round through a decimal so that the printed text does not depend on binary float edges.
    return F.round(c.cast("decimal(28,6)"), digits).cast("string")


def bin_label(tile, lo, hi, name=None, digits: int = 1) -> Column:
    """``"<tile> <lo>-<hi>"``, or ``"<tile>: <name> <lo>-<hi>"`` when a name is given."""
    t = F.col(tile) if isinstance(tile, str) else tile
    lo = F.col(lo) if isinstance(lo, str) else lo
    hi = F.col(hi) if isinstance(hi, str) else hi
    body = F.concat_ws("-", F.coalesce(_rounded(lo, digits), F.lit("NULL")),
                       F.coalesce(_rounded(hi, digits), F.lit("NULL")))
    if name is None:
        return F.concat_ws(" ", t.cast("string"), body)
    n = F.col(name) if isinstance(name, str) else name
    return F.concat(t.cast("string"), F.lit(": "), n, F.lit(" "), body)
