"""String helpers used by the status dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_once(c: Column | str, sep: str = "_") -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before, text after).  The second part is null without a separator."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.split(c, F.lit(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def concat_strings(*cols: Column | str, sep: str = "_") -> Column:
    """Join strings with ``sep``; any null part makes the result null (unlike ``concat_ws``)."""
    pieces: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*pieces)
