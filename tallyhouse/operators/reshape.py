"""Wide-to-long reshaping and schema conformance."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_measures(
    measures: Sequence[str], id_name: str = "case_id", value_name: str = "total", detail_name: str | None = None
) -> Column:
    """A generator turning the measure columns of one row into one row per measure.

    Emits (id, value) or (id, detail name, value); ids are 1-based positions in
    ``measures``, values are cast to 64-bit and nulls are kept.
    """
    args: list[Column] = []
    for i, m in enumerate(measures, start=1):
        args.append(F.lit(i).cast("int"))
        if detail_name is not None:
            args.append(F.lit(m))
        args.append(F.col(m).cast("bigint"))
    names = [id_name] + ([detail_name] if detail_name is not None else []) + [value_name]
    return F.stack(F.lit(len(measures)), *args).alias(*names)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str = "status_detail", value: str = "total") -> DataFrame:
    """Wide to long over ``values`` (cast to 64-bit, nulls kept): ids, ``name``, ``value``."""
    return df.unpivot(list(ids), [F.col(v).cast("bigint").alias(v) for v in values], name, value)


def unpivot_measures(df: DataFrame, ids: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One output row per input row and measure: ids, status_detail, case_id, total (nulls kept)."""
    return df.select(*ids, stack_measures(measures, detail_name="status_detail")).select(
        *ids, "status_detail", "case_id", "total"
    )


def conform(df: DataFrame, mapping: Mapping[str, str], ddl: str) -> DataFrame:
    """Bind source columns to target columns by name and cast them to the target types.

    ``mapping`` maps target column to source column; ``ddl`` lists the target
    columns in order (``"id bigint, name string"``).
    """
    out = []
    for part in ddl.split(","):
        name, typ = part.strip().split(" ", 1)
        out.append(F.col(mapping.get(name, name)).cast(typ).alias(name))
    return df.select(*out)
