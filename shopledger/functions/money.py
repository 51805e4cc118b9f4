"""Exact decimal money, quantity and percentage types, and output clean-up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
PCT = T.DecimalType(9, 4)
RATE = T.DecimalType(18, 6)


def money(col: Column) -> Column:
    """Round half-up to cents (a decimal cast rounds half-up)."""
    return col.cast(MONEY)


def qty(col: Column) -> Column:
    return col.cast(QTY)


def sum0(col: Column) -> Column:
    """SUM that gives 0 over no rows or only NULLs."""
    return F.coalesce(F.sum(col), F.lit(0))


def fill_defaults(df: DataFrame, keep_null: set[str] | None = None) -> DataFrame:
    """Output clean-up: NULL text becomes '', NULL numbers 0 and NULL flags false.

    Binary, date and timestamp columns, and the columns named in ``keep_null``, stay as they are. Present values
    are never changed.
    """
    keep_null = keep_null or set()
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if field.name in keep_null:
            pass
        elif isinstance(t, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(t, (T.DecimalType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType,
                            T.FloatType)):
            c = F.coalesce(c, F.lit(0).cast(t))
        elif isinstance(t, T.BooleanType):
            c = F.coalesce(c, F.lit(False))
        cols.append(c.alias(field.name))
    return df.select(*cols)
