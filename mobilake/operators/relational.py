"""Relational building blocks: allow-lists, flag filters, distinct lookups and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilake.config import BROADCAST_LIMIT_BYTES


def is_in(col: str | Column, values: Iterable[str]) -> Column:
    """Exact, case-sensitive allow-list test for filters; null is in no list."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(list(values))


def is_true(col: str) -> Column:
    """True flags only; a null flag is dropped."""
    return F.coalesce(F.col(col), F.lit(False))


def is_false(col: str) -> Column:
    """False flags only; a null flag is dropped."""
    return F.coalesce(~F.col(col), F.lit(False))


def fits_broadcast(df: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Checks a lookup table's size before it is broadcast.

    The row count of a lookup (providers, stations, zone cells) is cheap to get and bounds
    its in-memory size with ``row_bytes``; beyond the limit the caller lets Spark shuffle.
    """
    return df.count() * row_bytes <= limit_bytes


def maybe_broadcast(df: DataFrame, row_bytes: int, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """``broadcast(df)`` when it provably fits, else ``df`` for a shuffled join."""
    return F.broadcast(df) if fits_broadcast(df, row_bytes, limit_bytes) else df


def distinct_providers(providers: DataFrame, types: Iterable[str] | None = None) -> DataFrame:
    """Distinct (provider_id, name, vehicle_type), optionally of some vehicle types.

    Providers are distinct on the triple, not the id: a renamed provider stays as two rows,
    which later joins multiply on purpose.
    """
    df = providers.select("provider_id", "name", "vehicle_type")
    if types is not None:
        df = df.where(is_in("vehicle_type", types))
    return df.distinct()


def distinct_conditions(conditions: DataFrame) -> DataFrame:
    """Distinct (weather_id, description, main) of the condition log."""
    return conditions.select("weather_id", "description", "main").distinct()


def preview(df: DataFrame, order: list[Column | str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
