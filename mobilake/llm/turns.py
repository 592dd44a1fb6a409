"""The order of a conversation's turns, and digests that stand for their content in a shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of a text that take part in ordering turns of the same number.
SHOWN = 64


def content_digest(role: str = "role", text: str = "text") -> Column:
    """128 bits that name a role and text; the role's length keeps the two apart."""
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), F.col(role), F.col(text)).cast("binary")))


def order_keys(turn: str = "turn", role: str = "role", text: str = "text") -> list[Column]:
    """Columns _turn, _role, _text and _digest, by which turns are ordered, nulls first.

    Turns of the same number follow by role, then by the beginning of the text, then by digest.
    """
    return [F.col(turn).cast("long").alias("_turn"), F.col(role).alias("_role"),
            F.substring(text, 1, SHOWN).alias("_text"), content_digest(role, text).alias("_digest")]


#: Names of the columns that :func:`order_keys` makes; Spark sorts nulls first.
ORDER = ["_turn", "_role", "_text", "_digest"]
