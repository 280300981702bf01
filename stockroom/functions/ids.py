"""Ids in less than half their length, for rows that are about to be moved.

An id of one run is a random number written as 36 characters, which compression
hardly shortens, so ids make up most of what a join or a window moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ids that rows are joined by, and all of them.
JOINED = ("product_id", "variant_id")
ALL = (*JOINED, "stock_id")
UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
# Precedes every other id, which makes it longer than the 16 bytes of a number.
PLAIN = bytes(17)


def packed(text: Column) -> Column:
    """An id as bytes: the number alone if it is written as one in lower case, any other text as it is. Different ids stay different."""
    number = F.unhex(F.replace(text, F.lit("-"), F.lit("")))
    return F.when(text.rlike(UUID), number).otherwise(F.concat(F.lit(PLAIN), text.cast("binary")))


def unpacked(data: Column) -> Column:
    """The id that ``packed`` was given."""
    parts = [F.hex(F.substring(data, start, length)) for start, length in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))]
    text = F.substring(data, len(PLAIN) + 1, 2**31 - 1).cast("string")
    return F.when(F.length(data) == 16, F.lower(F.concat_ws("-", *parts))).otherwise(text)


def pack_ids(df: DataFrame, columns: tuple[str, ...] = JOINED) -> DataFrame:
    """The same rows with packed ids. They are equal where the ids are, but in another order."""
    return df.withColumns({c: packed(F.col(c)) for c, kind in df.dtypes if c in columns and kind == "string"})


def unpack_ids(df: DataFrame) -> DataFrame:
    """Undo ``pack_ids``."""
    return df.withColumns({c: unpacked(F.col(c)) for c, kind in df.dtypes if c in ALL and kind == "binary"})
