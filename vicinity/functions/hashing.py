"""Seeded hash of a row id onto [0, 1), the basis of repeatable sampling and splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def unit_hash(id_col: Column | str, seed: int) -> Column:
    """u(id, seed): the first 8 hex digits of MD5('<seed>:<id>') as an unsigned number over 2^32.

    The value depends only on the id and the seed, never on partitioning or row
    order, so a sample or split drawn with it is the same on every run and cluster.
    """
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat(F.lit(f"{int(seed)}:"), col.cast("string"))
    head = F.substring(F.md5(text), 1, 8)
    return F.conv(head, 16, 10).cast("bigint").cast("double") / F.lit(_TWO_POW_32)
