"""Single-string kiosk keys, for outputs that need one key column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def machine_key(code: Column | str = "machine_code", location: Column | str = "location") -> Column:
    """``<code>_<location>``, the location unchanged."""
    c = F.col(code) if isinstance(code, str) else code
    loc = F.col(location) if isinstance(location, str) else location
    return F.concat(c.cast("string"), F.lit("_"), loc)


def split_machine_key(key: Column | str) -> Column:
    """Struct(code, location) split at the first '_' only, so '_' inside a location survives."""
    k = F.col(key) if isinstance(key, str) else key
    parts = F.split(k, "_", 2)
    return F.struct(parts[0].cast("bigint").alias("code"), parts[1].alias("location"))
