"""Cell lookup and the labelling of trip ends with zone and borough.

Trips name cells in base 16 and the lookup in base 10; both are parsed to one
``bigint`` cell key with native expressions, so the lookup is an ordinary equi-join
that stays inside whole-stage code generation. The same lookup DataFrame serves both
ends of the trip, so Spark builds its broadcast (or its shuffle) once and reuses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrail.functions.cells import decode_hex_cell, parse_decimal_cell
from faretrail.schemas import PICKUP

# Text that does not decode to a cell gets one of so many negative join keys, by pickup
# time, so that such trips do not all meet in one task.
NO_CELL_KEYS = 1024


def with_cell_key(df: DataFrame, column: str, base: int, out: str) -> DataFrame:
    """Adds ``out``, the bigint cell of the text column ``column`` written in ``base``.

    ``base`` is 16 for trip cell texts and 10 for lookup keys; malformed text gives
    NULL. Trips and lookup then share one numeric join key.
    """
    if base == 16:
        return df.withColumn(out, decode_hex_cell(F.col(column)))
    if base == 10:
        return df.withColumn(out, parse_decimal_cell(F.col(column)))
    raise ValueError(f"unsupported base {base}; cell ids are written in base 16 or 10")


def lookup_lines(zones: DataFrame) -> DataFrame:
    """Every lookup line with a well-formed key: cell, zone, borough.

    Repeated and conflicting lines are all kept and labels may be NULL, exactly as
    a plain join on the raw file behaves.
    """
    return zones.select(
        parse_decimal_cell(F.col("h3_index")).alias("cell"), "zone", "borough"
    ).where(F.col("cell").isNotNull())


def usable_lookup_lines(zones: DataFrame) -> DataFrame:
    """Lines with a well-formed key and both labels present."""
    return lookup_lines(zones).where(F.col("zone").isNotNull() & F.col("borough").isNotNull())


def dedup_lookup(zones: DataFrame) -> DataFrame:
    """One row per cell: cell, and the least (zone, borough) pair among its usable lines.

    Pairs compare zone first, then borough, by code point. The aggregate is partial
    per task, so even a very large lookup shuffles at most one row per cell per task.
    """
    return (
        usable_lookup_lines(zones)
        .groupBy("cell")
        .agg(F.min(F.struct("zone", "borough")).alias("label"))
        .select("cell", F.col("label.zone").alias("zone"), F.col("label.borough").alias("borough"))
    )


def geocode(trips: DataFrame, lookup: DataFrame, role: str) -> DataFrame:
    """Append ``{role}_zone`` and ``{role}_borough`` from the lookup (left join).

    ``role`` is 'pickup' or 'dropoff' and selects the ``{role}_h3_index`` column.
    A trip whose cell text does not decode, or whose cell is absent, gets NULL
    labels; a cell with several lookup lines yields one row per line.
    """
    key = f"_{role}_cell"
    # Text that is not a cell gets a negative key, which no lookup key matches (a negative
    # lookup cell becomes NULL). A trip key that is never NULL gives Catalyst no
    # not-null filter to infer, and the lookup guard is part of the key rather than a
    # filter, so no range condition is carried across the join either: either would be
    # pushed into the trip scan as a second copy of the decoding.
    side = lookup.select(
        F.when(F.col("cell") >= 0, F.col("cell")).alias(key),
        F.col("zone").alias(f"{role}_zone"),
        F.col("borough").alias(f"{role}_borough"),
    )
    spread = F.pmod(F.xxhash64(PICKUP), F.lit(NO_CELL_KEYS)) if PICKUP in trips.columns else F.lit(0)
    # The last -1 is never used: it tells Catalyst that the key can't be NULL.
    cell = F.coalesce(decode_hex_cell(F.col(f"{role}_h3_index")), -1 - spread, F.lit(-1))
    return trips.withColumn(key, cell).join(side, on=key, how="left").drop(key)


def geocode_both(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Label pickup then dropoff; columns are the trip's, then the four labels."""
    out = geocode(geocode(trips, lookup, "pickup"), lookup, "dropoff")
    extra = [c for c in out.columns if c not in trips.columns]
    return out.select(*trips.columns, *extra)


__all__ = [
    "with_cell_key",
    "lookup_lines",
    "usable_lookup_lines",
    "dedup_lookup",
    "geocode",
    "geocode_both",
]
