"""Data-quality rules for trips and the lookup, repeated rows, and quarantine.

Rules are column expressions, so an audit over all of them is one aggregate over one
scan. Repeats are found by grouping on every column (NULL equals NULL and NaN equals NaN
in grouping), after rows are dealt into as many parts as their number asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.config import DISTANCE_HIGH, DISTANCE_LOW, PERIOD_END, PERIOD_START
from faretrail.functions.cells import decode_hex_cell, parse_decimal_cell
from faretrail.functions.periods import period_condition
from faretrail.schemas import DROPOFF, PICKUP, TRIP_COLUMNS
from faretrail.session import fresh_folder

#: Whole rows, about, that one task compares with each other.
TASK_ROWS = 250_000


def _missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(F.col(c))


def distance_invalid(c: str = "trip_distance") -> Column:
    """NULL, NaN, below the lower or above the upper distance limit."""
    d = F.col(c)
    return d.isNull() | F.isnan(d) | (d < DISTANCE_LOW) | (d > DISTANCE_HIGH)


def trip_rule_flags(trips: DataFrame, lookup: DataFrame | None = None) -> dict[str, Column]:
    """Boolean column per rule (True = the row fails it), in report order.

    The two ``*_cell_unknown`` rules need the columns ``_pickup_known`` and
    ``_dropoff_known`` added by :func:`with_cell_knowledge`; the decoded cells it
    adds are reused rather than decoded again.
    """
    p, d = F.col(PICKUP), F.col(DROPOFF)
    dist = F.col("trip_distance")

    def cell(role: str) -> Column:
        decoded = f"_{role}_cell"
        return F.col(decoded) if decoded in trips.columns else decode_hex_cell(F.col(f"{role}_h3_index"))

    pickup_cell = cell("pickup")
    dropoff_cell = cell("dropoff")
    in_period = period_condition(trips, PICKUP, PERIOD_START, PERIOD_END)
    flags = {
        "pickup_null": p.isNull(),
        "dropoff_null": d.isNull(),
        "dropoff_before_pickup": p.isNotNull() & d.isNotNull() & (d < p),
        "pickup_outside_period": p.isNotNull() & ~in_period,
        "distance_missing": _missing("trip_distance"),
        "distance_out_of_range": ~F.isnan(dist) & ((dist < DISTANCE_LOW) | (dist > DISTANCE_HIGH)),
        "fare_missing": _missing("fare_amount"),
        "taxi_missing": F.col("taxi_id").isNull(),
        "pickup_cell_invalid": pickup_cell.isNull(),
        "dropoff_cell_invalid": dropoff_cell.isNull(),
    }
    if lookup is not None:
        flags["pickup_cell_unknown"] = pickup_cell.isNotNull() & ~F.col("_pickup_known")
        flags["dropoff_cell_unknown"] = dropoff_cell.isNotNull() & ~F.col("_dropoff_known")
    return {k: F.coalesce(v, F.lit(False)) for k, v in flags.items()}


def with_cell_knowledge(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``_pickup_cell`` / ``_dropoff_cell`` (the decoded cell, NULL when the text
    is not a cell) and ``_pickup_known`` / ``_dropoff_known`` (that cell is in ``lookup``).

    ``lookup`` has one row per cell (see ``dedup_lookup``), so the left joins keep
    the row count; the same lookup plan serves both ends.
    """
    cells = lookup.select("cell")
    out = trips
    for role in ("pickup", "dropoff"):
        key = f"_{role}_cell"
        side = cells.select(F.col("cell").alias(key), F.lit(True).alias(f"_{role}_known"))
        out = out.withColumn(key, decode_hex_cell(F.col(f"{role}_h3_index"))).join(
            side, on=key, how="left"
        )
        out = out.withColumn(f"_{role}_known", F.coalesce(F.col(f"_{role}_known"), F.lit(False)))
    return out


def equal_rows_together(trips: DataFrame) -> DataFrame:
    """``trips`` with equal rows in one task, and about TASK_ROWS rows in each.

    Grouping by all columns keeps every distinct row of a task in memory. Done on this, it needs
    no further shuffle, and a task's memory doesn't grow with the table. Rows are dealt by all
    columns but the floating-point ones, where equal values may differ in their bits.
    """
    exact = [f.name for f in trips.schema.fields if not isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    tasks = max(trips.sparkSession.sparkContext.defaultParallelism, 1 + trips.count() // TASK_ROWS)
    return trips.repartition(tasks, *exact)


def repeated_rows(trips: DataFrame) -> DataFrame:
    """One row: rows minus distinct rows over every column (NULL and NaN equal)."""
    per_row = equal_rows_together(trips).groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("failing_rows")
    ).select(F.lit("repeated_row").alias("rule"), "failing_rows")


def trip_quality_audit(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per rule: rule, failing_rows (every rule listed, even with 0)."""
    flagged = with_cell_knowledge(trips, lookup)
    flags = trip_rule_flags(flagged, lookup)
    counts = flagged.agg(*[F.count(F.when(v, 1)).alias(k) for k, v in flags.items()])
    per_rule = counts.unpivot([], list(flags), "rule", "failing_rows")
    return per_rule.unionByName(repeated_rows(trips.select(*TRIP_COLUMNS)))


def first_failed_rule(trips: DataFrame) -> Column:
    """The first rule a trip fails, in quarantine order, or NULL for a valid trip."""
    p, d = F.col(PICKUP), F.col(DROPOFF)
    return (
        F.when(p.isNull(), "pickup_null")
        .when(d.isNotNull() & (d < p), "dropoff_before_pickup")
        .when(distance_invalid(), "distance_invalid")
        .when(decode_hex_cell(F.col("pickup_h3_index")).isNull(), "pickup_cell_invalid")
        .when(decode_hex_cell(F.col("dropoff_h3_index")).isNull(), "dropoff_cell_invalid")
    )


def split_quarantine(trips: DataFrame, path: str) -> tuple[str, str]:
    """Write valid and quarantined trips as two tables; returns their folders.

    Valid rows have the 22 trip columns, quarantined rows also the ``reason``.
    """
    trips = trips.select(*TRIP_COLUMNS)
    reasoned = trips.withColumn("reason", first_failed_rule(trips))
    valid, quarantined = f"{path}/valid", f"{path}/quarantined"
    reasoned.where("reason IS NULL").drop("reason").write.parquet(valid)
    reasoned.where("reason IS NOT NULL").write.parquet(quarantined)
    return valid, quarantined


def duplicate_free(trips: DataFrame) -> DataFrame:
    """One row per distinct trip row (all columns compared; NULL and NaN equal)."""
    return equal_rows_together(trips).dropDuplicates()


def repeated_trip_keys(trips: DataFrame) -> DataFrame:
    """Per (taxi_id, pickup) with more than one row: rows and distinct rows.

    Keys are counted first and the repeated ones stored, so the join that follows is planned
    by their true size, and only their rows are compared in full.
    """
    keys = ["taxi_id", PICKUP]
    keyed = trips.where(F.col("taxi_id").isNotNull() & F.col(PICKUP).isNotNull())
    path = fresh_folder(trips.sparkSession, "repeated-keys")
    keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select(*keys).write.parquet(path)
    repeated = keyed.join(trips.sparkSession.read.parquet(path), keys, "leftsemi")
    per_row = repeated.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*keys).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def unmatched_cells(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per role and distinct cell text without a label: reason and trips carrying it.

    Texts are counted first (one row per distinct text), so only those rows meet
    the lookup.
    """
    parts = []
    for role in ("pickup", "dropoff"):
        texts = (
            trips.where(F.col(f"{role}_h3_index").isNotNull())
            .groupBy(F.col(f"{role}_h3_index").alias("cell_text"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .withColumn("role", F.lit(role))
        )
        parts.append(texts)
    texts = parts[0].unionByName(parts[1]).withColumn("_cell", decode_hex_cell(F.col("cell_text")))
    known = lookup.select(F.col("cell").alias("_cell"), F.lit(True).alias("_known"))
    joined = texts.join(known, on="_cell", how="left")
    reason = F.when(F.col("_cell").isNull(), "invalid").when(F.col("_known").isNull(), "unknown")
    return (
        joined.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("role", "cell_text", "reason", "trips")
    )


def zone_lookup_issues(zones: DataFrame) -> DataFrame:
    """Lookup lines with a problem (repeats kept), as read, plus ``issue``.

    bad_key: NULL or malformed key; missing_label: NULL zone or borough; conflict:
    the cell's usable lines carry more than one distinct (zone, borough) pair.
    """
    keyed = zones.withColumn("_cell", parse_decimal_cell(F.col("h3_index")))
    usable = keyed.where(
        F.col("_cell").isNotNull() & F.col("zone").isNotNull() & F.col("borough").isNotNull()
    )
    conflicts = (
        usable.groupBy("_cell")
        .agg(F.count_distinct("zone", "borough").alias("_pairs"))
        .where(F.col("_pairs") > 1)
        .select("_cell", F.lit(True).alias("_conflict"))
    )
    issue = (
        F.when(F.col("_cell").isNull(), "bad_key")
        .when(F.col("zone").isNull() | F.col("borough").isNull(), "missing_label")
        .when(F.col("_conflict"), "conflict")
    )
    return (
        keyed.join(conflicts, on="_cell", how="left")
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("h3_index", "zone", "borough", "location_id", "issue")
    )


def vendor_quality_audit(trips: DataFrame, lookup: DataFrame) -> DataFrame:
    """The trip rules of :func:`trip_quality_audit` counted per reporting vendor.

    One row per (vendor_id, rule), every rule listed for every vendor present; NULL
    vendor_id forms its own group. Shows which reporting system produces bad rows.
    """
    flagged = with_cell_knowledge(trips, lookup)
    flags = trip_rule_flags(flagged, lookup)
    counts = flagged.groupBy("vendor_id").agg(
        *[F.count(F.when(v, 1)).alias(k) for k, v in flags.items()]
    )
    per_rule = counts.unpivot(["vendor_id"], list(flags), "rule", "failing_rows")
    copies = equal_rows_together(trips.select(*TRIP_COLUMNS)).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = copies.groupBy("vendor_id").agg(
        F.lit("repeated_row").alias("rule"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("failing_rows"),
    )
    return per_rule.unionByName(repeated)
