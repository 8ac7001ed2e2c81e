"""Structured Streaming versions of the trip jobs.

Trip files are read as a file stream with the declared 22-column schema; the cell
lookup and the forget list are static tables joined to every micro-batch (a
stream-static join, so only the batch's rows move). Every job keeps its progress in
a checkpoint folder: after a stop it resumes from the last committed micro-batch,
neither losing nor repeating rows.

- Append jobs write to a Parquet file sink, whose commit log makes each batch's
  files visible exactly once.
- Running counts use Spark's streaming aggregation state (update mode) and upsert
  each batch's changed counts into a :class:`SnapshotTable`; the table's commit note
  records the last applied batch id, so a replayed batch is skipped.
- Jobs whose answer can change for earlier rows when a late row arrives (taxi
  shifts) keep their input rows in a stored, date-partitioned table and recompute
  only the results near the batch's rows.

Late rows are always counted: no watermark drops them. Aggregation state is
bounded by the number of distinct groups (zone pairs, zone-hours), not by rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faretrail.config import INTENDED, JobConfig
from faretrail.operators.activity import taxi_shifts
from faretrail.operators.cleaning import forget_taxis, parse_forget_list
from faretrail.operators.geocoding import dedup_lookup, geocode_both
from faretrail.plans.prepare import clean_from_geocoded, period_trips
from faretrail.schemas import DROPOFF, PICKUP, TRIP_SCHEMA
from faretrail.sources.readers import conform_trips
from faretrail.sources.tables import SnapshotTable, path_is_file

#: Trips, at most, whose order of arrival one task follows row by row. A power of two, so that
#: row numbers of different tasks never share a piece.
LATE_PIECE_ROWS = 1 << 17


def trip_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    origin: Column | None = None,
) -> DataFrame:
    """Trip files under ``path`` as a stream with the 22-column schema.

    ``origin``, an expression over the files' ``_metadata``, is added as ``_origin``.

    A path naming one file is turned into a pattern matching just that file, since
    a file stream watches a folder.
    """
    source = path.rstrip("/")
    if path_is_file(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    try:
        # The files' own schema, so time columns keep their stored flavour.
        schema = spark.read.parquet(source).schema
    except AnalysisException as error:
        # A folder without files has no schema of its own yet.
        if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
            raise
        schema = TRIP_SCHEMA
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(source)
    if origin is None:
        return conform_trips(raw)
    return conform_trips(raw.select("*", origin.alias("_origin")), keep=("_origin",))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def labelled_stream(
    trips: DataFrame, zones: DataFrame, forget: DataFrame, config: JobConfig = INTENDED
) -> DataFrame:
    """Forget listed taxis and label both ends of a trip stream (period per config)."""
    kept = forget_taxis(period_trips(trips, config), parse_forget_list(forget))
    return geocode_both(kept, dedup_lookup(zones))


def append_to_sink(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Run a stream until its input is consumed, appending to a Parquet sink."""
    _run(
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )


def stream_geocode(
    spark: SparkSession, trips_path: str, zones: DataFrame, forget: DataFrame, sink: str, checkpoint: str
) -> None:
    """Append the labelled study-period trips of the stream to ``sink``."""
    append_to_sink(labelled_stream(trip_stream(spark, trips_path), zones, forget), sink, checkpoint)


def stream_forget(
    spark: SparkSession, trips_path: str, forget: DataFrame, sink: str, checkpoint: str
) -> None:
    """Append every streamed trip of a taxi not on the forget list to ``sink``."""
    kept = forget_taxis(trip_stream(spark, trips_path), parse_forget_list(forget))
    append_to_sink(kept, sink, checkpoint)


def stream_dedupe(spark: SparkSession, trips_path: str, sink: str, checkpoint: str) -> None:
    """Append the first copy of every distinct trip row to ``sink``.

    The deduplication state holds every distinct row seen, because a copy may arrive at
    any distance from the original; on a cluster use the RocksDB state store provider so
    that this state lives on local disks rather than in memory.
    """
    trips = trip_stream(spark, trips_path)
    append_to_sink(trips.dropDuplicates(trips.columns), sink, checkpoint)


def upsert_batches(table: SnapshotTable, keys: list[str]):
    """foreachBatch handler replacing the rows of ``table`` whose keys a batch updates.

    A batch whose id is not newer than the table's last applied id is a replay after
    a restart and is skipped.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.note().get("batch_id", -1) >= batch_id:
            return
        batch = batch.persist()
        try:
            if table.exists():
                current = table.read()
                merged = current.join(batch.select(*keys), on=keys, how="left_anti").unionByName(
                    batch.select(*current.columns)
                )
            else:
                merged = batch
            table.commit(merged, {"batch_id": batch_id})
        finally:
            batch.unpersist()

    return apply


def stream_hourly_zone_pickups(
    spark: SparkSession,
    trips_path: str,
    zones: DataFrame,
    forget: DataFrame,
    table_path: str,
    checkpoint: str,
) -> SnapshotTable:
    """Pickups per zone in one-hour windows of pickup time, kept in a stored table."""
    no_period = JobConfig(**{**INTENDED.__dict__, "apply_period": False})
    labelled = labelled_stream(trip_stream(spark, trips_path), zones, forget, no_period)
    rows = labelled.where(F.col(PICKUP).isNotNull() & F.col("pickup_zone").isNotNull())
    table = SnapshotTable(spark, table_path)
    counts = rows.groupBy(F.window(PICKUP, "1 hour").alias("window"), "pickup_zone").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    handler = upsert_batches(table, ["window_start", "pickup_zone"])
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(
            lambda b, i: handler(
                b.select(F.col("window.start").alias("window_start"), "pickup_zone", "pickups"), i
            )
        )
        .trigger(availableNow=True)
        .start()
    )
    return table


def stream_route_counts(
    spark: SparkSession,
    trips_path: str,
    zones: DataFrame,
    forget: DataFrame,
    table_path: str,
    checkpoint: str,
) -> SnapshotTable:
    """Running trips per directed zone pair, kept in a stored table."""
    no_period = JobConfig(**{**INTENDED.__dict__, "apply_period": False})
    labelled = labelled_stream(trip_stream(spark, trips_path), zones, forget, no_period)
    rows = labelled.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    table = SnapshotTable(spark, table_path)
    counts = rows.groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("trips"))
    handler = upsert_batches(table, ["pickup_zone", "dropoff_zone"])
    _run(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    return table


def stream_taxi_shifts(
    spark: SparkSession,
    trips_path: str,
    forget: DataFrame,
    work_path: str,
    checkpoint: str,
    gap_minutes: int = 60,
    max_files_per_trigger: int | None = None,
) -> SnapshotTable:
    """Taxi shifts over the trip stream, late trips included; returns the shift table.

    Each batch's shift-relevant rows (study period, not forgotten, times in order)
    are stored, partitioned by pickup date and batch id. A new trip can only change
    the shifts of its taxi that come within ``gap_minutes`` of it, so per touched
    taxi the batch's time span (widened by the gap) selects the affected shifts;
    the stored rows of that widened span, read with date-partition pruning, are
    re-split into shifts that replace the affected ones. Work per batch follows the
    batch's time span, not the history. Rewriting the same batch id after a restart
    overwrites the same stored rows, so no row is lost or counted twice.
    """
    stream = trip_stream(spark, trips_path, max_files_per_trigger)
    kept = forget_taxis(period_trips(stream, INTENDED), parse_forget_list(forget))
    p, d = F.col(PICKUP), F.col(DROPOFF)
    rows = kept.where(F.col("taxi_id").isNotNull() & p.isNotNull() & d.isNotNull() & (d >= p)).select(
        "taxi_id", PICKUP, DROPOFF
    )
    shifts = SnapshotTable(spark, f"{work_path}/shifts")
    stored_rows = f"{work_path}/rows"
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if shifts.note().get("batch_id", -1) >= batch_id:
            return
        batch = batch.persist()
        try:
            if batch.isEmpty():
                shifts.commit(None, {"batch_id": batch_id})
                return
            (
                batch.withColumn("_date", F.to_date(PICKUP))
                .withColumn("batch_id", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("_date", "batch_id")
                .parquet(stored_rows)
            )
            span = batch.groupBy("taxi_id").agg(F.min(PICKUP).alias("_lo"), F.max(DROPOFF).alias("_hi"))
            current = shifts.read() if shifts.note().get("snapshot") else None
            if current is not None:
                affected = current.join(span, on="taxi_id").where(
                    (F.col("shift_end") >= F.col("_lo") - gap) & (F.col("shift_start") <= F.col("_hi") + gap)
                )
                reach = affected.groupBy("taxi_id").agg(
                    F.min("shift_start").alias("_a"), F.max("shift_end").alias("_b")
                )
                span = span.join(reach, on="taxi_id", how="left").select(
                    "taxi_id",
                    F.least("_lo", "_a").alias("_lo"),
                    F.greatest("_hi", "_b").alias("_hi"),
                )
            span = span.persist()
            first, last = span.agg(F.min("_lo"), F.max("_hi")).first()
            stored = spark.read.parquet(stored_rows).where(
                F.col("_date").between(F.lit(first.date()), F.lit(last.date()))
            )
            window_rows = stored.join(span, on="taxi_id").where(
                (F.col(PICKUP) >= F.col("_lo")) & (F.col(PICKUP) <= F.col("_hi"))
            )
            redone = taxi_shifts(window_rows.select("taxi_id", PICKUP, DROPOFF), gap_minutes).select(
                "taxi_id", "shift_start", "shift_end", "trips"
            )
            if current is None:
                merged = redone
            else:
                replaced = affected.select("taxi_id", "shift_start")
                merged = current.join(replaced, on=["taxi_id", "shift_start"], how="left_anti").unionByName(
                    redone
                )
            shifts.commit(merged, {"batch_id": batch_id})
            span.unpersist()
        finally:
            batch.unpersist()

    _run(
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    return shifts


def stream_late_trips(
    spark: SparkSession,
    trips_path: str,
    work_path: str,
    checkpoint: str,
    late_minutes: int = 60,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trips that arrive after pickups more than ``late_minutes`` newer than theirs.

    Arrival order is batch order; within a batch, files count by the time they were
    written, then by path, and rows by their place in the file. For each trip the
    high-water mark is the latest pickup among everything that arrived before it;
    trips whose pickup lies more than ``late_minutes`` before that mark are reported
    with batch_id, high_water_mark and minutes_late. Inside a batch the running mark
    is a parallel prefix: every file is cut into pieces of at most LATE_PIECE_ROWS rows, the
    maximum of each piece is carried over those before it (one row per piece), and a
    running maximum runs within each piece.
    """
    state = SnapshotTable(spark, f"{work_path}/state")
    report = f"{work_path}/late"
    arrival = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.file_block_start")

    def apply(batch: DataFrame, batch_id: int) -> None:
        note = state.note()
        if note.get("batch_id", -1) >= batch_id:
            return
        previous = note.get("high_water_mark")
        rows = (
            batch.select("taxi_id", PICKUP, "_origin", F.monotonically_increasing_id().alias("_seq"))
            .select(
                "taxi_id",
                PICKUP,
                F.struct("_origin", F.floor(F.col("_seq") / LATE_PIECE_ROWS).alias("piece")).alias("_part"),
                "_seq",
            )
            .persist()
        )
        try:
            part_max = rows.groupBy("_part").agg(F.max(PICKUP).alias("_part_max"))
            carried = part_max.select(
                "_part",
                F.max("_part_max")
                .over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
                .alias("_before_part"),
            )
            within = Window.partitionBy("_part").orderBy("_seq").rowsBetween(
                Window.unboundedPreceding, -1
            )
            prior = F.lit(previous).cast("timestamp_ntz") if previous else F.lit(None).cast("timestamp_ntz")
            marked = rows.join(carried, on="_part").withColumn(
                "high_water_mark",
                F.greatest(prior, F.col("_before_part"), F.max(PICKUP).over(within)),
            )
            late = marked.withColumn(
                "minutes_late",
                F.timestamp_diff("SECOND", F.col(PICKUP), F.col("high_water_mark")) / 60.0,
            ).where(F.col("minutes_late") > late_minutes)
            late.select(
                "taxi_id", PICKUP, "high_water_mark", "minutes_late"
            ).write.mode("overwrite").parquet(f"{report}/batch_id={batch_id}")
            newest = rows.agg(F.max(PICKUP)).first()[0]
        finally:
            rows.unpersist()
        marks = [m for m in (previous, newest.isoformat(sep=" ") if newest else None) if m]
        state.commit(None, {"batch_id": batch_id, "high_water_mark": max(marks) if marks else None})

    _run(
        trip_stream(spark, trips_path, max_files_per_trigger, origin=arrival)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    return spark.read.parquet(report) if state.note().get("batch_id") is not None else None


def incremental_zone_pickups(
    spark: SparkSession,
    trips_path: str,
    zones: DataFrame,
    forget: DataFrame,
    table_path: str,
    checkpoint: str,
    files_path: str,
    max_files_per_trigger: int | None = None,
) -> SnapshotTable:
    """Keep a stored table of clean pickups per zone, merged in as new files arrive.

    The file stream's checkpoint records which files were consumed, so each file is
    processed once (``max_files_per_trigger`` caps the files of one batch; by default
    a batch takes every new file). Each batch lists its files with their rows in the
    table below ``files_path``, adds its counts to the stored table by zone and records
    its batch id in the commit note, so a batch replayed after a stop is not added twice.
    """
    table = SnapshotTable(spark, table_path)
    lookup = dedup_lookup(zones)
    ids = parse_forget_list(forget)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.note().get("batch_id", -1) >= batch_id:
            return
        files = batch.groupBy(F.col("_origin").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
        files.write.mode("overwrite").parquet(f"{files_path}/batch_id={batch_id}")
        kept = forget_taxis(period_trips(batch.drop("_origin"), INTENDED), ids)
        clean = clean_from_geocoded(geocode_both(kept, lookup), INTENDED)
        new = clean.groupBy("pickup_zone").agg(F.count(F.lit(1)).alias("_new"))
        if table.exists():
            pickups = F.coalesce(F.col("pickups"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0))
            merged = (
                table.read()
                .join(new, on="pickup_zone", how="full_outer")
                .select("pickup_zone", pickups.cast("bigint").alias("pickups"))
            )
        else:
            merged = new.select("pickup_zone", F.col("_new").cast("bigint").alias("pickups"))
        table.commit(merged, {"batch_id": batch_id})

    _run(
        trip_stream(spark, trips_path, max_files_per_trigger, origin=F.col("_metadata.file_path"))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    return table


def latest_positions(rows: DataFrame) -> DataFrame:
    """Per taxi its trip with the latest pickup: its times and the labels of its end.

    Of trips with the same pickup the latest dropoff wins, then the least zone and borough,
    unlabelled last. The choice doesn't depend on the order of rows, so it can be made anew from
    earlier choices and further rows.
    """

    def since(column: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(column), F.lit("2000-01-01").cast("timestamp_ntz"))

    columns = ["last_pickup", "last_dropoff", "dropoff_zone", "dropoff_borough"]
    rank = F.struct(
        since("last_pickup").alias("pickup_order"),
        since("last_dropoff").alias("dropoff_order"),
        F.col("dropoff_zone").isNull().alias("unlabelled"),
        "dropoff_zone",
        "dropoff_borough",
        "last_pickup",
        "last_dropoff",
    )
    return rows.groupBy("taxi_id").agg(F.min(rank).alias("last")).select("taxi_id", *(f"last.{c}" for c in columns))


def stream_last_positions(
    spark: SparkSession,
    trips_path: str,
    zones: DataFrame,
    forget: DataFrame,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> SnapshotTable:
    """Keep a board of where and when each taxi last set down a passenger, from the trip stream.

    The board has one row per taxi. Each batch is reduced to one row per taxi before it meets
    the board, and its id is published with the new board, so a batch that is played again
    after a stop changes nothing. Late trips count.
    """
    no_period = JobConfig(**{**INTENDED.__dict__, "apply_period": False})
    labelled = labelled_stream(trip_stream(spark, trips_path, max_files_per_trigger), zones, forget, no_period)
    rows = labelled.where(F.col("taxi_id").isNotNull() & (F.col(DROPOFF) >= F.col(PICKUP))).select(
        "taxi_id",
        F.col(PICKUP).alias("last_pickup"),
        F.col(DROPOFF).alias("last_dropoff"),
        "dropoff_zone",
        "dropoff_borough",
    )
    board = SnapshotTable(spark, table_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if board.note().get("batch_id", -1) >= batch_id:
            return
        latest = latest_positions(batch)
        if board.exists():
            latest = latest_positions(latest.union(board.read()))
        board.commit(latest, {"batch_id": batch_id})
        board.drop_superseded()

    _run(
        rows.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    return board


__all__ = [
    "trip_stream",
    "labelled_stream",
    "stream_geocode",
    "stream_forget",
    "stream_dedupe",
    "stream_hourly_zone_pickups",
    "stream_route_counts",
    "stream_taxi_shifts",
    "stream_late_trips",
    "stream_last_positions",
    "incremental_zone_pickups",
]
