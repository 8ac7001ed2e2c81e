"""The trip store: valid trips of taxis that nobody asked to forget, kept up to date in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faretrail.functions.stats import exact_sum
from faretrail.operators.cleaning import forget_taxis, parse_forget_list
from faretrail.operators.quality import first_failed_rule
from faretrail.plans.analytics import INVALID_TRIP_QUARANTINE_SQL
from faretrail.plans.insights import folder_forget, folder_trips
from faretrail.plans.prepare import FORGET_IDS_CTE
from faretrail.schemas import PICKUP, TRIP_COLUMNS, TRIP_SCHEMA
from faretrail.session import fresh_folder
from faretrail.sources.dated import DatedTable
from faretrail.sources.tables import SnapshotTable, remove_written, written

_QUARANTINE = T.StructType([*TRIP_SCHEMA.fields, T.StructField("reason", T.StringType())])


class TripStore:
    """Trips and forget requests, taken in batches of any size, in any order, late or twice.

    Below ``path`` lie three tables: ``trips`` (each distinct valid row once), ``quarantine``
    (each distinct invalid row once, with its reason) and ``forgotten`` (the taxis to forget).
    What the tables hold depends on what arrived, not on how. A job that stops on the way can
    take the same batch again. One job writes at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        day = F.to_date(PICKUP)
        self.spark = spark
        self.trips = DatedTable(spark, f"{path}/trips", TRIP_SCHEMA, day)
        self.quarantine = DatedTable(spark, f"{path}/quarantine", _QUARANTINE, day)
        self._forgotten = SnapshotTable(spark, f"{path}/forgotten")

    def forgotten(self) -> DataFrame:
        """The ids of all taxis to forget: one column, taxi_id."""
        if not self._forgotten.exists():
            return self.spark.createDataFrame([], "taxi_id bigint")
        return self._forgotten.read()

    def add_trips(self, trips: DataFrame) -> None:
        """Store the rows of ``trips`` that are new and whose taxis aren't to be forgotten.

        Only the stored rows of the same pickup dates are read, and no stored file changes.
        """
        rows = forget_taxis(trips.select(*TRIP_COLUMNS), self.forgotten())
        work = written(fresh_folder(self.spark, "arrived-trips"))
        rows.withColumn("reason", first_failed_rule(rows)).write.parquet(work)
        arrived = self.spark.read.schema(_QUARANTINE).parquet(work)
        for table, part in (
            (self.trips, arrived.where("reason IS NULL").drop("reason")),
            (self.quarantine, arrived.where("reason IS NOT NULL")),
        ):
            table.add(part)
        # This copy must not outlive a later forget request.
        remove_written(self.spark, [work])

    def forget(self, requests: DataFrame) -> None:
        """Forget the taxis that ``requests`` lists, now and in all batches to come.

        A malformed entry fails before anything changes. Every date with a stored trip of a
        forgotten taxi is rewritten, quarantined trips too. If folders that an earlier program
        wrote may still hold such trips, an error names them once the tables are right: they
        are for whoever keeps the storage to remove.
        """
        ids = parse_forget_list(requests)
        if not ids.join(self.forgotten(), "taxi_id", "leftanti").isEmpty():
            self._forgotten.commit(ids.union(self.forgotten()).distinct())
        ids = self.forgotten()
        for table in (self.trips, self.quarantine):
            listed = table.read().join(ids, "taxi_id", "leftsemi")
            days = [row.day for row in listed.select(table.day.alias("day")).distinct().collect()]
            if days:
                table.rewrite(days, forget_taxis(table.read(days), ids))
        if left := self.trips.unused() + self.quarantine.unused():
            raise RuntimeError(f"remove these folders, which may hold forgotten trips: {left}")


def daily_summary(trips: DataFrame) -> DataFrame:
    """Per pickup date the trips, the different taxis, and the sum of all finite charges."""
    charge = F.col("total_amount")
    finite = F.when(F.abs(charge) < float("inf"), charge)
    return trips.groupBy(F.to_date(PICKUP).alias("pickup_date")).agg(
        F.count("*").alias("trips"),
        F.count_distinct("taxi_id").alias("taxis"),
        exact_sum(finite).alias("total_charged"),
    )


def trip_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the trips into a new store, then the forget requests; the store's content by date."""
    store = TripStore(spark, fresh_folder(spark, "trip-store"))
    store.add_trips(folder_trips(spark, data_dir))
    store.forget(folder_forget(spark, data_dir))
    return daily_summary(store.trips.read())


TRIP_STORE_LOAD_SQL = f"""WITH {FORGET_IDS_CTE},
stored AS (
    SELECT DISTINCT * FROM taxi_trips t WHERE NOT EXISTS (SELECT 1 FROM forget_ids f WHERE f.taxi_id = t.taxi_id)
    EXCEPT SELECT * EXCLUDE (reason) FROM ({INVALID_TRIP_QUARANTINE_SQL})
)
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, count(DISTINCT taxi_id) AS taxis,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2))) FILTER (WHERE isfinite(total_amount)) AS DOUBLE) AS total_charged
FROM stored GROUP BY pickup_date"""
