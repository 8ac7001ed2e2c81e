"""CSV report sink: one ordered file with a header per report folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_report(
    df: DataFrame,
    path: str,
    order_by: list[str | Column] | None = None,
    single_file: bool = True,
) -> None:
    """Write ``df`` as CSV with a header, replacing whatever ``path`` held.

    Reports are small (one row per zone, borough, hour or distance bucket), so
    gathering them into one partition is cheap and gives the single file a reader
    expects. An empty report still gets its header line. Text is written as it is:
    surrounding spaces in a zone name are kept, not trimmed.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report folder back with the schema it was written with.

    An empty field is NULL and a quoted empty field ("") is the empty string, as the
    sink wrote them. Text may hold line breaks and any other character.
    """
    # Stands in for a quoted empty field, so that it is not taken for NULL; made anew for
    # each call, so no stored text can equal it.
    empty = uuid.uuid4().hex
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", empty)
        .option("multiLine", True)
        .schema(schema)
        .csv(path)
    )
    return raw.select(
        [
            F.when(F.col(f.name) == empty, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )
