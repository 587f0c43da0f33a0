"""Writers for results: headerless CSV, two-line count reports and Parquet tables.

Every writer overwrites its target folder, so rerunning a job after a stop
replaces a partial output instead of appending to it. Results are read back
from the written files, so the returned frame reflects exactly what was
written and no longer carries the upstream lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OUTPUT_DIR_KEY = "spark.hotgrid.outputDir"


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``spark.hotgrid.outputDir`` or a folder beside the warehouse's tables.

    Both are the same in every session, so a rerun replaces what an earlier one wrote.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/hotgrid-output"


def write_csv(df: DataFrame, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Overwrite ``path`` with headerless CSV; text containing commas is quoted.

    Rows keep the frame's order: a globally sorted frame writes its range
    partitions as part files in sort order. Returns the files read back, in no
    certain order. Quotes inside a text are doubled, and line breaks and outer blanks are kept.
    """
    form = {"header": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    df.write.mode("overwrite").options(**form).csv(path)
    return df.sparkSession.read.schema(schema or df.schema).options(multiLine="true", **form).csv(path)


def count_report(count: DataFrame, name: str) -> DataFrame:
    """Two rows of one string column ``line``: the query name as typed, then the count.

    ``count`` is a one-row frame with a column ``count``; the report is built
    from it without collecting it to the driver.
    """
    return count.select(
        F.inline(
            F.array(
                F.struct(F.lit(0).alias("pos"), F.lit(name).alias("line")),
                F.struct(F.lit(1).alias("pos"), F.col("count").cast("string").alias("line")),
            )
        )
    )


def write_count_report(count: DataFrame, name: str, path: str) -> DataFrame:
    """Write the two-line count report as a headerless one-column CSV (overwrite)."""
    report = count_report(count, name).coalesce(1).sortWithinPartitions("pos").select("line")
    return write_csv(report, path, T.StructType([T.StructField("line", T.StringType())]))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with Parquet and return the table read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
