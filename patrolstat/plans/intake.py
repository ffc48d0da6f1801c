"""Taking in new reports: a clean load of the raw export, and deliveries added to the store kept by occurrence year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from patrolstat.functions.codes import integer_text
from patrolstat.functions.dates import as_timestamp, valid_hhmm
from patrolstat.operators.aggregates import count_by
from patrolstat.operators.joins import fits_rows
from patrolstat.plans.extracts import incidents_typed, with_occurrence_timestamp
from patrolstat.plans.profiles import DUCK_AREA_NO, DUCK_DATE_OCC
from patrolstat.sources.parquet import unsorted_partitions, write_parquet
from patrolstat.sources.tables import read_parquet, read_table
from patrolstat.sources.workspace import materialise, scratch_path

# Fingerprints of repeated rows that each task can look up, at some 50 bytes each.
MOST_REPEATED = 5_000_000


def with_reasons(incidents: DataFrame) -> DataFrame:
    """Add ``reasons``: the rules that a row breaks, of ``area``, ``coordinates``, ``date`` and ``time``."""
    broken = {
        "area": integer_text(F.col("area")).isNull(),
        "coordinates": ~F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False)),
        "date": as_timestamp(incidents, "date_occ").isNull() | as_timestamp(incidents, "date_rptd").isNull(),
        "time": ~valid_hhmm(F.col("time_occ")),
    }
    return incidents.withColumn("reasons", F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in broken.items()))))


def clean_incident_load(incidents: DataFrame, accepted: str, quarantine: str) -> DataFrame:
    """Write each distinct row once, with its number of ``copies``: usable rows typed to ``accepted``, others to ``quarantine``.

    Quarantined rows stay as received and carry their ``reasons``. Earlier
    output at both paths is replaced. Returns ``dr_no``, ``copies`` and
    ``reasons`` of all rows written. Only rows whose fingerprint occurs several
    times are shuffled and compared in full, or all if those are too many to look up.
    """
    spark, columns = incidents.sparkSession, incidents.columns
    judged = with_reasons(incidents)
    fingerprint = F.xxhash64(*columns).alias("fingerprint")
    repeated = count_by(incidents.select(fingerprint), "fingerprint", name="rows").where("rows > 1").select("fingerprint")
    repeated = materialise(repeated, "repeated-rows")
    fine, single = F.size("reasons") == 0, F.col("repeated").isNull()
    if fits_rows(repeated, MOST_REPEATED):
        known = F.broadcast(repeated.withColumn("repeated", F.lit(True)))
        marked = judged.withColumn("fingerprint", fingerprint).join(known, "fingerprint", "left")
        # The few rows to be quarantined or compared are set apart in one pass; only accepted single rows need another.
        apart = materialise(marked.where(~fine | ~single), "rows-apart")
    else:
        marked = apart = judged.withColumn("repeated", F.lit(True))

    def once(singles: DataFrame, kept: Column) -> DataFrame:
        counted = apart.where(kept & ~single).groupBy(*columns, "reasons").agg(F.count(F.lit(1)).alias("copies"))
        return singles.where(kept & single).select(*columns, "reasons", F.lit(1).cast("bigint").alias("copies")).unionByName(counted)

    write_parquet(incidents_typed(once(marked, fine).drop("reasons")), accepted)
    write_parquet(once(apart, ~fine), quarantine)
    usable = read_parquet(spark, accepted).select("dr_no", "copies", F.array().cast("array<string>").alias("reasons"))
    return usable.unionByName(read_parquet(spark, quarantine).select("dr_no", "copies", "reasons"))


def add_delivery(incidents: DataFrame, store: str, delivery: str) -> bool:
    """Add a delivery of reports to the store at ``store``, kept by occurrence year; False if it was loaded before.

    Within each year a delivery has a folder of its own, so no file of another
    delivery is touched. A delivery counts as loaded once its mark is written,
    after its rows. If loading stops before that, loading it again replaces
    what it left behind.
    """
    spark = incidents.sparkSession
    mark = f"{store}/_loaded/{delivery}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{mark}/_SUCCESS")
    if done.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(done):
        return False
    typed = with_occurrence_timestamp(incidents).withColumn("year", F.year("date_occ")).withColumn("delivery", F.lit(delivery))
    with unsorted_partitions(spark):
        typed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year", "delivery").parquet(store)
    spark.range(1).write.mode("overwrite").parquet(mark)
    return True


def delivery_counts(spark: SparkSession, store: str, delivery: str) -> DataFrame:
    """Per year of the store: ``rows_added`` by ``delivery`` and ``rows_before``, those of all other deliveries."""
    own = F.col("delivery") == delivery
    # Given types keep folder names such as "007" from being read as numbers.
    return spark.read.schema("year int, delivery string").parquet(store).groupBy("year").agg(
        F.count_if(~own).alias("rows_before"), F.count_if(own).alias("rows_added")
    )


def clean_incident_load_job(spark: SparkSession, folder: str) -> DataFrame:
    paths = (scratch_path(spark, name) for name in ("incidents-accepted", "incidents-quarantine"))
    return clean_incident_load(read_table(spark, folder, "incidents"), *paths)


CLEAN_INCIDENT_LOAD_SQL = f"""
WITH rows AS (SELECT *, COUNT(*) AS copies FROM incidents GROUP BY ALL)
SELECT dr_no, copies, list_filter([
    CASE WHEN {DUCK_AREA_NO} IS NULL THEN 'area' END,
    CASE WHEN lat IS NULL OR lon IS NULL OR lat = 0 OR lon = 0 THEN 'coordinates' END,
    CASE WHEN {DUCK_DATE_OCC} IS NULL OR {DUCK_DATE_OCC.replace("date_occ", "date_rptd")} IS NULL THEN 'date' END,
    CASE WHEN time_occ IS NULL OR time_occ < 0 OR time_occ > 2359 OR time_occ % 100 > 59 THEN 'time' END
], lambda x: x IS NOT NULL) AS reasons
FROM rows
"""
