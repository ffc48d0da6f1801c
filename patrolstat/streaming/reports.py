"""Streaming jobs: appended extracts and enrichments, and running reports.

Sources and sinks:

- The source is a folder that receives incident files (Parquet by default)
  under the fixed incident schema. Files are taken oldest first, all
  that have arrived or ``files_per_trigger`` per micro-batch, and the checkpoint records which
  files have been read.
- Row-level jobs (the year extract and the ZIP enrichment) append to a
  Parquet folder. The file sink commits each micro-batch to its metadata log
  together with the checkpoint, so every input row lands exactly once, also
  across a stop and restart; readers of the folder see only committed files.
- Running reports keep their aggregate state in the checkpoint's state store
  and, after every micro-batch, write a Parquet snapshot of the complete
  current report; :func:`read_snapshot` reads the newest. The state holds one row per group (a month, a part of the
  day, a division), so it stays small however much input arrives. A late
  report of an old month still adds to that month: no watermark drops it.

Every job returns the started :class:`~pyspark.sql.streaming.StreamingQuery`.
The default trigger processes everything available and stops
(``availableNow``); pass ``trigger={"processingTime": "1 minute"}`` to keep
running.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from patrolstat.functions.dates import as_timestamp, in_year
from patrolstat.operators.aggregates import count_by, mean_and_count, top_n_per_group
from patrolstat.operators.filters import street_with_time
from patrolstat.plans.extracts import with_occurrence_timestamp
from patrolstat.plans.forecasts import reports_per_day, surge_alerts
from patrolstat.plans.geocoding import incidents_with_zip
from patrolstat.plans.months import with_calendar
from patrolstat.plans.segments import with_day_segment
from patrolstat.plans.stations import station_distances
from patrolstat.sources.tables import INCIDENT_SCHEMA

# A burst has at least so many reports, each at most so many days after the one before.
BURST_REPORTS = 3
BURST_DAYS = 7

_AVAILABLE_NOW = {"availableNow": True}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within it keep their running state on disk, for states that grow with the input."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def incident_stream(
    spark: SparkSession,
    inbox: str,
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
    schema: str = INCIDENT_SCHEMA,
) -> DataFrame:
    """A streaming DataFrame of the incident files arriving in ``inbox``, oldest file first."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", False)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.load(inbox)


def _append(df: DataFrame, sink: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start(sink)
    )


def _snapshots(
    report: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    keep: bool = True,
) -> StreamingQuery:
    """Run the streaming aggregate ``report`` in complete mode, writing each micro-batch's snapshot to a folder of its own.

    A batch that is repeated after a crash replaces its own folder only, so the
    snapshot that readers use (see :func:`read_snapshot`) is always complete.
    With ``keep=False`` a batch isn't held in memory, which suits a ``finish`` that reads it once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # ``finish`` may use the batch several times; the running state must be updated only once.
        batch = batch.persist() if finish and keep else batch
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(f"{sink}/batch-{batch_id:012d}")
        batch.unpersist()

    return (
        report.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**(trigger or _AVAILABLE_NOW))
        .start()
    )


def read_snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The newest complete snapshot of a running report kept at ``sink``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{sink}/batch-*/_SUCCESS")
    found = marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marker)
    complete = sorted(status.getPath().getParent().toString() for status in found)
    if not complete:
        raise FileNotFoundError(f"no complete snapshot at {sink}")
    return spark.read.parquet(complete[-1])


def stream_year_extract(
    stream: DataFrame, sink: str, checkpoint: str, year: int = 2015, trigger: dict | None = None
) -> StreamingQuery:
    """Append the arriving incidents of ``year``, with ``date_occ`` as a timestamp, to Parquet at ``sink``."""
    typed = with_occurrence_timestamp(stream)
    return _append(typed.where(in_year(F.col("date_occ"), year)), sink, checkpoint, trigger)


def stream_zip_enrichment(
    stream: DataFrame, geocode: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append each arriving incident with the main ZIP of every geocode row at its point (left join)."""
    return _append(incidents_with_zip(stream, geocode), sink, checkpoint, trigger)


def _monthly(stream: DataFrame) -> DataFrame:
    return count_by(with_calendar(stream.select("date_occ")), "year", "month", name="crime_total")


def stream_monthly_counts(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a snapshot of incident counts per (year, month) of occurrence at ``sink``."""
    return _snapshots(_monthly(stream), sink, checkpoint, trigger)


def stream_peak_months(
    stream: DataFrame, sink: str, checkpoint: str, n: int = 3, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a snapshot of the ``n`` busiest months of each year (with ties) at ``sink``.

    The running state is the monthly counts; each snapshot ranks them.
    """

    def rank(counts: DataFrame) -> DataFrame:
        return top_n_per_group(counts, ["year"], "crime_total", n).select("year", "month", "crime_total", "ranking")

    return _snapshots(_monthly(stream), sink, checkpoint, trigger, finish=rank)


def stream_day_segment_counts(
    stream: DataFrame, sink: str, checkpoint: str, premise: str = "STREET", trigger: dict | None = None
) -> StreamingQuery:
    """Keep a snapshot of street-incident counts per part of the day at ``sink``."""
    street = street_with_time(stream.select("premis_desc", "time_occ"), premise)
    return _snapshots(count_by(with_day_segment(street), "time_segment"), sink, checkpoint, trigger)


def stream_station_distance_report(
    stream: DataFrame, stations: DataFrame, sink: str, checkpoint: str, prefix: str = "1", trigger: dict | None = None
) -> StreamingQuery:
    """Keep a snapshot of the per-division station distance report at ``sink``.

    Each arriving fact joins the static station lookup; the running state per
    division is the sum and count of distances, so the mean is exact over all
    input so far.
    """
    report = mean_and_count(station_distances(stream, stations, prefix), "division", "distance_km")
    return _snapshots(report, sink, checkpoint, trigger)


def stream_report_bursts(
    stream: DataFrame, sink: str, checkpoint: str, days: int = BURST_DAYS, least: int = BURST_REPORTS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep a snapshot at ``sink`` of the bursts of reports at one address: at least ``least`` with at most ``days`` between neighbours.

    The running state is the report numbers of each day and place, so that
    re-sent copies add nothing and a place that never rests has no ever longer
    list. Each snapshot joins the days to runs anew, as a late report may extend a run or join two.
    """
    day = F.to_date(as_timestamp(stream, "date_rptd"))
    reports = stream.select("location", "area_name", "dr_no", day.alias("day")).where("day is not null")
    daily = reports.groupBy("location", "area_name", "day").agg(F.collect_set("dr_no").alias("dr_nos"))

    def bursts(batch: DataFrame) -> DataFrame:
        place = Window.partitionBy("location", "area_name").orderBy("day")
        opens = F.coalesce(F.datediff("day", F.lag("day").over(place)) > days, F.lit(True))
        first_day = F.max(F.when(F.col("opens"), F.col("day"))).over(place)
        runs = batch.withColumn("opens", opens).withColumn("first_day", first_day)
        numbers = runs.select("location", "area_name", "first_day", "day", F.explode_outer("dr_nos").alias("dr_no"))
        counted = numbers.groupBy("location", "area_name", "first_day").agg(F.max("day").alias("last_day"), F.count_distinct("dr_no").alias("reports"))
        return counted.where(F.col("reports") >= least).select("location", "area_name", "first_day", "last_day", "reports")

    with _state_on_disk(stream.sparkSession):
        return _snapshots(daily, sink, checkpoint, trigger, finish=bursts, keep=False)


def stream_surge_alerts(stream: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a snapshot of the days on which an area received unusually many reports at ``sink``.

    The running state is the number of reports per area and day. Each snapshot
    compares them anew, since a late report changes the baseline of later days.
    """
    return _snapshots(reports_per_day(stream), sink, checkpoint, trigger, finish=surge_alerts)
