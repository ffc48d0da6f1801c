"""Incremental forms of the reports over incident files arriving in a folder.

Each job reads the folder as a Structured Streaming file source, keeps its
progress (and, for aggregates, its running state) in a checkpoint folder,
and can be stopped and restarted without losing or repeating input.
"""

from patrolstat.streaming.reports import (
    incident_stream,
    read_snapshot,
    stream_day_segment_counts,
    stream_monthly_counts,
    stream_peak_months,
    stream_report_bursts,
    stream_station_distance_report,
    stream_surge_alerts,
    stream_year_extract,
    stream_zip_enrichment,
)

__all__ = [
    "incident_stream",
    "read_snapshot",
    "stream_day_segment_counts",
    "stream_monthly_counts",
    "stream_peak_months",
    "stream_report_bursts",
    "stream_station_distance_report",
    "stream_surge_alerts",
    "stream_year_extract",
    "stream_zip_enrichment",
]
