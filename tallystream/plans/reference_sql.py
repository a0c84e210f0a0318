"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``sql/<name>.sql`` file reads the stored tables under their own names
(``visit_messages``, ``video``, ``visitors``, ``device``, ``locations``,
``video_count_changes``, ``video_views``, ``ingest_batches``,
``serving_snapshots``, ``snapshot_reads``). Files that read ``visits`` get the
decoded-visits step of ``sql/visits.sql`` put in front. The statements serve
as an independent check of the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"

# Job name -> reference statement, where the two names differ.
SQL_FOR_JOB = {
    "append_visit_log": "visit_log",
    "ingest_visit_events": "visit_log",
    "backfill_video_views": "serving_rows",
    "create_counter_table": "count_views_per_video",
    "rebuild_counters_from_log": "count_views_per_video",
    "stream_running_video_counts": "count_views_per_video",
    "stream_trigger_backfill": "count_views_per_video",
    "stream_hourly_views": "hourly_views",
    "dedupe_resent_visits": "unique_visits",
    "counter_change_stream": "counter_change_rows",
    "serve_video_views": "replace_serving_rows",
    "load_visitor_profiles": "loaded_visitors",
    "load_video_catalogue": "loaded_videos",
    "publish_visit_events": "published_messages",
    "read_video_catalogue": "video_catalogue",
    "video_title_lookup": "video_titles",
}


def _body(name: str) -> str:
    lines = (SQL_DIR / f"{name}.sql").read_text().splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines).strip()


def with_visits(statement: str) -> str:
    """The statement with the decoded-visits step in front if it reads ``visits``."""
    if not re.search(r"\bvisits\b", statement):
        return statement
    visits = _body("visits")
    if re.match(r"(?i)^with\s", statement):
        return f"WITH {visits},\n{statement[5:]}"
    return f"WITH {visits}\n{statement}"


def reference_sql(name: str) -> str:
    """The full statement for a job or a reference statement name."""
    return with_visits(_body(SQL_FOR_JOB.get(name, name)))


def jobs_with_reference_sql(job_names) -> dict[str, str]:
    """``{job: statement}`` for the given jobs that have a reference statement."""
    out = {}
    for job in job_names:
        name = SQL_FOR_JOB.get(job, job)
        if (SQL_DIR / f"{name}.sql").exists() and name != "visits":
            out[job] = reference_sql(job)
    return out
