"""Reference SQL (DuckDB dialect) for the streaming jobs whose final tables
have an exact batch statement."""

from motocat.operators.monitoring_sql import CAPTURE_HEALTH_HOURLY_SQL
from motocat.operators.routing_sql import CURRENT_CAPTURES_SQL, DEDUPE_CAPTURES_SQL

STREAM_CAPTURE_INGEST_SQL = DEDUPE_CAPTURES_SQL

STREAM_CURRENT_CAPTURES_SQL = f"SELECT url, task, capture_id, captured_at FROM ({CURRENT_CAPTURES_SQL})"

STREAM_CAPTURE_HEALTH_HOURLY_SQL = CAPTURE_HEALTH_HOURLY_SQL
