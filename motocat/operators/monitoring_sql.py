"""Reference SQL (DuckDB dialect) for the capture and request health queries."""

from motocat.operators.routing_sql import CAPTURE_WORK_LIST_SQL, LATEST_REQUESTS_SQL, LOAD_PAGES_SQL


def host_sql(col: str) -> str:
    """Lower-cased text between '://' and the next '/', '?' or '#'; null without '://'."""
    return f"CASE WHEN contains({col}, '://') THEN lower(regexp_extract({col}, '://([^/?#]*)', 1)) END"


LATE_CAPTURES_SQL = """
SELECT DISTINCT capture_id, url, task, captured_at,
       (epoch_us(received_at) - epoch_us(captured_at)) // 1000000 AS delay_s
FROM page_captures WHERE epoch_us(received_at) - epoch_us(captured_at) > 86400000000
"""

CAPTURE_ERROR_SUMMARY_SQL = f"""
SELECT {host_sql('url')} AS host, error, count(*) AS n, min(captured_at) AS first_at, max(captured_at) AS last_at
FROM (SELECT DISTINCT capture_id, url, error, captured_at FROM page_captures WHERE error IS NOT NULL)
GROUP BY ALL
"""

CAPTURE_OUTAGES_SQL = f"""
WITH c AS (SELECT DISTINCT capture_id, {host_sql('url')} AS host, error, captured_at,
                  date_trunc('hour', captured_at) AS hour FROM page_captures),
bad AS (SELECT host, hour, min(captured_at) AS lo, max(captured_at) AS hi, count(*) AS n
        FROM c GROUP BY host, hour HAVING count(error) = count(*)),
good AS (SELECT host, captured_at AS good_at FROM c WHERE error IS NULL),
ends AS (SELECT bad.*, (SELECT min(good_at) FROM good WHERE good.host IS NOT DISTINCT FROM bad.host AND good_at > bad.hi)
                       AS recovered_at FROM bad)
SELECT host, min(lo) AS first_failure_at, max(hi) AS last_failure_at, recovered_at,
       count(*) AS n_hours, sum(n)::BIGINT AS n_failed
FROM ends GROUP BY host, recovered_at
"""

TOP_CAPTURED_URLS_SQL = """
SELECT (row_number() OVER (ORDER BY n DESC, url))::INTEGER AS rank, url, n AS n_captures
FROM (SELECT url, count(DISTINCT capture_id) AS n FROM page_captures GROUP BY url)
ORDER BY n DESC, url LIMIT 10
"""

REQUEST_FULFILMENT_TIME_SQL = f"""
WITH r AS ({LATEST_REQUESTS_SQL})
SELECT r.page_id, r.task, r.requested_at, min(c.captured_at) AS first_capture_at,
       (epoch_us(min(c.captured_at)) - epoch_us(r.requested_at)) // 1000000 AS wait_s
FROM r LEFT JOIN page_captures c
  ON c.url = r.url AND c.task = r.task AND c.error IS NULL AND c.captured_at >= r.requested_at
GROUP BY r.page_id, r.task, r.requested_at
"""

RESUME_CAPTURE_BACKLOG_SQL = f"""
WITH w AS ({CAPTURE_WORK_LIST_SQL}), r AS ({LATEST_REQUESTS_SQL})
SELECT w.page_id, w.task, w.url, r.requested_at FROM w JOIN r USING (page_id, task)
WHERE NOT EXISTS (SELECT 1 FROM page_captures c WHERE c.url = w.url AND c.task = w.task
                  AND c.error IS NULL AND c.captured_at >= r.requested_at)
"""

REFRESH_CANDIDATES_SQL = f"""
WITH p AS ({LOAD_PAGES_SQL}), a AS (SELECT max(captured_at) AS as_of FROM page_captures)
SELECT page_id, task, url, captured_at,
       ((epoch_us(as_of) - epoch_us(captured_at)) // 86400000000)::INTEGER AS age_days
FROM p, a WHERE status = 'ok' AND epoch_us(as_of) - epoch_us(captured_at) > 30 * 86400000000
"""

IMAGE_URL_REUSE_SQL = f"""
WITH p AS ({LOAD_PAGES_SQL}),
e AS (SELECT page_id, unnest(images) AS image_url FROM p WHERE task = 'images' AND images IS NOT NULL)
SELECT image_url, count(DISTINCT page_id) AS n_pages, count(*) AS n_listings FROM e
GROUP BY image_url HAVING count(DISTINCT page_id) >= 2
"""

IMAGE_LIST_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT capture_id, url, captured_at, images FROM page_captures
           WHERE task = 'images' AND error IS NULL AND images IS NOT NULL),
s AS (SELECT *, lag(images) OVER (PARTITION BY url ORDER BY captured_at, capture_id) AS prev,
             row_number() OVER (PARTITION BY url ORDER BY captured_at, capture_id) AS rn FROM d),
c AS (SELECT url, capture_id, captured_at,
             len(list_distinct(list_filter(images, lambda x: NOT list_contains(prev, x))))::INTEGER AS n_added,
             len(list_distinct(list_filter(prev, lambda x: NOT list_contains(images, x))))::INTEGER AS n_removed
      FROM s WHERE rn > 1)
SELECT * FROM c WHERE n_added <> 0 OR n_removed <> 0
"""

CAPTURE_HEALTH_HOURLY_SQL = f"""
SELECT {host_sql('url')} AS host, date_trunc('hour', captured_at) AS hour, count(*) AS n_captures,
       count(*) FILTER (WHERE error IS NOT NULL) AS n_failed,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(captured_at) > 86400000000) AS n_late
FROM (SELECT DISTINCT capture_id, url, captured_at, received_at, error FROM page_captures)
GROUP BY ALL
"""
