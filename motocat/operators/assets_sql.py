"""Reference SQL (DuckDB dialect) for the asset queries."""

from motocat.operators.monitoring_sql import host_sql
from motocat.operators.routing_sql import LOAD_PAGES_SQL

_PATH = r"regexp_extract(url, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)', 1)"
_LEAF = f"split_part(split_part({_PATH}, '/', -1), ';', 1)"
_SUFFIX = f"lower(regexp_extract({_LEAF}, '^\\.*[^.].*(\\.[^.]*)$', 1))"
EXT_SQL = f"CASE WHEN {_SUFFIX} IN ('.jpg', '.jpeg', '.png', '.webp') THEN {_SUFFIX} ELSE '.jpg' END"

FETCH_ASSETS_SQL = """
WITH d AS (SELECT DISTINCT url, status, content, error, fetched_at FROM asset_responses),
c AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC NULLS LAST,
                                   content DESC NULLS LAST, error DESC NULLS LAST) AS rn,
             count(*) OVER (PARTITION BY url) AS attempts FROM d)
SELECT url, status, coalesce(status < 400, false) AS ok,
       CASE WHEN status < 400 THEN content END AS content,
       CASE WHEN status IS NULL THEN error END AS error, attempts
FROM c WHERE rn = 1
"""

ASSET_MANIFEST_SQL = f"""
WITH p AS ({LOAD_PAGES_SQL}),
dl AS (SELECT page_id, generate_subscripts(images, 1) AS pos, unnest(images) AS url
       FROM p WHERE task = 'images' AND status = 'ok' AND images IS NOT NULL),
f AS ({FETCH_ASSETS_SQL})
SELECT dl.page_id, dl.pos::INTEGER AS pos, dl.url,
       CASE WHEN coalesce(f.ok, false) THEN dl.page_id::VARCHAR || '_' || dl.pos::VARCHAR || ({EXT_SQL.replace('url', 'dl.url')}) END AS file,
       coalesce(f.ok, false) AS ok,
       CASE WHEN NOT coalesce(f.ok, false) THEN coalesce(f.error, 'HTTP ' || f.status::VARCHAR, 'no response') END AS error
FROM dl LEFT JOIN f ON f.url = dl.url
"""

BROKEN_IMAGE_LINKS_SQL = f"""
WITH m AS ({ASSET_MANIFEST_SQL}), f AS ({FETCH_ASSETS_SQL})
SELECT m.page_id, m.pos, m.url, f.status FROM m JOIN f ON f.url = m.url WHERE NOT m.ok
"""

ASSET_BYTES_BY_HOST_SQL = f"""
SELECT {host_sql('url')} AS host, count(*) AS n_urls, count(*) FILTER (WHERE ok) AS n_ok,
       count(*) FILTER (WHERE NOT ok) AS n_failed,
       coalesce(sum(octet_length(content)) FILTER (WHERE ok), 0)::BIGINT AS ok_bytes
FROM ({FETCH_ASSETS_SQL}) GROUP BY ALL
"""

ASSET_RETRY_RECOVERIES_SQL = """
WITH d AS (SELECT DISTINCT url, status, content, error, fetched_at FROM asset_responses),
o AS (SELECT url, status, fetched_at,
             row_number() OVER (PARTITION BY url ORDER BY fetched_at, status NULLS FIRST) AS rn,
             count(*) OVER (PARTITION BY url) AS attempts FROM d),
g AS (SELECT url, max(status) FILTER (WHERE rn = 1) AS first_status,
             bool_or(coalesce(status < 400, false)) FILTER (WHERE rn = 1) AS first_ok,
             min(fetched_at) FILTER (WHERE status < 400) AS first_ok_at, max(attempts) AS attempts
      FROM o GROUP BY url)
SELECT url, first_status, first_ok_at, attempts FROM g WHERE NOT first_ok AND first_ok_at IS NOT NULL
"""
