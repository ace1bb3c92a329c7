"""Reference SQL (DuckDB dialect) for the site-map queries."""

from motocat.operators.monitoring_sql import host_sql

SITE_URLS_SQL = f"""
WITH h AS (SELECT DISTINCT {host_sql('start_url')} AS host FROM crawl_starts),
c AS (SELECT url FROM page_requests UNION ALL SELECT url FROM page_captures
      UNION ALL SELECT unnest(links) AS url FROM page_captures WHERE links IS NOT NULL)
SELECT DISTINCT {host_sql('url')} AS host, url FROM c
WHERE {host_sql('url')} IN (SELECT host FROM h WHERE host IS NOT NULL)
"""

# Breadth-first closure; depth is bounded far above any depth in the
# tables, and the test checks the bound is not reached.
SITE_MAP_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT url, unnest(links) AS link FROM page_captures
                     WHERE error IS NULL AND links IS NOT NULL),
s AS (SELECT DISTINCT start_url, {host_sql('start_url')} AS h FROM crawl_starts),
r(start_url, h, url, depth) AS (
  SELECT start_url, h, start_url, 0 FROM s
  UNION
  SELECT r.start_url, r.h, e.link, r.depth + 1 FROM r JOIN e ON e.url = r.url
  WHERE {host_sql('e.link')} = r.h AND r.depth < 40)
SELECT start_url, url, min(depth)::INTEGER AS depth FROM r GROUP BY start_url, url
"""
