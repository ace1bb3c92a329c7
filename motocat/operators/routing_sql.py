"""Reference SQL (DuckDB dialect) for the routing and page-loading queries.

Each statement runs over views named like the input tables and states the
same result as the DataFrame operator; the tests compare the two.
"""

LATEST_REQUESTS_SQL = """
SELECT page_id, task, r.url AS url, r.subsite AS subsite, requested_at FROM (
  SELECT page_id, task,
         arg_min({'url': url, 'subsite': subsite},
                 (-epoch_us(requested_at), url, subsite IS NOT NULL, subsite)) AS r,
         max(requested_at) AS requested_at
  FROM page_requests GROUP BY page_id, task)
"""

SITE_CASE_SQL = """
CASE WHEN contains(url, 'vento.com') THEN 'vento'
     WHEN contains(url, 'italika.mx') THEN 'italika'
     WHEN contains(url, 'honda.mx') THEN 'honda'
     WHEN contains(url, 'yamaha-motor') THEN 'yamaha'
     WHEN contains(url, 'rydermx.com') THEN 'ryder'
     WHEN contains(url, 'zmoto.com.mx') THEN 'zmoto'
     WHEN contains(url, 'tvsmotor.com') THEN 'tvs'
     WHEN contains(url, 'auteco.com.co') THEN
          CASE eff_subsite WHEN 'victory' THEN 'auteco_victory' WHEN 'tvs' THEN 'auteco_tvs'
                           WHEN 'ceronte' THEN 'auteco_ceronte' END
END
"""

EFF_SUBSITE_SQL = """
coalesce(subsite, CASE WHEN contains(url, 'auteco') AND contains(url, '-')
                       THEN string_split(url, '-')[2] END)
"""

CLASSIFY_SITE_SQL = f"""
WITH r AS ({LATEST_REQUESTS_SQL}),
e AS (SELECT page_id, task, url, {EFF_SUBSITE_SQL} AS eff_subsite FROM r)
SELECT page_id, task, url, eff_subsite, {SITE_CASE_SQL} AS site FROM e
"""

DERIVE_SUBSITE_SQL = """
SELECT url, CASE WHEN contains(url, 'auteco') AND contains(url, '-')
                 THEN string_split(url, '-')[2] END AS subsite
FROM (SELECT DISTINCT url FROM page_requests)
"""

CURRENT_CAPTURES_SQL = """
SELECT url, task, capture_id, captured_at, html, images, links, payload
FROM page_captures WHERE error IS NULL
QUALIFY row_number() OVER (PARTITION BY url, task ORDER BY captured_at DESC, capture_id DESC) = 1
"""

LOAD_PAGES_SQL = f"""
WITH r AS ({LATEST_REQUESTS_SQL}), c AS ({CURRENT_CAPTURES_SQL})
SELECT r.page_id, r.task, r.url, r.subsite, c.capture_id, c.captured_at,
       c.html, c.images, c.links, c.payload,
       CASE WHEN c.capture_id IS NULL THEN 'missing_page' ELSE 'ok' END AS status
FROM r LEFT JOIN c ON r.url = c.url AND r.task = c.task
"""

DEDUPE_CAPTURES_SQL = "SELECT DISTINCT * FROM page_captures"

CAPTURE_WORK_LIST_SQL = f"""
WITH s AS ({CLASSIFY_SITE_SQL}),
p AS (SELECT DISTINCT ON (site, task) * FROM capture_profiles ORDER BY site, task),
pp AS (SELECT arg_min(formats, site) AS formats, arg_min(wait_ms, site) AS wait_ms,
              arg_min(actions, site) AS actions, count(*) AS n
       FROM capture_profiles WHERE task = 'product')
SELECT s.page_id, s.task, s.url, s.site, p.formats, p.wait_ms, p.actions
FROM s JOIN p ON s.site = p.site AND s.task = p.task
WHERE s.task IN ('images', 'specs')
UNION ALL
SELECT s.page_id, s.task, s.url, s.site, pp.formats, pp.wait_ms, pp.actions
FROM s, pp WHERE s.task = 'product' AND pp.n > 0
"""

CAPTURE_PROFILE_GAPS_SQL = f"""
WITH s AS ({CLASSIFY_SITE_SQL})
SELECT site, task, count(*) AS n_requests FROM s
WHERE task IN ('images', 'specs') AND site IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM capture_profiles p WHERE p.site = s.site AND p.task = s.task)
GROUP BY site, task
"""

VALIDATE_REQUESTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM page_requests),
k AS (SELECT page_id, task, min(url) <> max(url) AS conflict FROM d GROUP BY page_id, task)
SELECT page_id, task, url, requested_at, reason FROM (
  SELECT d.*, CASE WHEN task NOT IN ('images', 'specs', 'product') THEN 'bad_task'
                   WHEN NOT (starts_with(url, 'http://') OR starts_with(url, 'https://'))
                        OR regexp_matches(url, '\\s') THEN 'bad_url'
                   WHEN k.conflict THEN 'conflict' END AS reason
  FROM d JOIN k USING (page_id, task))
WHERE reason IS NOT NULL
"""
