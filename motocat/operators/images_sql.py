"""Reference SQL (DuckDB dialect) for the image rules and the HTML harvest."""

from motocat.operators.routing_sql import CLASSIFY_SITE_SQL, LOAD_PAGES_SQL

SITE_PAGES_SQL = f"""
SELECT lp.*, cs.site FROM ({LOAD_PAGES_SQL}) lp JOIN ({CLASSIFY_SITE_SQL}) cs USING (page_id, task)
WHERE lp.status = 'ok'
"""


def _pages(task: str, site: str) -> str:
    return f"(SELECT * FROM ({SITE_PAGES_SQL}) WHERE task = '{task}' AND site = '{site}')"


def _explode(src: str, arr: str, fields: str) -> str:
    return f"""
SELECT page_id, pos::INTEGER AS pos, {fields} FROM (
  SELECT page_id, generate_subscripts(a, 1) AS pos, unnest(a) AS it
  FROM (SELECT page_id, {arr} AS a FROM {src}))
"""


VENTO_GALLERY_BASE_SQL = f"""
SELECT page_id, CASE WHEN anchor IS NOT NULL THEN substr(anchor, 1, strpos(anchor, '-01.jpg') - 1) END AS base
FROM (SELECT page_id, list_filter(images, lambda u: ends_with(u, '-01.jpg'))[1] AS anchor
      FROM {_pages('images', 'vento')})
"""

NUMBERED_URLS_SQL = f"""
SELECT page_id, n::INTEGER AS n, base || '-' || lpad(n::VARCHAR, 2, '0') || '.jpg' AS url
FROM ({VENTO_GALLERY_BASE_SQL}) b, range(1, 20) t(n) WHERE base IS NOT NULL
"""

VENTO_IMAGES_SQL = f"""
WITH b AS (SELECT p.page_id, p.images, g.base FROM {_pages('images', 'vento')} p
           JOIN ({VENTO_GALLERY_BASE_SQL}) g USING (page_id) WHERE g.base IS NOT NULL)
{_explode('b', "list_concat(list_transform(list_filter(images, lambda u: contains(u, base)), lambda u: {'u': u, 'o': 'observed'}), list_transform(range(1, 20), lambda n: {'u': base || '-' || lpad(n::VARCHAR, 2, '0') || '.jpg', 'o': 'generated'}))", "it.u AS image_url, it.o AS origin")}
"""

ITALIKA_IMAGES_SQL = _explode(_pages("images", "italika"),
                              "list_filter(images, lambda u: contains(u, 'width'))", "it AS image_url")

HONDA_GALLERY_SQL = _explode(_pages("images", "honda"),
                             "list_filter(images, lambda u: contains(u, '/gallery/') AND NOT contains(u, '/thumbs/'))",
                             "it AS image_url")

_HONDA_COLORS = ("list_transform(list_filter(images, lambda u: regexp_extract(u, '/thumbs/([^/]+)', 1) <> '' "
                 "AND NOT regexp_matches(left(regexp_extract(u, '/thumbs/([^/]+)', 1), 1), '^[0-9]')), "
                 "lambda u: replace(replace(u, '/thumbs/', '/'), '.jpg', '.png'))")

HONDA_COLOR_IMAGES_SQL = _explode(_pages("images", "honda"), _HONDA_COLORS, "it AS image_url")

HONDA_IMAGES_SQL = _explode(
    _pages("images", "honda"),
    "list_concat(list_transform(list_filter(images, lambda u: contains(u, '/gallery/') AND NOT contains(u, '/thumbs/')), "
    "lambda u: {'u': u, 'o': 'observed'}), list_transform(" + _HONDA_COLORS + ", lambda u: {'u': u, 'o': 'rewritten'}))",
    "it.u AS image_url, it.o AS origin")

YAMAHA_IMAGES_SQL = _explode(
    _pages("images", "yamaha"),
    "list_filter(images, lambda u: contains(u, split_part(url, '/', -1)))", "it AS image_url")

AUTECO_CANDIDATES_SQL = f"""
WITH a AS (SELECT page_id, list_filter(images, lambda u: contains(u, 'interna-de-producto'))[1] AS anchor
           FROM {_pages('images', 'auteco_tvs')}),
p AS (SELECT page_id, CASE WHEN split_part(anchor, '/', -1) = '' THEN anchor
                           ELSE replace(anchor, split_part(anchor, '/', -1), '') END AS prefix
      FROM a WHERE anchor IS NOT NULL)
SELECT page_id, k::INTEGER AS k, prefix || 'Galeria-imagen-' || k::VARCHAR AS candidate
FROM p, range(1, 8) t(k)
"""

LATEST_RESPONSES_SQL = """
SELECT url, status FROM asset_responses
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, status DESC NULLS LAST) = 1
"""

AUTECO_IMAGES_SQL = f"""
WITH c AS ({AUTECO_CANDIDATES_SQL}), r AS ({LATEST_RESPONSES_SQL}),
s AS (SELECT c.page_id, c.k, c.candidate || '.webp' AS webp, w.status AS ws, c.candidate || '.png' AS png, p.status AS ps
      FROM c LEFT JOIN r w ON w.url = c.candidate || '.webp' LEFT JOIN r p ON p.url = c.candidate || '.png'),
rows AS (SELECT page_id, k, 1 AS j, webp AS image_url, true AS verified FROM s WHERE ws = 200
         UNION ALL SELECT page_id, k, 1, png, true FROM s WHERE ws = 404 AND ps = 200
         UNION ALL SELECT page_id, k, 2, webp, false FROM s WHERE ws = 404 AND ps = 200)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY k, j)::INTEGER AS pos, k, image_url, verified FROM rows
"""

FILTER_URLS_SQL = f"""
SELECT page_id, pos::INTEGER AS pos, image_url FROM (
  SELECT page_id, generate_subscripts(images, 1) AS pos, unnest(images) AS image_url
  FROM ({LOAD_PAGES_SQL}) WHERE task = 'images' AND images IS NOT NULL)
WHERE contains(image_url, 'width=800')
"""

VENTO_SPECS_SQL = _explode(
    _pages("specs", "vento"),
    "CASE WHEN len(list_filter(links, lambda u: contains(u, 'https://www.vento.com/wp-content/uploads/FT-'))) > 0 "
    "THEN [{'v': list_filter(links, lambda u: contains(u, 'https://www.vento.com/wp-content/uploads/FT-'))[1], 'k': 'link'}] "
    "ELSE list_transform(links, lambda u: {'v': u, 'k': 'fallback_link'}) END",
    "it.v AS value, it.k AS kind")

_HTML_PAGES = f"(SELECT * FROM ({LOAD_PAGES_SQL}) WHERE html IS NOT NULL)"

IMG_RE = r"""(?i)<img[^>]+(?:src|data-src|data-lazy-src|data-original)\s*=\s*['"]([^'"]+)['"]"""
SRCSET_RE = r"""(?i)srcset\s*=\s*['"]([^'"]+)['"]"""
CSS_RE = r"(?i)url\(([^)]+)\)"
SKIP_RE = r"(?i)\.(js|css|woff2?|ttf|eot|map)(\?|#|$)"


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _rows(arr: str, name: str) -> str:
    return f"""
SELECT page_id, task, pos::INTEGER AS pos, it AS {name} FROM (
  SELECT page_id, task, generate_subscripts(a, 1) AS pos, unnest(a) AS it
  FROM (SELECT page_id, task, {arr} AS a FROM {_HTML_PAGES}))
"""


_STRIP = "regexp_replace(regexp_replace({x}, '^[\\s\\x1c-\\x1f\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+', ''), '[\\s\\x1c-\\x1f\\x85\\xa0\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]+$', '')"
_UNQUOTE = "regexp_replace(regexp_replace({x}, '^[''\"]+', ''), '[''\"]+$', '')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _unquote(x: str) -> str:
    return _UNQUOTE.format(x=x)


_IMG_LIST = f"regexp_extract_all(html, {_q(IMG_RE)}, 1)"
_SRCSET_LIST = (f"flatten(list_transform(regexp_extract_all(html, {_q(SRCSET_RE)}, 1), "
                f"lambda v: list_transform(string_split(v, ','), lambda p: split_part({_strip('p')}, ' ', 1))))")
_CSS_LIST = (f"list_filter(list_transform(regexp_extract_all(html, {_q(CSS_RE)}, 1), lambda u: {_unquote(_strip('u'))}), "
             f"lambda u: NOT regexp_matches(u, {_q(SKIP_RE)}))")

IMG_ATTRIBUTE_URLS_SQL = _rows(_IMG_LIST, "url")
SRCSET_URLS_SQL = _rows(_SRCSET_LIST, "url")
CSS_URLS_SQL = _rows(_CSS_LIST, "url")

HARVEST_IMAGES_SQL = f"""
WITH c AS (
  SELECT page_id, task, generate_subscripts(a, 1) AS i, unnest(a) AS u
  FROM (SELECT page_id, task, list_concat({_IMG_LIST}, {_SRCSET_LIST}, {_CSS_LIST}) AS a FROM {_HTML_PAGES})),
k AS (SELECT page_id, task, {_unquote(_strip('u'))} AS u, i FROM c),
f AS (SELECT page_id, task, u, min(i) AS i FROM k WHERE u <> '' AND NOT starts_with(u, 'data:') GROUP BY ALL)
SELECT page_id, task, row_number() OVER (PARTITION BY page_id, task ORDER BY i)::INTEGER AS pos, u AS image_url FROM f
"""
