"""DuckDB SQL stating what the crawl reports return (view ``crawl_pages``)."""

CURRENT_SQL = """
WITH cur AS (
  SELECT url, fetch_id, fetched_at, http_status, content_type, title, outlinks,
         count(*) OVER (PARTITION BY url) AS fetches
  FROM crawl_pages
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
), edges AS (
  SELECT DISTINCT url AS src_url, split_part(t, '#', 1) AS dst_url
  FROM (SELECT url, unnest(outlinks) AS t FROM cur WHERE http_status = 200)
  WHERE split_part(t, '#', 1) <> '' AND split_part(t, '#', 1) <> url
)
"""

LATEST_CRAWL_PER_URL_SQL = CURRENT_SQL + "SELECT * FROM cur"

LINK_EDGES_SQL = CURRENT_SQL + "SELECT src_url, dst_url FROM edges"

REVERSE_LINKS_SQL = CURRENT_SQL + """
SELECT dst_url, count(*) AS inlinks, list_sort(list(src_url)) AS sources FROM edges GROUP BY dst_url
"""

TOP_LINKED_PAGES_SQL = CURRENT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY inlinks DESC, dst_url) AS INTEGER) AS rank, dst_url, inlinks
FROM (SELECT dst_url, count(*) AS inlinks FROM edges GROUP BY dst_url) QUALIFY rank <= 25
"""

BROKEN_LINKS_SQL = CURRENT_SQL + """
SELECT e.src_url, e.dst_url, c.http_status AS dst_status
FROM edges e JOIN cur c ON c.url = e.dst_url
WHERE c.http_status IS NULL OR c.http_status <> 200
"""

CRAWL_FRONTIER_SQL = CURRENT_SQL + """
SELECT dst_url AS url, count(*) AS linking_pages FROM edges
WHERE dst_url NOT IN (SELECT url FROM crawl_pages) GROUP BY dst_url
"""

_HOST = "lower(regexp_extract({u}, '://([^/:?#]*)', 1))"

HOST_LINK_GRAPH_SQL = CURRENT_SQL + f"""
SELECT src_host, dst_host, count(*) AS links FROM (
  SELECT {_HOST.format(u='src_url')} AS src_host, {_HOST.format(u='dst_url')} AS dst_host FROM edges
  WHERE strpos(src_url, '://') > 0 AND strpos(dst_url, '://') > 0)
WHERE src_host <> dst_host GROUP BY 1, 2
"""

HOST_CRAWL_SUMMARY_SQL = CURRENT_SQL + f"""
SELECT {_HOST.format(u='url')} AS host, count(*) AS urls, count(*) FILTER (WHERE http_status = 200) AS ok_urls,
       avg(CASE WHEN http_status = 200 THEN coalesce(len(list_distinct(outlinks)), 0) END) AS mean_outlinks,
       max(fetched_at) AS last_fetched
FROM cur GROUP BY 1
"""

ORPHAN_PAGES_SQL = CURRENT_SQL + """
SELECT url, fetched_at FROM cur WHERE http_status = 200
  AND url NOT IN (SELECT split_part(t, '#', 1) FROM (SELECT url AS s, unnest(outlinks) AS t FROM cur WHERE http_status = 200)
                  WHERE split_part(t, '#', 1) <> s)
"""

URL_STATUS_HISTORY_SQL = """
WITH counted AS (
  SELECT url, fetched_at, http_status FROM crawl_pages
  QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY fetch_id DESC) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at)
            - row_number() OVER (PARTITION BY url, http_status ORDER BY fetched_at) AS run
  FROM counted
), periods AS (
  SELECT url, min(fetched_at) AS valid_from, http_status, count(*) AS fetches FROM runs GROUP BY url, http_status, run
)
SELECT url, valid_from, lead(valid_from) OVER (PARTITION BY url ORDER BY valid_from) AS valid_to, http_status, fetches
FROM periods
"""
