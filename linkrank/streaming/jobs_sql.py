"""Reference SQL (DuckDB dialect) for the final results of the streaming jobs."""

from linkrank.plans.edge_files_sql import LOAD_EDGE_FILES_SQL
from linkrank.plans.link_graph_sql import CLEAN_LINK_EDGES_SQL, VERTEX_DEGREES_SQL

# The upserted edge table ends equal to the batch clean edge table.
STREAM_LINK_INGEST_SQL = CLEAN_LINK_EDGES_SQL
# The maintained degree table ends equal to the batch degrees.
STREAM_DEGREE_COUNTS_SQL = VERTEX_DEGREES_SQL
# Appended edges end equal to the batch parse.
STREAM_EDGE_FILE_INGEST_SQL = LOAD_EDGE_FILES_SQL

_LATEST = """
WITH latest AS (
  SELECT * FROM links
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY ingested_at DESC) = 1)"""

STREAM_HOURLY_LINK_COUNTS_SQL = """
WITH first AS (
  SELECT * FROM links WHERE ingested_at - crawled_at <= INTERVAL 7 DAY
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY crawled_at, ingested_at DESC) = 1)
SELECT date_trunc('hour', crawled_at) AS window_start, count(*) AS links, count(DISTINCT src) AS linking_pages
FROM first WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY 1"""

STREAM_LATE_LINK_REPORT_SQL = _LATEST + """
SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS links,
       count(*) FILTER (WHERE ingested_at - crawled_at > INTERVAL 24 HOUR) AS late_links,
       max(epoch(ingested_at) - epoch(crawled_at)) / 3600.0 AS max_delay_hours
FROM latest WHERE crawled_at IS NOT NULL GROUP BY 1"""
