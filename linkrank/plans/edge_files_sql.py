"""Reference SQL (DuckDB dialect) for parsing edge-list lines."""

_CLASSIFIED_LINES = """
WITH stripped AS (
  SELECT path, line_no, line, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM edge_lines),
fields AS (
  SELECT *, regexp_split_to_array(t, '[ \t]+') AS f FROM stripped WHERE t <> '' AND NOT starts_with(t, '#')),
parsed AS (
  SELECT *, len(f) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS src,
    CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS dst
  FROM fields)"""

LOAD_EDGE_FILES_SQL = _CLASSIFIED_LINES + """
SELECT src, dst, path, line_no FROM parsed WHERE n >= 2 AND src IS NOT NULL AND dst IS NOT NULL"""

QUARANTINE_EDGE_LINES_SQL = _CLASSIFIED_LINES + """
SELECT path, line_no, line, CASE WHEN n < 2 THEN 'fields' ELSE 'number' END AS reason
FROM parsed WHERE n < 2 OR src IS NULL OR dst IS NULL"""

_EDGE_FILE_GRAPH = """,
wedges AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS weight FROM parsed
           WHERE n >= 2 AND src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst),
deg AS (SELECT id, sum(i) AS in_degree, sum(o) AS out_degree FROM (
          SELECT src AS id, 0 AS i, weight AS o FROM wedges UNION ALL SELECT dst, weight, 0 FROM wedges) t
        GROUP BY id)"""


def _edge_file_hits_sql(seed: str, first: str) -> str:
    from linkrank.plans.link_graph_sql import unrolled_hits_ctes
    ctes, a, h = unrolled_hits_ctes(5, seed, first=first)
    return (_CLASSIFIED_LINES + _EDGE_FILE_GRAPH + ",\n" + ctes +
            f"\nSELECT d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM deg d "
            f"LEFT JOIN {a} a ON a.id = d.id LEFT JOIN {h} h ON h.id = d.id")


# Normalised degree-seeded HITS of the parsed edges (the divisors σt and √N cancel).
RANK_EDGE_FILE_SPECTRAL_SQL = _edge_file_hits_sql("SELECT id, CAST(out_degree AS DOUBLE) AS v FROM deg", "authority")
# Classic HITS of the parsed edges: hub step first from in-degree authority seeds.
RANK_EDGE_FILE_CLASSIC_SQL = _edge_file_hits_sql("SELECT id, CAST(in_degree AS DOUBLE) AS v FROM deg", "hub")
