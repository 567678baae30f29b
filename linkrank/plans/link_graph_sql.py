"""Reference SQL (DuckDB dialect) for the link-graph queries whose result SQL
can state exactly, used by the tests to check the Spark plans.

Each constant is named for what it computes and reads the tables as views
named after them (``links``, ``nodes``, ``prior_scores``). Iterative rankings
are written with their rounds unrolled into common table expressions.
"""

from __future__ import annotations

# Latest record per link, and the clean edges (both endpoints set).
LATEST_LINKS_CTE = """
latest AS (
  SELECT link_id, src, dst, anchor, crawled_at, ingested_at FROM links
  QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY ingested_at DESC) = 1
),
edges AS (SELECT * FROM latest WHERE src IS NOT NULL AND dst IS NOT NULL),
wedges AS (SELECT src, dst, CAST(count(*) AS BIGINT) AS weight FROM edges GROUP BY src, dst),
deg AS (
  SELECT id, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
         CAST(sum(i) + sum(o) AS BIGINT) AS degree
  FROM (SELECT src AS id, 0 AS i, weight AS o FROM wedges
        UNION ALL SELECT dst AS id, weight AS i, 0 AS o FROM wedges) t
  GROUP BY id
)"""


def _with(body: str, extra: str = "") -> str:
    return f"WITH {LATEST_LINKS_CTE}{(',' + extra) if extra else ''}\n{body}"


CLEAN_LINK_EDGES_SQL = _with("SELECT link_id, src, dst, anchor, crawled_at, ingested_at FROM edges")

WEIGHTED_EDGES_SQL = _with("SELECT src, dst, weight FROM wedges")

VERTEX_LIST_SQL = _with(
    "SELECT d.id, n.node_id IS NOT NULL AS crawled FROM deg d LEFT JOIN nodes n ON n.node_id = d.id")

VERTEX_COUNT_SQL = _with(
    "SELECT (SELECT count(*) FROM deg) AS vertices, (SELECT count(*) FROM edges) AS edges, "
    "(SELECT count(*) FROM wedges) AS pairs")

VERTEX_DEGREES_SQL = _with("SELECT id, in_degree, out_degree, degree FROM deg")

IN_NEIGHBORS_SQL = _with(
    "SELECT d.id, coalesce((SELECT list(e.src ORDER BY e.src) FROM edges e WHERE e.dst = d.id), "
    "CAST([] AS BIGINT[])) AS neighbors FROM deg d")

OUT_NEIGHBORS_SQL = _with(
    "SELECT d.id, coalesce((SELECT list(e.dst ORDER BY e.dst) FROM edges e WHERE e.src = d.id), "
    "CAST([] AS BIGINT[])) AS neighbors FROM deg d")

PRUNED_VERTICES_SQL = _with("SELECT id, degree FROM deg WHERE degree >= 10")

PRUNED_EDGES_SQL = _with(
    "SELECT w.src, w.dst, w.weight FROM wedges w JOIN deg s ON s.id = w.src JOIN deg t ON t.id = w.dst "
    "WHERE s.degree >= 10 AND t.degree >= 10")

VERTEX_ROLES_SQL = _with(
    "SELECT id, CASE WHEN in_degree = 0 THEN 'source' WHEN out_degree = 0 THEN 'sink' ELSE 'inner' END AS role "
    "FROM deg")

DEGREE_DISTRIBUTION_SQL = _with(
    "SELECT 'in' AS direction, in_degree AS degree, count(*) AS vertices FROM deg GROUP BY in_degree "
    "UNION ALL SELECT 'out', out_degree, count(*) FROM deg GROUP BY out_degree")

CRAWL_FRONTIER_SQL = _with(
    "SELECT dst AS id, count(*) AS in_degree, count(DISTINCT src) AS linking_pages, "
    "min(crawled_at) AS first_linked_at FROM edges "
    "WHERE dst NOT IN (SELECT node_id FROM nodes) GROUP BY dst")

ADJACENCY_ROWS_SQL = _with(
    "SELECT src AS id, list(dst ORDER BY dst) AS indices, list(CAST(weight AS DOUBLE) ORDER BY dst) AS \"values\" "
    "FROM wedges GROUP BY src")

ADJACENCY_ROWS_TRANSPOSED_SQL = _with(
    "SELECT dst AS id, list(src ORDER BY src) AS indices, list(CAST(weight AS DOUBLE) ORDER BY src) AS \"values\" "
    "FROM wedges GROUP BY dst")

_PRUNED_GRAMIAN_CTE = """
kept AS (SELECT w.* FROM wedges w JOIN deg s ON s.id = w.src JOIN deg t ON t.id = w.dst
         WHERE s.degree >= 10 AND t.degree >= 10),
gram AS (SELECT a.dst AS i, b.dst AS j, CAST(sum(a.weight * b.weight) AS BIGINT) AS value
         FROM kept a JOIN kept b ON a.src = b.src GROUP BY a.dst, b.dst)"""

COCITATION_GRAMIAN_SQL = _with("SELECT i, j, value FROM gram", _PRUNED_GRAMIAN_CTE)

GRAMIAN_ROWS_SQL = _with(
    "SELECT i AS id, list(j ORDER BY j) AS indices, list(value ORDER BY j) AS \"values\" FROM gram GROUP BY i",
    _PRUNED_GRAMIAN_CTE)

TOP_COCITED_PAIRS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY cocitations DESC, i, j) AS INTEGER) AS rank, i, j, cocitations "
    "FROM (SELECT a.dst AS i, b.dst AS j, CAST(sum(a.weight * b.weight) AS BIGINT) AS cocitations "
    "FROM wedges a JOIN wedges b ON a.src = b.src AND a.dst < b.dst GROUP BY a.dst, b.dst) p "
    "ORDER BY cocitations DESC, i, j LIMIT 100")

_PRIOR_CTE = """
prior AS (
  SELECT node_id AS id, authority, hub FROM prior_scores
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY as_of DESC) = 1
)"""

AUTHORITY_STEP_SQL = _with(
    "SELECT d.id, coalesce((SELECT sum(w.weight * coalesce(p.hub, 0)) FROM wedges w JOIN prior p ON p.id = w.src "
    "WHERE w.dst = d.id), 0.0) AS authority FROM deg d", _PRIOR_CTE)

HUB_STEP_SQL = _with(
    "SELECT d.id, coalesce((SELECT sum(w.weight * coalesce(p.authority, 0)) FROM wedges w JOIN prior p "
    "ON p.id = w.dst WHERE w.src = d.id), 0.0) AS hub FROM deg d", _PRIOR_CTE)

NORMALIZE_PRIOR_SCORES_SQL = """
WITH p AS (SELECT DISTINCT node_id, as_of, authority, hub FROM prior_scores),
n AS (SELECT as_of, sqrt(sum(authority * authority)) AS na, sqrt(sum(hub * hub)) AS nh FROM p GROUP BY as_of)
SELECT p.node_id, p.as_of,
  CASE WHEN p.authority IS NULL THEN NULL WHEN coalesce(n.na, 0) = 0 THEN 0.0 ELSE p.authority / n.na END AS authority,
  CASE WHEN p.hub IS NULL THEN NULL WHEN coalesce(n.nh, 0) = 0 THEN 0.0 ELSE p.hub / n.nh END AS hub
FROM p JOIN n USING (as_of)"""

SCORED_LINK_TRIPLETS_SQL = _with(
    "SELECT e.link_id, e.src, e.dst, s.hub AS src_hub, t.authority AS dst_authority FROM edges e "
    "LEFT JOIN prior s ON s.id = e.src LEFT JOIN prior t ON t.id = e.dst", _PRIOR_CTE)


def unrolled_hits_ctes(rounds: int, seed_hub: str, first: str = "authority", keys: str = "",
                       prefix: str = "r") -> tuple[str, str, str]:
    """CTEs for ``rounds`` of zero-fill HITS over a ``wedges(src, dst, weight[, keys])``
    relation, each new vector divided by its L2 norm (per group of ``keys``).

    ``seed_hub`` (or, with ``first="hub"``, the authority seed) is a SELECT
    giving ``[keys,] id, v``. Returns ``(ctes, authority_cte, hub_cte)``.
    """
    k = [c.strip() for c in keys.split(",") if c.strip()]
    kcols = "".join(f"{c}, " for c in k)
    kjoin = "".join(f" AND e.{c} = x.{c}" for c in k)
    kgroup = "".join(f"e.{c}, " for c in k)
    nkey = ", ".join(k)
    ctes = [f"{prefix}_seed AS ({seed_hub})"]
    prev = f"{prefix}_seed"
    order = ["authority", "hub"] if first == "authority" else ["hub", "authority"]
    names = {}
    for r in range(1, rounds + 1):
        for target in order:
            name = f"{prefix}_{target[0]}{r}"
            if target == "authority":
                body = (f"SELECT {kgroup}e.dst AS id, sum(e.weight * x.v) AS v FROM wedges e JOIN {prev} x "
                        f"ON x.id = e.src{kjoin} GROUP BY {kgroup}e.dst")
            else:
                body = (f"SELECT {kgroup}e.src AS id, sum(e.weight * x.v) AS v FROM wedges e JOIN {prev} x "
                        f"ON x.id = e.dst{kjoin} GROUP BY {kgroup}e.src")
            ctes.append(f"{name}_raw AS MATERIALIZED ({body})")
            if k:
                norm = (f"SELECT {kcols}id, v / nullif(nn, 0) AS v FROM {name}_raw JOIN "
                        f"(SELECT {kcols}sqrt(sum(v * v)) AS nn FROM {name}_raw GROUP BY {nkey}) q USING ({nkey})")
            else:
                norm = f"SELECT id, v / nullif((SELECT sqrt(sum(v * v)) FROM {name}_raw), 0) AS v FROM {name}_raw"
            ctes.append(f"{name} AS MATERIALIZED ({norm})")
            names[target] = name
            prev = name
    return ",\n".join(ctes), names["authority"], names["hub"]


def degree_seeded_hits_sql(rounds: int = 5) -> str:
    """Normalised HITS from degree seeds, authority step first."""
    ctes, a, h = unrolled_hits_ctes(rounds, "SELECT id, CAST(out_degree AS DOUBLE) AS v FROM deg")
    return _with(
        f"SELECT d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM deg d "
        f"LEFT JOIN {a} a ON a.id = d.id LEFT JOIN {h} h ON h.id = d.id", ctes)


HITS_SPECTRAL_SQL = degree_seeded_hits_sql(5)

_CLASSIC = unrolled_hits_ctes(5, "SELECT id, CAST(in_degree AS DOUBLE) AS v FROM deg", first="hub")
HITS_CLASSIC_SQL = _with(
    f"SELECT d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM deg d "
    f"LEFT JOIN {_CLASSIC[1]} a ON a.id = d.id LEFT JOIN {_CLASSIC[2]} h ON h.id = d.id", _CLASSIC[0])

_SQRT_N = unrolled_hits_ctes(30, "SELECT id, 1.0 AS v FROM deg")
HITS_SQRT_N_SQL = _with(
    f"SELECT d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM deg d "
    f"LEFT JOIN {_SQRT_N[1]} a ON a.id = d.id LEFT JOIN {_SQRT_N[2]} h ON h.id = d.id", _SQRT_N[0])

_WARM = unrolled_hits_ctes(5, "SELECT d.id, coalesce(p.hub, 0.0) AS v FROM deg d LEFT JOIN prior p ON p.id = d.id")
HITS_WARM_START_SQL = _with(
    f"SELECT d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM deg d "
    f"LEFT JOIN {_WARM[1]} a ON a.id = d.id LEFT JOIN {_WARM[2]} h ON h.id = d.id",
    _PRIOR_CTE.strip() + ",\n" + _WARM[0])

_HITS5 = unrolled_hits_ctes(5, "SELECT id, CAST(out_degree AS DOUBLE) AS v FROM deg")
_SCORES_CTE = (_HITS5[0] + f""",
scores AS (SELECT d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM deg d
           LEFT JOIN {_HITS5[1]} a ON a.id = d.id LEFT JOIN {_HITS5[2]} h ON h.id = d.id)""")

TOP_AUTHORITIES_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY s.authority DESC, s.id) AS INTEGER) AS rank, s.id, n.url, s.authority "
    "FROM scores s LEFT JOIN nodes n ON n.node_id = s.id ORDER BY s.authority DESC, s.id LIMIT 100", _SCORES_CTE)

TOP_HUBS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY s.hub DESC, s.id) AS INTEGER) AS rank, s.id, n.url, s.hub "
    "FROM scores s LEFT JOIN nodes n ON n.node_id = s.id ORDER BY s.hub DESC, s.id LIMIT 100", _SCORES_CTE)

AUTHORITY_DRIFT_SQL = _with(
    """SELECT coalesce(s.id, p.id) AS id, s.authority, p.prior_authority, s.authority - p.prior_authority AS change
    FROM scores s FULL OUTER JOIN (
      SELECT node_id AS id, authority / nullif((SELECT sqrt(sum(authority * authority)) FROM snap), 0) AS prior_authority
      FROM snap) p ON p.id = s.id""",
    _SCORES_CTE + """,
snap AS (SELECT DISTINCT node_id, as_of, authority FROM prior_scores
         WHERE as_of = (SELECT max(as_of) FROM prior_scores))""")

_HOST_EDGES = """
hosts AS (SELECT node_id, lower(host) AS host FROM nodes),
host_wedges AS (SELECT hs.host AS src, hd.host AS dst, CAST(count(*) AS BIGINT) AS weight FROM edges e
                JOIN hosts hs ON hs.node_id = e.src JOIN hosts hd ON hd.node_id = e.dst GROUP BY 1, 2),
host_deg AS (SELECT id, sum(o) AS out_degree FROM (SELECT src AS id, weight AS o FROM host_wedges
             UNION ALL SELECT dst, 0 FROM host_wedges) t GROUP BY id)"""
_HOST = unrolled_hits_ctes(5, "SELECT id, CAST(out_degree AS DOUBLE) AS v FROM host_deg", prefix="hh")
HOST_GRAPH_HITS_SQL = _with(
    f"SELECT d.id AS host, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM host_deg d "
    f"LEFT JOIN {_HOST[1]} a ON a.id = d.id LEFT JOIN {_HOST[2]} h ON h.id = d.id",
    _HOST_EDGES + ",\n" + _HOST[0].replace("FROM wedges e", "FROM host_wedges e"))

_WEEK_EDGES = """
week_wedges AS (SELECT date_trunc('week', crawled_at) AS week_start, src, dst, CAST(count(*) AS BIGINT) AS weight
                FROM edges WHERE crawled_at IS NOT NULL GROUP BY 1, 2, 3),
week_deg AS (SELECT week_start, id, sum(o) AS out_degree FROM (
               SELECT week_start, src AS id, weight AS o FROM week_wedges
               UNION ALL SELECT week_start, dst, 0 FROM week_wedges) t GROUP BY week_start, id)"""
_WEEK = unrolled_hits_ctes(5, "SELECT week_start, id, CAST(out_degree AS DOUBLE) AS v FROM week_deg",
                           keys="week_start", prefix="wk")
WEEKLY_HITS_SNAPSHOTS_SQL = _with(
    f"SELECT d.week_start, d.id, coalesce(a.v, 0.0) AS authority, coalesce(h.v, 0.0) AS hub FROM week_deg d "
    f"LEFT JOIN {_WEEK[1]} a ON a.id = d.id AND a.week_start = d.week_start "
    f"LEFT JOIN {_WEEK[2]} h ON h.id = d.id AND h.week_start = d.week_start",
    _WEEK_EDGES + ",\n" + _WEEK[0].replace("FROM wedges e", "FROM week_wedges e"))
