"""Reference SQL (DuckDB dialect) for validating requested ranking runs."""

VALIDATE_RANK_RUNS_SQL = """
WITH latest AS (
  SELECT * FROM rank_runs
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY requested_at DESC) = 1),
named AS (SELECT *, lower(regexp_replace(variant, '^[ \t]+|[ \t]+$', '', 'g')) AS vn FROM latest),
checked AS (
  SELECT *, CASE
    WHEN vn IS NULL OR vn NOT IN ('spectral', 'classic', 'sqrt_n', 'gramian', 'library', 'pagerank') THEN 'variant'
    WHEN degree_threshold < 0 THEN 'threshold'
    WHEN vn <> 'pagerank' AND (rounds IS NULL OR rounds < 1) THEN 'rounds'
    WHEN (tolerance IS NOT NULL AND tolerance <= 0) OR (vn = 'pagerank' AND tolerance IS NULL) THEN 'tolerance'
  END AS reason FROM named)
SELECT run_id, requested_at, vn AS variant, reason IS NULL AS valid, reason FROM checked"""
