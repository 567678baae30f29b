"""Reference SQL (DuckDB dialect) for label consolidation."""

LABEL_CONSOLIDATION_SQL = """
WITH ranked AS (
  SELECT *, CASE source WHEN 'review' THEN 3 WHEN 'report' THEN 2 WHEN 'rule' THEN 1 ELSE 0 END AS pref
  FROM node_labels),
best AS (
  SELECT node_id, is_spam, source, labeled_at FROM ranked WHERE is_spam IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY labeled_at DESC, pref DESC, is_spam DESC) = 1),
counts AS (
  SELECT node_id, count(is_spam) AS labels,
         coalesce(min(is_spam) = 0 AND max(is_spam) = 1, false) AS conflicting
  FROM node_labels GROUP BY node_id)
SELECT c.node_id, CAST(b.is_spam AS INTEGER) AS is_spam, b.source, b.labeled_at, c.labels, c.conflicting
FROM counts c LEFT JOIN best b USING (node_id)"""
