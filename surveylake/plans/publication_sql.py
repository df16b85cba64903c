"""DuckDB SQL stating what the publication jobs return, used to test them."""

from surveylake.plans.reference_sql import GOLD_CTE

PUBLISH_PROTECTED_RATES = GOLD_CTE + """,
long AS (
  SELECT Ano, Trimestre, region_name, V1028, alvo, unnest([
    {'cut': 'all', 'code': NULL}, {'cut': 'V2007', 'code': V2007}, {'cut': 'V2010', 'code': V2010},
    {'cut': 'VD3004', 'code': VD3004}, {'cut': 'VD4010', 'code': VD4010}]) AS c
  FROM gold WHERE V1028 IS NOT NULL
),
cells AS (
  SELECT Ano, Trimestre, region_name, c.cut AS cut, c.code AS code, count(*) AS n,
    sum(V1028) AS w, sum(V1028 * alvo) AS wy
  FROM long GROUP BY ALL
),
small AS (
  SELECT Ano, Trimestre, region_name, cut, count(*) AS cells, sum(n) AS together
  FROM cells WHERE n < 5 GROUP BY ALL
),
extra AS (
  SELECT c.Ano, c.Trimestre, c.region_name, c.cut, first(c.code ORDER BY c.n, c.code NULLS FIRST) AS code
  FROM cells c JOIN small s ON c.cut = s.cut AND c.Ano = s.Ano AND c.Trimestre = s.Trimestre
    AND c.region_name IS NOT DISTINCT FROM s.region_name
  WHERE c.n >= 5 AND (s.cells = 1 OR s.together < 5) GROUP BY ALL
),
marked AS (
  SELECT c.*, c.n < 5 OR EXISTS (
    SELECT 1 FROM extra e WHERE e.cut = c.cut AND e.Ano = c.Ano AND e.Trimestre = c.Trimestre
      AND e.region_name IS NOT DISTINCT FROM c.region_name AND e.code IS NOT DISTINCT FROM c.code) AS hidden
  FROM cells c
)
SELECT Ano, Trimestre, region_name, cut, CAST(code AS VARCHAR) AS value, hidden,
  CASE WHEN NOT hidden THEN n END AS rows,
  CASE WHEN NOT hidden THEN CAST(w AS DECIMAL(38,8)) END AS weight,
  CASE WHEN NOT hidden THEN CAST(wy AS DOUBLE) / NULLIF(CAST(w AS DOUBLE), 0) END AS rate
FROM marked
"""

# All cells of the linked tables as they are before any is hidden.
LINKED_CELLS = GOLD_CTE + """,
long AS (
  SELECT Ano, Trimestre, region_name, V1028, alvo, unnest([
    {'cut': 'all', 'code': NULL}, {'cut': 'V2007', 'code': V2007}, {'cut': 'V2010', 'code': V2010},
    {'cut': 'VD3004', 'code': VD3004}, {'cut': 'VD4010', 'code': VD4010}]) AS c
  FROM gold WHERE V1028 IS NOT NULL
),
levels AS (
  SELECT Ano, Trimestre, n AS national, CASE WHEN NOT n THEN region_name END AS region_name, c, V1028, alvo
  FROM long CROSS JOIN (VALUES (false), (true)) AS t(n)
)
SELECT Ano, Trimestre, national, region_name, c.cut AS cut, CAST(c.code AS VARCHAR) AS value,
  count(*) AS rows, CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM levels GROUP BY ALL
"""

_FACTORS = ("region_name", "VD3004", "VD4010", "VD4011", "V4018", "V4040", "VD2002", "V2007", "V2010")

DECOMPOSE_INFORMALITY_GAPS = GOLD_CTE + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{a}' AS attribute, {a} AS grp, '{f}' AS factor, CAST({f} AS VARCHAR) AS category,"
    " CAST(V1028 AS DOUBLE) AS w, alvo FROM gold WHERE V1028 IS NOT NULL"
    for a in ("V2007", "V2010") for f in _FACTORS if f != a
) + """
),
grps AS (SELECT DISTINCT attribute, factor, grp FROM long WHERE grp <> 1),
cells AS (
  SELECT g.attribute, g.factor, g.grp, l.category,
    sum(w) FILTER (WHERE l.grp = g.grp) AS w, sum(w * alvo) FILTER (WHERE l.grp = g.grp) AS wy,
    sum(w) FILTER (WHERE l.grp = 1) AS w1, sum(w * alvo) FILTER (WHERE l.grp = 1) AS wy1
  FROM grps g JOIN long l ON l.attribute = g.attribute AND l.factor = g.factor AND l.grp IN (1, g.grp)
  GROUP BY ALL
),
rates AS (
  SELECT *, coalesce(wy / nullif(w, 0), wy1 / nullif(w1, 0)) AS r, coalesce(wy1 / nullif(w1, 0), wy / nullif(w, 0)) AS r1,
    coalesce(w, 0) / nullif(sum(w) OVER g, 0) AS s, coalesce(w1, 0) / nullif(sum(w1) OVER g, 0) AS s1,
    sum(wy) OVER g / nullif(sum(w) OVER g, 0) - sum(wy1) OVER g / nullif(sum(w1) OVER g, 0) AS gap
  FROM cells WINDOW g AS (PARTITION BY attribute, factor, grp)
)
SELECT attribute, grp, factor, first(gap) AS gap,
  sum((s - s1) * (r + r1) / 2) AS composition_part, sum((r - r1) * (s + s1) / 2) AS rate_part
FROM rates GROUP BY attribute, grp, factor
"""
