"""DuckDB SQL stating what the dictionary jobs return (tables as views)."""

from surveylake.plans.reference_sql import LAYOUT, TAGGED_CTE, SILVER_CTE

_CODED = ("V1022", "V1023", "V2007", "V2010", "V3002", "V4018", "V4019", "V4025", "V4040",
          "VD2002", "VD3004", "VD4002", "VD4009", "VD4010", "VD4011", "VD4012", "UF")

_CANONICAL = """
book AS (SELECT DISTINCT ON (year, variable, code) year, variable, code,
           trim(regexp_replace(nfc_normalize(label), '\\s+', ' ', 'g')) AS norm FROM codebook),
flag AS (SELECT *, norm = upper(norm) AND norm <> lower(norm) AS up FROM book),
canon AS (
  SELECT variable, code, arg_max(norm, year) AS latest, arg_max(norm, year) FILTER (WHERE NOT up) AS mixed
  FROM flag GROUP BY variable, code
),
labels AS (
  SELECT variable, code,
    CASE WHEN latest = upper(latest) AND latest <> lower(latest) AND mixed IS NOT NULL THEN mixed ELSE latest END AS label
  FROM canon
)"""


def _long(source: str, keep: str) -> str:
    present = " UNION ALL ".join(
        f"SELECT {keep}, '{v}' AS variable, {v} AS code FROM {source} WHERE {v} IS NOT NULL "
        f"AND '{v}' IN (SELECT variable FROM codebook)"
        for v in _CODED
    )
    return present


DECODE_CATEGORY_LABELS = SILVER_CTE + "," + _CANONICAL + f""",
long AS ({_long('silver', 'source_file, line_no')})
SELECT l.source_file, l.line_no, l.variable, l.code, b.label
FROM long l LEFT JOIN labels b ON l.variable = b.variable AND l.code = b.code
"""

FIND_LABEL_CONFLICTS = """
WITH book AS (SELECT DISTINCT ON (year, variable, code) year, variable, code,
                trim(regexp_replace(lower(nfc_normalize(label)), '\\s+', ' ', 'g')) AS norm FROM codebook),
vy AS (SELECT variable, count(DISTINCT year) AS n FROM book GROUP BY variable),
pc AS (SELECT variable, code, list_sort(list(DISTINCT year)) AS years, list_sort(list(DISTINCT norm)) AS labels
       FROM book GROUP BY variable, code)
SELECT pc.variable, pc.code, pc.years, pc.labels FROM pc JOIN vy USING (variable)
WHERE len(pc.labels) > 1 OR len(pc.years) < vy.n
"""

_RAW_TYPED = ",\n    ".join(
    (f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN CAST({v} AS INTEGER) END AS {v}")
    for v, _, _, t in LAYOUT if t == "int"
)

FIND_ORPHAN_CODES = TAGGED_CTE + f""",
raw_silver AS (SELECT source_file, line_no,
    {_RAW_TYPED}
  FROM reasons WHERE reason IS NULL),
long AS ({_long('raw_silver', 'Ano')})
SELECT variable, code, count(*) AS n FROM long l
WHERE NOT EXISTS (SELECT 1 FROM codebook c WHERE c.variable = l.variable AND c.code = l.code AND c.year = l.Ano)
GROUP BY variable, code
"""
