"""DuckDB SQL stating what the survey jobs return, used to test them.

The input tables are registered as views under their own names.  The layout
positions below are those of the survey's layout table: (variable, start,
width) = Ano 1 4, Trimestre 5 1, UF 6 2, V1022 33 1, V1023 34 1, V1028 50 15,
V2007 95 1, V2009 104 3, V2010 107 1, V3002 109 1, V4018 180 1, V4019 186 1,
V4025 191 1, V4040 247 1, VD2002 398 2, VD2003 400 2, VD3004 405 1,
VD4002 410 1, VD4009 417 2, VD4010 419 2, VD4011 421 2, VD4012 423 1,
VD4016 427 8, VD4017 435 8, VD4031 462 3.
"""

LAYOUT = [
    ("Ano", 1, 4, "int"), ("Trimestre", 5, 1, "int"), ("UF", 6, 2, "int"), ("V1022", 33, 1, "int"),
    ("V1023", 34, 1, "int"), ("V1028", 50, 15, "decimal"), ("V2007", 95, 1, "int"), ("V2009", 104, 3, "int"),
    ("V2010", 107, 1, "int"), ("V3002", 109, 1, "int"), ("V4018", 180, 1, "int"), ("V4019", 186, 1, "int"),
    ("V4025", 191, 1, "int"), ("V4040", 247, 1, "int"), ("VD2002", 398, 2, "int"), ("VD2003", 400, 2, "int"),
    ("VD3004", 405, 1, "int"), ("VD4002", 410, 1, "int"), ("VD4009", 417, 2, "int"), ("VD4010", 419, 2, "int"),
    ("VD4011", 421, 2, "int"), ("VD4012", 423, 1, "int"), ("VD4016", 427, 8, "long"), ("VD4017", 435, 8, "long"),
    ("VD4031", 462, 3, "int"),
]

_TEXT = ",\n    ".join(
    f"NULLIF(trim(CAST(rec[{s}:{s + w - 1}] AS VARCHAR)), '') AS {v}" for v, s, w, _ in LAYOUT
)


def _typed(v: str, t: str, special: bool) -> str:
    if t == "decimal":
        expr = f"CASE WHEN regexp_full_match({v}, '([0-9]+[.][0-9]*|[.][0-9]+)') THEN CAST({v} AS DECIMAL(22,8)) END"
    else:
        sql_type = "BIGINT" if t == "long" else "INTEGER"
        expr = f"CASE WHEN regexp_full_match({v}, '[0-9]+') THEN CAST({v} AS {sql_type}) END"
    if special and v == "V2010":
        expr = f"NULLIF({expr}, 9)"
    return f"{expr} AS {v}"


_TYPED = ",\n    ".join(_typed(v, t, True) for v, _, _, t in LAYOUT)
_TYPED_RAW_CODES = ",\n    ".join(_typed(v, t, False) for v, _, _, t in LAYOUT)

# Raw lines with the record (one trailing CR removed), field texts and the drop
# reason of the first failing rule; duplicates are numbered by line.
TAGGED_CTE = f"""WITH
raw AS (
  SELECT source_file, line_no, line,
    CASE WHEN octet_length(line) > 0 AND line[octet_length(line):octet_length(line)] = '\\x0D'::BLOB
         THEN line[1:octet_length(line) - 1] ELSE line END AS rec
  FROM survey_lines
),
texts AS (
  SELECT source_file, line_no, line, rec, octet_length(rec) AS rec_len,
    CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{{4}})[.]txt$', 2) AS VARCHAR) AS fy,
    CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{{4}})[.]txt$', 1) AS VARCHAR) AS fq,
    {_TEXT}
  FROM raw
),
tagged AS (
  SELECT *,
    CASE WHEN rec_len = 0 OR trim(CAST(rec AS VARCHAR)) = '' THEN 'blank'
         WHEN rec_len < 464 THEN 'short'
         WHEN NOT coalesce(regexp_full_match(Ano, '[0-9]+') AND CAST(Ano AS INTEGER) BETWEEN 2000 AND 2099
                  AND regexp_full_match(Trimestre, '[0-9]+') AND CAST(Trimestre AS INTEGER) BETWEEN 1 AND 4, false)
              THEN 'bad_period' END AS pre_reason,
    row_number() OVER (PARTITION BY source_file, rec ORDER BY line_no) AS copy_no,
    count(*) OVER (PARTITION BY source_file, rec) AS copies
  FROM texts
),
reasons AS (
  SELECT *, coalesce(pre_reason, CASE WHEN copy_no > 1 THEN 'duplicate' END) AS reason FROM tagged
)"""

SILVER_CTE = TAGGED_CTE + f""",
silver AS (
  SELECT source_file, line_no,
    {_TYPED},
    CASE WHEN fy = '' THEN NULL ELSE CAST(fy AS INTEGER) END AS file_year,
    CASE WHEN fq = '' THEN NULL ELSE CAST(fq AS INTEGER) END AS file_quarter
  FROM reasons WHERE reason IS NULL
)"""

GOLD_CTE = SILVER_CTE + """,
labelled AS (
  SELECT *,
    CASE WHEN VD4009 IN (2, 4, 6, 10) THEN 1
         WHEN VD4009 IN (1, 3, 5, 7) THEN 0
         WHEN VD4009 IN (8, 9) AND V4019 IS NOT DISTINCT FROM 1 THEN 0
         WHEN VD4009 IN (8, 9) THEN 1 END AS alvo
  FROM silver WHERE VD4002 = 1
),
gold AS (
  SELECT l.*, r.region_name FROM labelled l LEFT JOIN state_regions r ON l.UF = r.uf
  WHERE l.alvo IS NOT NULL
)"""

INFORMALITY_RATE_BY_SEX = SILVER_CTE + """,
employed AS (
  SELECT *,
    CASE WHEN VD4009 IN (2, 4, 6, 10) THEN 1 WHEN VD4009 IN (1, 3, 5, 7) THEN 0
         WHEN VD4009 IN (8, 9) AND V4019 IS NOT DISTINCT FROM 1 THEN 0
         WHEN VD4009 IN (8, 9) THEN 1 END AS alvo
  FROM silver WHERE VD4002 = 1
)
SELECT grouping(V2007) = 1 AS total, V2007, count(*) AS employed_rows,
  count(*) FILTER (WHERE alvo = 1) AS informal_rows,
  CAST(sum(V1028 * alvo) FILTER (WHERE alvo IS NOT NULL AND V1028 IS NOT NULL) AS DOUBLE)
    / NULLIF(CAST(sum(V1028) FILTER (WHERE alvo IS NOT NULL AND V1028 IS NOT NULL) AS DOUBLE), 0) AS rate
FROM employed GROUP BY ROLLUP (V2007)
"""

WEIGHTED_INFORMALITY_RATE = GOLD_CTE + """
SELECT count(*) AS rows, CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM gold WHERE V1028 IS NOT NULL
"""

_CUTS = ("V2007", "V2010", "region_name", "VD3004", "VD4010", "VD4011", "V4018", "V4040", "VD2002")

WEIGHTED_RATE_BY_CUT = GOLD_CTE + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS cut, CAST({c} AS VARCHAR) AS value, alvo, V1028 FROM gold WHERE V1028 IS NOT NULL" for c in _CUTS
) + """
)
SELECT cut, value, count(*) AS rows, CAST(sum(V1028) AS DECIMAL(38,8)) AS weight,
  CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM long GROUP BY cut, value
"""

WEIGHTED_CROSSTAB_HOUSEHOLD_ROLE = GOLD_CTE + """,
long AS (
  SELECT 'VD2002xV2007' AS dims, VD2002, V2007 AS other, alvo, V1028 FROM gold WHERE V1028 IS NOT NULL
  UNION ALL
  SELECT 'VD2002xV2010' AS dims, VD2002, V2010 AS other, alvo, V1028 FROM gold WHERE V1028 IS NOT NULL
)
SELECT dims, VD2002, other, grouping(VD2002) = 1 AS role_total, grouping(other) = 1 AS other_total,
  count(*) AS rows, CAST(sum(V1028) AS DECIMAL(38,8)) AS weight,
  CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM long GROUP BY GROUPING SETS ((dims, VD2002, other), (dims, VD2002), (dims, other), (dims))
"""

INFORMALITY_TREND_BY_QUARTER = GOLD_CTE + """
SELECT Ano, Trimestre, count(*) AS rows, CAST(sum(V1028) AS DECIMAL(38,8)) AS employed_population,
  CAST(sum(V1028 * alvo) AS DECIMAL(38,8)) AS informal_population,
  CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM gold WHERE V1028 IS NOT NULL GROUP BY Ano, Trimestre
"""

INFORMALITY_RATE_BY_STATE = GOLD_CTE + """
SELECT Ano, Trimestre, UF, any_value(region_name) AS region_name, count(*) AS rows,
  CAST(sum(V1028) AS DECIMAL(38,8)) AS weight,
  CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM gold WHERE V1028 IS NOT NULL GROUP BY Ano, Trimestre, UF
"""

WEIGHTED_RATE_BY_SEX_AND_RACE = GOLD_CTE + """,
g AS (
  SELECT V2007, V2010, count(*) AS rows, sum(V1028) AS w, sum(V1028 * alvo) AS wy
  FROM gold WHERE V1028 IS NOT NULL GROUP BY V2007, V2010
)
SELECT V2007, V2010, rows, CAST(w AS DECIMAL(38,8)) AS weight,
  CAST(wy AS DOUBLE) / NULLIF(CAST(w AS DOUBLE), 0) AS rate,
  CAST(wy AS DOUBLE) / NULLIF(CAST(w AS DOUBLE), 0)
    - CAST(sum(wy) OVER () AS DOUBLE) / NULLIF(CAST(sum(w) OVER () AS DOUBLE), 0) AS gap_to_all
FROM g
"""

# Age bands 0-13, 14-17, 18-24, 25-39, 40-59 and 60+, by sex, with rollup totals.
INFORMALITY_RATE_BY_AGE_BAND = GOLD_CTE + """,
banded AS (
  SELECT *, CASE WHEN V2009 IS NULL THEN NULL WHEN V2009 >= 60 THEN 60 WHEN V2009 >= 40 THEN 40
    WHEN V2009 >= 25 THEN 25 WHEN V2009 >= 18 THEN 18 WHEN V2009 >= 14 THEN 14 ELSE 0 END AS band_start
  FROM gold WHERE V1028 IS NOT NULL
)
SELECT CASE band_start WHEN 0 THEN '0-13' WHEN 14 THEN '14-17' WHEN 18 THEN '18-24' WHEN 25 THEN '25-39'
    WHEN 40 THEN '40-59' WHEN 60 THEN '60+' END AS age_band,
  band_start, V2007, grouping(band_start) = 1 AS all_ages, grouping(V2007) = 1 AS all_sexes,
  count(*) AS rows, CAST(sum(V1028) AS DECIMAL(38,8)) AS weight,
  CAST(sum(V1028 * alvo) AS DOUBLE) / NULLIF(CAST(sum(V1028) AS DOUBLE), 0) AS rate
FROM banded GROUP BY ROLLUP (band_start, V2007)
"""

POPULATION_TOTALS_BY_PERIOD = SILVER_CTE + """
SELECT Ano, Trimestre, VD4002, count(*) AS rows, CAST(sum(V1028) AS DECIMAL(38,8)) AS population
FROM silver WHERE V1028 IS NOT NULL GROUP BY Ano, Trimestre, VD4002
"""

WEIGHTED_INCOME_BY_GROUP = GOLD_CTE + """
SELECT VD3004, alvo, count(*) AS rows,
  CAST(sum(V1028 * VD4016) FILTER (WHERE VD4016 IS NOT NULL) AS DOUBLE)
    / NULLIF(CAST(sum(V1028) FILTER (WHERE VD4016 IS NOT NULL) AS DOUBLE), 0) AS mean_income,
  CAST(sum(V1028 * VD4031) FILTER (WHERE VD4031 IS NOT NULL) AS DOUBLE)
    / NULLIF(CAST(sum(V1028) FILTER (WHERE VD4031 IS NOT NULL) AS DOUBLE), 0) AS mean_hours
FROM gold WHERE V1028 IS NOT NULL GROUP BY VD3004, alvo
"""

INCOME_GAP_FORMAL_INFORMAL = GOLD_CTE + """,
m AS (
  SELECT inc AS income,
    CAST(sum(V1028 * x) FILTER (WHERE alvo = 0 AND x IS NOT NULL) AS DOUBLE)
      / NULLIF(CAST(sum(V1028) FILTER (WHERE alvo = 0 AND x IS NOT NULL) AS DOUBLE), 0) AS formal_mean,
    CAST(sum(V1028 * x) FILTER (WHERE alvo = 1 AND x IS NOT NULL) AS DOUBLE)
      / NULLIF(CAST(sum(V1028) FILTER (WHERE alvo = 1 AND x IS NOT NULL) AS DOUBLE), 0) AS informal_mean
  FROM (SELECT 'VD4016' AS inc, VD4016 AS x, alvo, V1028 FROM gold WHERE V1028 IS NOT NULL
        UNION ALL SELECT 'VD4017', VD4017, alvo, V1028 FROM gold WHERE V1028 IS NOT NULL)
  GROUP BY inc
)
SELECT income, formal_mean, informal_mean, formal_mean - informal_mean AS gap,
  informal_mean / NULLIF(formal_mean, 0) AS ratio FROM m
"""

COMPARE_TARGET_DEFINITIONS = SILVER_CTE + """,
e AS (
  SELECT V1028,
    CASE WHEN VD4009 IN (2, 4, 6, 10) THEN 1 WHEN VD4009 IN (1, 3, 5, 7) THEN 0
         WHEN VD4009 IN (8, 9) AND V4019 IS NOT DISTINCT FROM 1 THEN 0
         WHEN VD4009 IN (8, 9) THEN 1 END AS alvo,
    CASE WHEN VD4012 IS NULL THEN NULL WHEN VD4012 = 1 THEN 0 ELSE 1 END AS proxy
  FROM silver WHERE VD4002 = 1
),
g AS (SELECT alvo, proxy, count(*) AS rows, sum(V1028) AS w FROM e GROUP BY alvo, proxy)
SELECT alvo, proxy, rows, CAST(w AS DECIMAL(38,8)) AS weighted,
  CAST(w AS DOUBLE) / NULLIF(CAST(sum(w) OVER () AS DOUBLE), 0) AS share FROM g
"""

GROUP_BALANCE = GOLD_CTE + """,
long AS (
  SELECT 'V2007' AS group_column, CAST(V2007 AS VARCHAR) AS value, V1028 FROM gold
  UNION ALL SELECT 'V2010', CAST(V2010 AS VARCHAR), V1028 FROM gold
  UNION ALL SELECT 'region_name', region_name, V1028 FROM gold
),
g AS (SELECT group_column, value, count(*) AS rows, sum(V1028) AS w, sum(V1028 * V1028) AS w2
      FROM long GROUP BY group_column, value)
SELECT group_column, value, rows,
  rows / sum(rows) OVER (PARTITION BY group_column) AS sample_share,
  CAST(w AS DOUBLE) / NULLIF(CAST(sum(w) OVER (PARTITION BY group_column) AS DOUBLE), 0) AS weighted_share,
  CAST(w AS DOUBLE) * CAST(w AS DOUBLE) / NULLIF(CAST(w2 AS DOUBLE), 0) AS effective_size
FROM g
"""

FIND_SMALL_CELLS = GOLD_CTE + """
SELECT UF, V2007, V2009, V2010, VD3004, count(*) AS n FROM gold
GROUP BY UF, V2007, V2009, V2010, VD3004 HAVING count(*) < 5
"""

_TEXT_RAW = ",\n    ".join(
    f"NULLIF(trim(CAST(line[{s}:{s + w - 1}] AS VARCHAR)), '') AS {v}" for v, s, w, _ in LAYOUT
)

DECODE_FIXED_WIDTH = f"""
SELECT source_file, line_no,
    {_TEXT_RAW}
FROM survey_lines
"""

_VALID = {
    t: ("'([0-9]+[.][0-9]*|[.][0-9]+)'" if t == "decimal" else "'[0-9]+'") for t in ("int", "long", "decimal")
}
_ANY_BAD = " OR ".join(f"({v} IS NOT NULL AND NOT regexp_full_match({v}, {_VALID[t]}))" for v, _, _, t in LAYOUT)

CHECK_DECODE_QUALITY = TAGGED_CTE + f"""
SELECT source_file, count(*) AS lines,
  count(*) FILTER (WHERE pre_reason = 'blank') AS blank,
  count(*) FILTER (WHERE pre_reason = 'short') AS short,
  count(*) FILTER (WHERE rec_len >= 464 AND ({_ANY_BAD})) AS bad_field,
  count(*) FILTER (WHERE rec_len >= 464 AND NOT coalesce(
      regexp_full_match(Ano, '[0-9]+') AND regexp_full_match(Trimestre, '[0-9]+')
      AND CAST(Ano AS INTEGER) = CAST(NULLIF(fy, '') AS INTEGER)
      AND CAST(Trimestre AS INTEGER) = CAST(NULLIF(fq, '') AS INTEGER), false)) AS period_mismatch
FROM reasons GROUP BY source_file
"""

NULLIFY_SPECIAL_CODES = TAGGED_CTE + ",\nkept AS (SELECT * FROM reasons WHERE reason IS NULL)\n" + "\nUNION ALL\n".join(
    f"""SELECT '{v}' AS variable, count(*) FILTER (WHERE {v} IS NULL) AS blank,
  count(*) FILTER (WHERE {v} IS NOT NULL AND NOT regexp_full_match({v}, {_VALID[t]})) AS unparsable,
  count(*) FILTER (WHERE {v} IS NOT NULL AND regexp_full_match({v}, {_VALID[t]}) AND {"CAST(" + v + " AS INTEGER) = 9" if v == "V2010" else "false"}) AS special,
  count(*) FILTER (WHERE {v} IS NULL OR NOT regexp_full_match({v}, {_VALID[t]}) {"OR CAST(" + v + " AS INTEGER) = 9" if v == "V2010" else ""}) AS nulls
FROM kept"""
    for v, _, _, t in LAYOUT
)

DROP_DUPLICATE_RECORDS = TAGGED_CTE + """
SELECT source_file, min(line_no) AS line_no, count(*) AS copies FROM reasons GROUP BY source_file, rec
"""

QUARANTINE_BAD_RECORDS = TAGGED_CTE + """
SELECT source_file, line_no, reason, line FROM reasons WHERE reason IS NOT NULL
"""

LABEL_INFORMALITY = SILVER_CTE + """
SELECT source_file, line_no, VD4009, V4019,
  CASE WHEN VD4009 IN (2, 4, 6, 10) THEN 1 WHEN VD4009 IN (1, 3, 5, 7) THEN 0
       WHEN VD4009 IN (8, 9) AND V4019 IS NOT DISTINCT FROM 1 THEN 0
       WHEN VD4009 IN (8, 9) THEN 1 END AS alvo
FROM silver WHERE VD4002 = 1
"""

LABEL_CONTRIBUTION_PROXY = SILVER_CTE + """
SELECT source_file, line_no, VD4012, CASE WHEN VD4012 IS NULL THEN NULL WHEN VD4012 = 1 THEN 0 ELSE 1 END AS proxy
FROM silver WHERE VD4002 = 1
"""

DERIVE_REGION = SILVER_CTE + """
SELECT s.source_file, s.line_no, s.UF, r.region_code, r.region_name
FROM silver s LEFT JOIN state_regions r ON s.UF = r.uf
"""

_SILVER_COLS = ", ".join(["source_file", "line_no"] + [v for v, _, _, _ in LAYOUT])
_GOLD_COLS = ", ".join(["source_file", "line_no", "Ano", "Trimestre", "UF", "region_name"] + [v for v, _, _, _ in LAYOUT[3:]] + ["alvo"])

BUILD_SILVER_LAYER = SILVER_CTE + f"\nSELECT {_SILVER_COLS} FROM silver\n"
UNION_PERIODS_ACROSS_LAYOUTS = BUILD_SILVER_LAYER
BUILD_GOLD_LAYER = GOLD_CTE + f"\nSELECT {_GOLD_COLS} FROM gold\n"

RECONCILE_LAYERS = GOLD_CTE + """,
per AS (
  SELECT CAST(NULLIF(fy, '') AS INTEGER) AS ano, CAST(NULLIF(fq, '') AS INTEGER) AS trimestre,
    count(*) AS bronze_rows, count(*) FILTER (WHERE reason IS NULL) AS silver_rows
  FROM reasons GROUP BY 1, 2
),
g AS (SELECT file_year AS ano, file_quarter AS trimestre, count(*) AS gold_rows FROM gold GROUP BY 1, 2),
losses AS (
  SELECT CAST(NULLIF(fy, '') AS INTEGER) AS ano, CAST(NULLIF(fq, '') AS INTEGER) AS trimestre,
    'silver' AS stage, reason, count(*) AS n FROM reasons WHERE reason IS NOT NULL GROUP BY 1, 2, 4
  UNION ALL
  SELECT file_year, file_quarter, 'gold', 'not_employed', count(*) FROM silver
    WHERE VD4002 IS NULL OR VD4002 <> 1 GROUP BY 1, 2
  UNION ALL
  SELECT file_year, file_quarter, 'gold', 'no_target', count(*) FROM labelled WHERE alvo IS NULL GROUP BY 1, 2
)
SELECT l.ano, l.trimestre, l.stage, l.reason, l.n, p.bronze_rows, p.silver_rows, coalesce(g.gold_rows, 0) AS gold_rows
FROM losses l
JOIN per p ON l.ano IS NOT DISTINCT FROM p.ano AND l.trimestre IS NOT DISTINCT FROM p.trimestre
LEFT JOIN g ON l.ano IS NOT DISTINCT FROM g.ano AND l.trimestre IS NOT DISTINCT FROM g.trimestre
WHERE l.n > 0
"""

NULL_AUDIT = GOLD_CTE + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    [f"SELECT 'silver' AS layer, file_year AS ano, file_quarter AS trimestre, '{c}' AS column_name, {c} IS NULL AS missing FROM silver"
     for c in _SILVER_COLS.split(", ")]
    + [f"SELECT 'gold', file_year, file_quarter, '{c}', {c} IS NULL FROM gold" for c in _GOLD_COLS.split(", ")]
) + """
)
SELECT layer, ano, trimestre, column_name, count(*) AS rows, count(*) FILTER (WHERE missing) AS nulls
FROM long GROUP BY ALL
"""

DUPLICATE_RATE = GOLD_CTE + """
SELECT 'bronze' AS layer, count(*) AS rows, count(DISTINCT (source_file, rec)) AS distinct_keys,
  CASE WHEN count(*) > 0 THEN 1 - count(DISTINCT (source_file, rec)) / count(*) END AS rate FROM raw
UNION ALL
SELECT 'silver', count(*), count(DISTINCT (source_file, line_no)),
  CASE WHEN count(*) > 0 THEN 1 - count(DISTINCT (source_file, line_no)) / count(*) END FROM silver
UNION ALL
SELECT 'gold', count(*), count(DISTINCT (source_file, line_no)),
  CASE WHEN count(*) > 0 THEN 1 - count(DISTINCT (source_file, line_no)) / count(*) END FROM gold
"""

RESUME_INTERRUPTED_REFRESH = GOLD_CTE + """
SELECT 'silver' AS layer, file_year AS ano, file_quarter AS trimestre, count(*) AS rows, 0 AS duplicate_rows
FROM silver GROUP BY 2, 3
UNION ALL
SELECT 'gold', file_year, file_quarter, count(*), 0 FROM gold GROUP BY 2, 3
"""

FIND_MISSING_PERIODS = """
WITH grid AS (SELECT y AS ano, q AS trimestre FROM range(2023, 2026) t(y), range(1, 5) s(q)),
present AS (
  SELECT DISTINCT CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{4})[.]txt$', 2) AS INTEGER) AS ano,
    CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{4})[.]txt$', 1) AS INTEGER) AS trimestre
  FROM survey_lines WHERE regexp_full_match(source_file, 'HLS_0[1-4][0-9]{4}[.]txt')
)
SELECT g.ano, g.trimestre FROM grid g ANTI JOIN present p USING (ano, trimestre)
"""

INSPECT_LATEST_PERIOD = """
WITH named AS (
  SELECT *, CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{4})[.]txt$', 2) AS INTEGER) AS y,
    CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{4})[.]txt$', 1) AS INTEGER) AS q
  FROM survey_lines WHERE regexp_full_match(source_file, 'HLS_0[1-4][0-9]{4}[.]txt')
),
latest AS (SELECT y, q FROM named ORDER BY y DESC, q DESC LIMIT 1)
SELECT source_file, line_no, CAST(octet_length(line) AS INTEGER) AS n_bytes,
  CAST(line[1:200] AS VARCHAR) AS head
FROM named JOIN latest USING (y, q) ORDER BY line_no LIMIT 10
"""

_GOLD_NUMERIC = [c for c in _GOLD_COLS.split(", ") if c not in ("source_file", "region_name")]

DESCRIBE_GOLD_LAYER = GOLD_CTE + ",\nsel AS (SELECT " + _GOLD_COLS + " FROM gold)\n" + "\nUNION ALL\n".join(
    [f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
  stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min,
  quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
  quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, max(CAST({c} AS DOUBLE)) AS max,
  NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM sel""" for c in _GOLD_NUMERIC]
    + [f"""SELECT '{c}', count({c}), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  CASE WHEN count({c}) > 0 THEN count(DISTINCT {c}) END,
  (SELECT {c} FROM sel WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1),
  (SELECT count(*) FROM sel WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)
FROM sel""" for c in ("source_file", "region_name")]
)

_WCOLS = ("V2009", "VD2003", "VD4016", "VD4017", "VD4031")

WEIGHTED_DESCRIBE = GOLD_CTE + ",\nlong AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS BIGINT) AS value, V1028 AS w FROM gold WHERE {c} IS NOT NULL AND V1028 IS NOT NULL"
    for c in _WCOLS
) + """),
m AS (SELECT column_name, count(*) AS n, sum(w) AS weight, sum(w * value) AS wx, sum(w * value * value) AS wxx
      FROM long GROUP BY column_name),
v AS (SELECT column_name, value, sum(w) AS w FROM long GROUP BY column_name, value),
c AS (SELECT column_name, value, sum(w) OVER (PARTITION BY column_name ORDER BY value) AS cw,
        sum(w) OVER (PARTITION BY column_name) AS tw FROM v),
q AS (SELECT column_name,
        min(value) FILTER (WHERE cw >= 0.25 * tw) AS q25, min(value) FILTER (WHERE cw >= 0.5 * tw) AS q50,
        min(value) FILTER (WHERE cw >= 0.75 * tw) AS q75 FROM c GROUP BY column_name)
SELECT m.column_name, m.n, CAST(m.weight AS DECIMAL(38,8)) AS weight,
  CASE WHEN m.weight <> 0 THEN CAST(m.wx AS DOUBLE) / CAST(m.weight AS DOUBLE) END AS mean,
  CASE WHEN m.weight <> 0 THEN sqrt(greatest(CAST(m.wxx AS DOUBLE) / CAST(m.weight AS DOUBLE)
       - power(CAST(m.wx AS DOUBLE) / CAST(m.weight AS DOUBLE), 2), 0)) END AS std,
  CASE WHEN m.weight <> 0 THEN CAST(q.q25 AS DOUBLE) END AS q25,
  CASE WHEN m.weight <> 0 THEN CAST(q.q50 AS DOUBLE) END AS q50,
  CASE WHEN m.weight <> 0 THEN CAST(q.q75 AS DOUBLE) END AS q75
FROM m LEFT JOIN q USING (column_name)
"""

HASH_TRAIN_TEST_SPLIT = GOLD_CTE + """
SELECT source_file, line_no,
  CASE WHEN ('0x' || substr(md5(source_file || ':' || line_no || ':42'), 1, 8))::BIGINT % 100 < 20
       THEN 'test' ELSE 'train' END AS split
FROM gold
"""
