"""DuckDB SQL stating what the listing and manifest jobs return (tables as views)."""

_GRID = "SELECT y AS ano, q AS trimestre FROM range(2023, 2026) t(y), range(1, 5) s(q)"

RESOLVE_ARCHIVE_LINKS = f"""
WITH grid AS ({_GRID}),
pages AS (SELECT url, html, CAST(regexp_extract(url, '/([0-9]{{4}})/$', 1) AS INTEGER) AS year
          FROM listings WHERE regexp_matches(url, '/[0-9]{{4}}/$')),
m AS (SELECT g.ano, g.trimestre, p.url,
        regexp_extract(p.html, 'href="(HLS_0' || g.trimestre || g.ano || '(?:_[0-9]+)?[.]zip)"', 1) AS name
      FROM grid g LEFT JOIN pages p ON p.year = g.ano),
best AS (SELECT ano, trimestre, min((url, name)) FILTER (WHERE name <> '') AS hit FROM m GROUP BY ano, trimestre)
SELECT ano, trimestre, hit IS NOT NULL AS found, hit[2] AS archive_name, hit[1] || hit[2] AS archive_url FROM best
"""

_MANIFESTS = """
v AS (SELECT path, CASE WHEN json_valid(body) THEN body END AS j FROM manifest_files),
parsed AS (
  SELECT path,
    CAST(NULLIF(regexp_extract(path, 'HLS_0([1-4])([0-9]{4})[.]manifest[.]json$', 2), '') AS INTEGER) AS ano,
    CAST(NULLIF(regexp_extract(path, 'HLS_0([1-4])([0-9]{4})[.]manifest[.]json$', 1), '') AS INTEGER) AS trimestre,
    coalesce(json_type(j) = 'OBJECT', false) AS valid, j
  FROM v
),
manifests AS (
  SELECT path, ano, trimestre, valid,
    CASE WHEN valid THEN json_extract_string(j, '$.source_url') END AS source_url,
    CASE WHEN valid THEN json_extract_string(j, '$.source_file') END AS source_file,
    CASE WHEN valid THEN CAST(json_extract(j, '$.linhas') AS BIGINT) END AS linhas,
    CASE WHEN valid THEN json_extract_string(j, '$.sha256') END AS sha256,
    CASE WHEN valid THEN TRY_CAST(json_extract_string(j, '$.load_timestamp') AS TIMESTAMPTZ) END AS load_timestamp
  FROM parsed
)"""

READ_MANIFESTS = f"WITH {_MANIFESTS}\nSELECT * FROM manifests\n"

_BRONZE = """
bronze AS (
  SELECT CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{4})[.]txt$', 2) AS INTEGER) AS ano,
    CAST(regexp_extract(source_file, '^HLS_0([1-4])([0-9]{4})[.]txt$', 1) AS INTEGER) AS trimestre
  FROM survey_lines WHERE regexp_full_match(source_file, 'HLS_0[1-4][0-9]{4}[.]txt')
)"""

VERIFY_BRONZE_AGAINST_MANIFESTS = f"""
WITH {_MANIFESTS},{_BRONZE},
b AS (SELECT ano, trimestre, count(*) AS bronze_lines FROM bronze GROUP BY 1, 2),
m AS (SELECT ano, trimestre, arg_max(linhas, (load_timestamp, path)) AS manifest_lines
      FROM manifests WHERE valid AND ano IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(b.ano, m.ano) AS ano, coalesce(b.trimestre, m.trimestre) AS trimestre,
  coalesce(b.bronze_lines, 0) AS bronze_lines, m.manifest_lines,
  CASE WHEN m.manifest_lines IS NOT NULL THEN coalesce(b.bronze_lines, 0) = m.manifest_lines END AS matches
FROM b FULL JOIN m ON b.ano = m.ano AND b.trimestre = m.trimestre
"""

DATA_FRESHNESS = f"""
WITH {_MANIFESTS},{_BRONZE},
p AS (SELECT DISTINCT ano, trimestre FROM bronze)
SELECT (SELECT ano || 'Q' || trimestre FROM p ORDER BY ano, trimestre LIMIT 1) AS first_period,
  (SELECT ano || 'Q' || trimestre FROM p ORDER BY ano DESC, trimestre DESC LIMIT 1) AS last_period,
  (SELECT count(*) FROM p) AS periods,
  (SELECT max(load_timestamp) FROM manifests WHERE valid) AS last_load
"""

# Streaming monitor, stated over the whole table at once.
MONITOR_RUN_LOG_STREAM = """
WITH e AS (SELECT DISTINCT run_id, lower(trim(stage)) AS stage, started, ended, rows_in, rows_out, ok FROM run_log),
k AS (SELECT run_id, stage, arg_min(e, (started, ended)) AS x FROM e GROUP BY run_id, stage)
SELECT CAST(x.started AT TIME ZONE 'UTC' AS DATE) AS day, stage, count(*) AS runs,
  count(*) FILTER (WHERE NOT coalesce(x.ok, false)) AS failures,
  avg(CASE WHEN x.ended IS NOT NULL AND x.ended >= x.started
           THEN (epoch_us(x.ended) - epoch_us(x.started)) / 1e6 END) AS mean_duration_s
FROM k GROUP BY 1, 2
"""
