"""DuckDB SQL stating what the monitoring jobs return (tables as views)."""

_SCORES = "SELECT DISTINCT k, model, label, score, prediction, V2007, V2010 FROM model_scores"

_CONFUSION = """count(*) AS n,
    count(*) FILTER (WHERE prediction = 1 AND label = 1) AS tp,
    count(*) FILTER (WHERE prediction = 1 AND label = 0) AS fp,
    count(*) FILTER (WHERE prediction = 0 AND label = 1) AS fn,
    count(*) FILTER (WHERE prediction = 0 AND label = 0) AS tn"""

_RATES = """model, n, tp, fp, fn, tn, (tp + tn) / NULLIF(n, 0) AS accuracy,
  tp / NULLIF(tp + fp, 0) AS precision, tp / NULLIF(tp + fn, 0) AS recall,
  2 * (tp / NULLIF(tp + fp, 0)) * (tp / NULLIF(tp + fn, 0))
    / NULLIF(tp / NULLIF(tp + fp, 0) + tp / NULLIF(tp + fn, 0), 0) AS f1"""

CLASSIFICATION_METRICS = f"""
WITH s AS ({_SCORES}),
c AS (SELECT model, {_CONFUSION} FROM s WHERE prediction IS NOT NULL GROUP BY model)
SELECT {_RATES} FROM c
"""

# Area under the ROC curve by counting every (positive, negative) pair.
_PAIR_AUC = """
pos AS (SELECT model, score FROM s WHERE label = 1),
neg AS (SELECT model, score FROM s WHERE label = 0),
pn AS (SELECT p.model, sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS area
       FROM pos p JOIN neg n ON p.model = n.model GROUP BY p.model),
cnt AS (SELECT model, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
        FROM s GROUP BY model),
auc AS (SELECT c.model, c.positives, c.negatives,
          CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(pn.area, 0) / (c.positives * c.negatives) END AS auc
        FROM cnt c LEFT JOIN pn ON c.model = pn.model)"""

AUC_ROC = f"""
WITH s AS (SELECT * FROM ({_SCORES}) WHERE score IS NOT NULL),{_PAIR_AUC}
SELECT model, positives, negatives, auc FROM auc
"""

COMPARE_MODELS = f"""
WITH all_s AS (SELECT * FROM ({_SCORES}) WHERE score IS NOT NULL),
full_k AS (SELECT k FROM all_s GROUP BY k HAVING count(DISTINCT model) = (SELECT count(DISTINCT model) FROM all_s)),
s AS (SELECT * FROM all_s WHERE k IN (SELECT k FROM full_k)),{_PAIR_AUC},
c AS (SELECT model, {_CONFUSION} FROM s WHERE prediction IS NOT NULL GROUP BY model),
m AS (SELECT {_RATES} FROM c)
SELECT m.model, m.n, m.accuracy, m.precision, m.recall, m.f1, auc.auc,
  row_number() OVER (ORDER BY auc.auc DESC NULLS LAST, m.f1 DESC NULLS LAST, m.model) = 1 AS best
FROM m JOIN auc ON m.model = auc.model
"""

FAIRNESS_GAPS = f"""
WITH s AS (SELECT * FROM ({_SCORES}) WHERE prediction IS NOT NULL),
long AS (SELECT model, label, prediction, 'V2007' AS attribute, V2007 AS grp FROM s
         UNION ALL SELECT model, label, prediction, 'V2010', V2010 FROM s),
g AS (SELECT model, attribute, grp, {_CONFUSION} FROM long GROUP BY model, attribute, grp),
r AS (SELECT model, attribute, grp, n, tp / NULLIF(tp + fn, 0) AS recall, fp / NULLIF(fp + tn, 0) AS fpr FROM g)
SELECT *, max(recall) OVER w - min(recall) OVER w AS recall_gap, max(fpr) OVER w - min(fpr) OVER w AS fpr_gap
FROM r WINDOW w AS (PARTITION BY model, attribute)
"""

_STAGES = """
e AS (SELECT DISTINCT run_id, lower(trim(stage)) AS stage, started, ended, rows_in, rows_out, ok FROM run_log),
m AS (SELECT run_id, stage, arg_max(e, (started, ended)) AS x FROM e GROUP BY run_id, stage),
metrics AS (
  SELECT run_id, stage, x.started AS started, x.ended AS ended,
    CASE WHEN x.ended IS NOT NULL AND x.ended >= x.started
         THEN (epoch_us(x.ended) - epoch_us(x.started)) / 1e6 END AS duration_s,
    x.rows_in AS rows_in, x.rows_out AS rows_out, x.ok AS ok, coalesce(x.ended < x.started, false) AS out_of_order
  FROM m)"""

STAGE_METRICS = f"""
WITH {_STAGES}
SELECT * FROM metrics
"""

PLATFORM_HEALTH = f"""
WITH {_STAGES},
runs AS (
  SELECT run_id, min(started) AS first_started,
    bool_or(stage = 'ingestion' AND coalesce(ok, false)) AND bool_or(stage = 'preprocessing' AND coalesce(ok, false))
    AND bool_or(stage = 'transformation' AND coalesce(ok, false)) AND bool_or(stage = 'analysis' AND coalesce(ok, false))
    AND bool_or(stage = 'modelling' AND coalesce(ok, false)) AS ok
  FROM metrics GROUP BY run_id
)
SELECT count(*) AS runs, count(*) FILTER (WHERE ok) AS successful,
  count(*) FILTER (WHERE ok) / count(*) AS success_rate,
  count(*) FILTER (WHERE ok) / count(*) > 0.95 AS meets_goal,
  arg_max(run_id, (first_started, run_id)) AS last_run_id,
  arg_max(ok, (first_started, run_id)) AS last_run_ok
FROM runs
"""
