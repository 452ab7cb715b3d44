"""Reference SQL (DuckDB) of the monitoring and review jobs, over the tables registered as views."""

from petalwise.plans.preparation import CURRENT_SAMPLES_SQL
from petalwise.sources.tables import MEASUREMENTS

JUDGED_SQL = """
WITH usable AS (
  SELECT DISTINCT * FROM holdout_scores
  WHERE label IN (SELECT class_code FROM class_labels) AND probability IS NOT NULL
    AND len(probability) = (SELECT count(*) FROM class_labels)
    AND NOT list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))
),
judged AS (
  SELECT m.model_name, m.model_version, m.trained_through, u.sample_id, u.label,
         list_position(u.probability, list_max(u.probability)) - 1 AS prediction,
         m.trained_through IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM flower_samples s WHERE s.sample_id = u.sample_id AND s.table_version <= m.trained_through
         ) AS unseen
  FROM usable u JOIN model_versions m ON m.model_name = u.model_name AND m.model_version = u.model_version
)
"""

PROMOTION_REVIEW_SQL = JUDGED_SQL + """,
codes AS (
  SELECT DISTINCT model_name, model_version, unnest([label, prediction]) AS code FROM judged WHERE unseen
),
f1 AS (
  SELECT c.model_name, c.model_version,
         avg((SELECT 2 * count(*) FILTER (label = code AND prediction = code)
                / (count(*) FILTER (label = code) + count(*) FILTER (prediction = code))
              FROM judged j WHERE j.unseen AND j.model_name = c.model_name AND j.model_version = c.model_version)) AS macro_f1
  FROM codes c GROUP BY ALL
),
total AS (
  SELECT model_name, model_version, count(*) AS n_scored, count(*) FILTER (unseen) AS n_unseen,
         avg(CASE WHEN label = prediction THEN 1 ELSE 0 END) FILTER (unseen) AS accuracy
  FROM judged GROUP BY ALL
)
SELECT m.model_name, m.model_version, m.trained_through, coalesce(n_scored, 0) AS n_scored, coalesce(n_unseen, 0) AS n_unseen,
       accuracy, macro_f1,
       CASE WHEN accuracy >= 0.90 AND macro_f1 >= 0.85 THEN 'production'
            WHEN accuracy >= 0.85 AND macro_f1 >= 0.85 THEN 'staging' ELSE 'dev' END AS stage
FROM model_versions m
LEFT JOIN total t ON t.model_name = m.model_name AND t.model_version = m.model_version
LEFT JOIN f1 ON f1.model_name = m.model_name AND f1.model_version = m.model_version
"""

CHALLENGER_COMPARISON_SQL = JUDGED_SQL + """,
sides AS (
  SELECT model_name, model_version, sample_id, bool_and(label = prediction) AS ok FROM judged WHERE unseen GROUP BY ALL
)
SELECT a.model_name AS model_name_a, a.model_version AS model_version_a, b.model_name AS model_name_b,
       b.model_version AS model_version_b, count(*) AS n_samples,
       avg(a.ok::INT) AS accuracy_a, avg(b.ok::INT) AS accuracy_b,
       count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right, count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
       (count(*) FILTER (b.ok AND NOT a.ok) - count(*) FILTER (a.ok AND NOT b.ok))
         / nullif(sqrt(count(*) FILTER (a.ok != b.ok)), 0) AS z
FROM sides a JOIN sides b ON a.sample_id = b.sample_id
 AND (a.model_name < b.model_name OR (a.model_name = b.model_name AND a.model_version < b.model_version))
GROUP BY ALL
"""

LABEL_REVIEW_SQL = CURRENT_SAMPLES_SQL + """,
usable AS (
  SELECT DISTINCT * FROM holdout_scores
  WHERE probability IS NOT NULL AND len(probability) = (SELECT count(*) FROM class_labels)
    AND NOT list_bool_or(list_transform(probability, lambda x: x IS NULL OR isnan(x)))
),
means AS (
  SELECT sample_id, n_scores, unnest(range(k)) AS code, unnest(list_transform(range(k), lambda i: sums[i + 1] / n_scores)) AS mean
  FROM (
    SELECT sample_id, count(*) AS n_scores, max(len(probability)) AS k,
           [sum(probability[1]), sum(probability[2]), sum(probability[3]), sum(probability[4])] AS sums
    FROM usable GROUP BY sample_id
  )
),
best AS (
  SELECT sample_id, min(code) AS code FROM (SELECT *, max(mean) OVER (PARTITION BY sample_id) AS top FROM means)
  WHERE mean >= top - 1e-9 GROUP BY sample_id
)
SELECT c.sample_id, c.label, l.class_name AS label_name, b.code AS suggested_label, s.class_name AS suggested_name,
       own.n_scores, own.mean AS label_probability, other.mean AS suggested_probability
FROM clean c
JOIN best b ON b.sample_id = c.sample_id
JOIN means own ON own.sample_id = c.sample_id AND own.code = c.label
JOIN means other ON other.sample_id = c.sample_id AND other.code = b.code
JOIN class_labels l ON l.class_code = c.label
JOIN class_labels s ON s.class_code = b.code
WHERE own.mean < (SELECT max(mean) FROM means m WHERE m.sample_id = c.sample_id) - 1e-9
"""


def _values(table: str, keys: str) -> str:
    parts = [f"SELECT {keys}'{c}' AS feature, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS value FROM {table}" for c in MEASUREMENTS]
    return " UNION ALL ".join(parts)


REQUEST_DRIFT_SQL = CURRENT_SAMPLES_SQL + f""",
asked AS (SELECT DISTINCT * FROM ({_values("score_requests", "strftime(received_at, '%Y-%m') AS month, request_id, ")})),
known AS (SELECT * FROM ({_values("clean", "")}) WHERE value IS NOT NULL),
points AS (
  SELECT a.month, a.feature, p.value FROM (SELECT DISTINCT month, feature FROM asked) a
  JOIN (SELECT feature, value FROM known UNION SELECT feature, value FROM asked WHERE value IS NOT NULL) p ON p.feature = a.feature
),
reached AS (
  SELECT month, feature, value,
         (SELECT count(*) FROM asked a WHERE a.month = p.month AND a.feature = p.feature AND a.value <= p.value) AS own,
         (SELECT count(*) FROM known k WHERE k.feature = p.feature AND k.value <= p.value) AS common
  FROM points p
),
ks AS (
  SELECT month, feature, CASE WHEN max(own) > 0 AND max(common) > 0 THEN max(gap) END AS ks
  FROM (SELECT *, abs(own / nullif(max(own) OVER w, 0) - common / nullif(max(common) OVER w, 0)) AS gap
        FROM reached WINDOW w AS (PARTITION BY month, feature))
  GROUP BY month, feature
),
spread AS (SELECT feature, avg(value) AS centre, nullif(stddev_pop(value), 0) AS deviation FROM known GROUP BY feature)
SELECT a.month, a.feature, count(a.value) AS n_values, 1 - count(a.value) / count(*) AS missing_share,
       (avg(a.value) - any_value(s.centre)) / any_value(s.deviation) AS mean_shift, any_value(k.ks) AS ks
FROM asked a LEFT JOIN spread s ON s.feature = a.feature LEFT JOIN ks k ON k.month = a.month AND k.feature = a.feature
GROUP BY a.month, a.feature
"""
