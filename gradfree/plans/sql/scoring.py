"""Reference queries for :mod:`gradfree.plans.scoring`."""

from gradfree.plans.sql.inputs import (
    COMPACT_PASS,
    IMAGE_NETWORKS_PASS,
    MAIN_PASS,
    activation_sql,
)

IMAGE_SCORES = f"WITH {MAIN_PASS} SELECT sample_id, scores, prediction FROM scored"

PROJECTIONS = f"""
WITH {MAIN_PASS}
SELECT sample_id, list(z ORDER BY out_idx) AS projection FROM layer_1 GROUP BY ALL"""

ENSEMBLE_SCORES = f"""
WITH {IMAGE_NETWORKS_PASS},
means AS (
    SELECT sample_id, digit, avg(scores[digit + 1]) AS score,
           count(*) FILTER (prediction = digit) AS votes
    FROM scored, range(10) AS digits(digit) GROUP BY ALL)
SELECT sample_id, list(score ORDER BY digit) AS scores,
       first(digit ORDER BY score DESC, digit)::INT AS prediction,
       first(votes ORDER BY score DESC, digit)::INT AS votes
FROM means GROUP BY sample_id"""

HIDDEN_FEATURES = f"""
WITH {COMPACT_PASS}
SELECT sample_id, split, label, a AS features FROM hidden_2 JOIN images USING (sample_id)"""

UNIT_ACTIVITY = f"""
WITH {IMAGE_NETWORKS_PASS}
SELECT network, layer, out_idx, count(*) FILTER (z > 0) AS n_active,
       n_active / count(*) AS active_share,
       avg({activation_sql("z")}) AS mean_activation, max({activation_sql("z")}) AS max_activation
FROM (SELECT *, 1 AS layer FROM layer_1 UNION ALL SELECT *, 2 FROM layer_2)
GROUP BY network, layer, out_idx"""
