"""Reference queries for the output of :mod:`gradfree.plans.streams` after all input is consumed."""

from gradfree.plans.sql.inputs import MAIN_PASS
from gradfree.plans.sql.runs import stop_rule

TOP_SCORES = f"""
WITH {MAIN_PASS} SELECT sample_id, prediction, list_max(scores) AS top_score FROM scored"""

DAILY_METRICS = f"""
WITH {MAIN_PASS}
SELECT make_timestamp(epoch_us(images.captured_at))::DATE AS capture_day, count(*) AS n_images,
       count(loss) AS n_labelled, avg(loss) AS loss, avg(is_right::INT) AS accuracy
FROM images LEFT JOIN judged USING (sample_id) WHERE images.captured_at IS NOT NULL GROUP BY ALL"""

LATE_LABEL_ACCURACY = f"""
WITH {MAIN_PASS}
SELECT make_timestamp(epoch_us(labeled_at))::DATE AS label_day, count(*) AS n_checks,
       count(*) FILTER (late.label = prediction) AS n_right, n_right / n_checks AS accuracy
FROM (SELECT DISTINCT * FROM late_labels) late JOIN scored USING (sample_id)
WHERE late.label BETWEEN 0 AND 9
  AND labeled_at BETWEEN captured_at AND captured_at + INTERVAL 336 HOUR
GROUP BY label_day"""

STOP_SIGNALS = f"""
WITH {stop_rule("SELECT DISTINCT run_id, 9999.0 AS first_best, 5 AS patience FROM reports")}
SELECT run_id, last_epoch AS stop_epoch, best_epoch, best_loss FROM replayed WHERE stopped"""
