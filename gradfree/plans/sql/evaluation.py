"""Reference queries for the jobs in :mod:`gradfree.plans.evaluation` that have exact results."""

from gradfree.plans.sql.inputs import EPOCHS_PASS, IMAGE_NETWORKS_PASS, MAIN_PASS

SPLIT_METRICS = f"""
WITH {IMAGE_NETWORKS_PASS}
SELECT network, split, count(*) AS n, avg(loss) AS loss, avg(is_right::INT) AS accuracy
FROM judged GROUP BY ALL"""

LEARNING_CURVES = f"""
WITH {EPOCHS_PASS}
SELECT epoch,
       avg(loss) FILTER (split = 'train') AS train_loss,
       avg(loss) FILTER (split = 'validation') AS validation_loss,
       avg(loss) FILTER (split = 'test') AS test_loss,
       avg(is_right::INT) FILTER (split = 'train') AS train_accuracy,
       avg(is_right::INT) FILTER (split = 'validation') AS validation_accuracy,
       avg(is_right::INT) FILTER (split = 'test') AS test_accuracy
FROM (SELECT DISTINCT epoch FROM epoch_weights) LEFT JOIN judged ON network = epoch GROUP BY ALL"""

PREDICTION_CHURN = f"""
WITH {EPOCHS_PASS},
steps AS (
    SELECT *, lag(prediction) OVER (PARTITION BY sample_id ORDER BY network) AS earlier FROM judged)
SELECT network AS epoch, split, count(*) AS n,
       count(*) FILTER (prediction <> earlier) AS n_changed,
       count(*) FILTER (is_right AND earlier <> label) AS n_learned,
       count(*) FILTER (NOT is_right AND earlier = label) AS n_forgotten
FROM steps WHERE earlier IS NOT NULL GROUP BY ALL"""

NETWORK_PAIRS = f"""
WITH {IMAGE_NETWORKS_PASS}
SELECT a.network AS network_a, b.network AS network_b,
       count(*) FILTER (a.is_right AND b.is_right) AS both_right,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
       count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
       count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
       count(*) FILTER (a.prediction <> b.prediction) AS n_disagree
FROM judged a JOIN judged b ON a.sample_id = b.sample_id AND a.network < b.network
WHERE a.split = 'test' GROUP BY ALL"""

SAMPLE_LOSSES = f"WITH {MAIN_PASS} SELECT sample_id, split, loss, is_right FROM judged"

CONFUSION_MATRIX = f"""
WITH {MAIN_PASS}
SELECT split, truth::INT AS label, guess::INT AS prediction,
       count(*) FILTER (judged.label = truth AND judged.prediction = guess) AS n
FROM judged, range(10) AS truths(truth), range(10) AS guesses(guess)
GROUP BY split, truth, guess"""

CLASS_REPORT = f"""
WITH {MAIN_PASS}
SELECT split, digit::INT AS label, count(*) FILTER (judged.label = digit) AS n_true,
       count(*) FILTER (prediction = digit) AS n_predicted,
       count(*) FILTER (is_right AND prediction = digit) AS n_right,
       n_right / nullif(n_predicted, 0) AS "precision", n_right / nullif(n_true, 0) AS recall,
       2 * n_right / nullif(n_true + n_predicted, 0) AS f1
FROM judged, range(10) AS digits(digit) GROUP BY split, digit"""

WRITER_METRICS = f"""
WITH {MAIN_PASS}
SELECT writer_id, count(*) AS n, count(*) FILTER (is_right) AS n_right, avg(loss) AS loss,
       avg(is_right::INT) AS accuracy
FROM judged GROUP BY ALL"""

WORST_SAMPLES = f"""
WITH {MAIN_PASS}
SELECT split, label,
       row_number() OVER (PARTITION BY split, label ORDER BY loss DESC, sample_id)::INT AS place,
       sample_id, prediction, loss
FROM judged WHERE NOT is_right QUALIFY place <= 10"""

REJECT_CURVE = f"""
WITH {MAIN_PASS},
decisions AS (
    SELECT split, is_right, tenths::INT AS margin_tenths,
           list_sort(scores)[10] - list_sort(scores)[9] >= tenths / 10 AS accepted
    FROM judged, range(10) AS thresholds(tenths))
SELECT split, margin_tenths, count(*) FILTER (accepted) AS n_accepted,
       avg(accepted::INT) AS coverage, avg(is_right::INT) FILTER (accepted) AS accuracy
FROM decisions GROUP BY ALL"""
