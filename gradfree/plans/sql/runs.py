"""Reference queries for :mod:`gradfree.plans.runs`."""

from gradfree.plans.sql.inputs import REPORTS


def stop_rule(rules_query: str) -> str:
    """Build the CTEs that replay early stopping, ending in ``replayed``.

    ``rules_query`` must return the columns ``run_id, first_best, patience``.
    """
    return f"""{REPORTS},
marked AS (
    SELECT run_id, patience, epoch, loss, row_number() OVER run AS position,
           coalesce(NOT isnan(first_best) AND loss < least(first_best, min(loss) OVER (
               run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), false) AS improves
    FROM reports JOIN ({rules_query}) USING (run_id) WHERE split = 'validation'
    WINDOW run AS (PARTITION BY run_id, patience ORDER BY epoch)),
counted AS (
    SELECT *, position - coalesce(max(position) FILTER (improves) OVER (
        PARTITION BY run_id, patience ORDER BY epoch), 0) AS stale
    FROM marked),
ended AS (
    SELECT *, coalesce(min(epoch) FILTER (stale > patience) OVER run, max(epoch) OVER run) AS ending
    FROM counted WINDOW run AS (PARTITION BY run_id, patience)),
replayed AS (
    SELECT run_id, patience, bool_or(stale > patience) AS stopped, max(ending) AS last_epoch,
           max(epoch) FILTER (improves AND epoch <= ending) AS best_epoch,
           min(loss) FILTER (improves AND epoch <= ending) AS best_loss,
           count(*) FILTER (epoch > ending) AS epochs_saved,
           bool_or(improves AND epoch > ending) AS missed_better
    FROM ended GROUP BY run_id, patience)"""


MERGED_CURVES = f"""
WITH {REPORTS}
SELECT run_id, epoch,
       max(loss) FILTER (split = 'train') AS train_loss,
       max(loss) FILTER (split = 'validation') AS validation_loss,
       max(loss) FILTER (split = 'test') AS test_loss,
       max(accuracy) FILTER (split = 'train') AS train_accuracy,
       max(accuracy) FILTER (split = 'validation') AS validation_accuracy,
       max(accuracy) FILTER (split = 'test') AS test_accuracy
FROM reports GROUP BY ALL"""

_PER_RUN_RULES = """
SELECT run_id, coalesce(initial_best_loss, 9999) AS first_best, coalesce(patience, 5) AS patience
FROM training_runs"""

REPLAYED_STOPS = f"""
WITH {stop_rule(_PER_RUN_RULES)}
SELECT run_id, stopped, last_epoch, best_epoch, best_loss, epochs_saved FROM replayed"""

PATIENCE_TRADEOFF = f"""
WITH patiences AS (SELECT range::INT AS patience FROM range(11)),
{stop_rule("SELECT DISTINCT run_id, 9999.0 AS first_best, patience FROM reports, patiences")}
SELECT patience, count(run_id) AS n_runs, count(*) FILTER (stopped) AS n_stopped,
       coalesce(sum(epochs_saved), 0)::BIGINT AS epochs_saved,
       count(*) FILTER (missed_better) AS n_missed_better
FROM patiences LEFT JOIN replayed USING (patience) GROUP BY ALL"""

LEADERBOARD = f"""
WITH {REPORTS},
best AS (
    SELECT run_id, epoch, loss FROM reports WHERE split = 'validation' AND isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss, epoch) = 1),
tests AS (SELECT run_id, epoch, accuracy FROM reports WHERE split = 'test')
SELECT study_id, row_number() OVER (PARTITION BY study_id ORDER BY loss, run_id)::INT AS place,
       run_id, epoch AS best_epoch, loss AS best_loss, accuracy AS test_accuracy
FROM best JOIN training_runs USING (run_id) LEFT JOIN tests USING (run_id, epoch)
WHERE study_id IS NOT NULL QUALIFY place <= 3"""

CURVES_BY_SETTINGS = f"""
WITH {REPORTS}
SELECT n_hidden,
       CASE WHEN h_function = 1 THEN 'relu' WHEN h_function <> 1 THEN 'sigmoid' END AS activation,
       beta, gamma, epoch, count(*) AS n_runs, count(*) FILTER (NOT isfinite(loss)) AS n_diverged,
       avg(loss) FILTER (isfinite(loss)) AS mean_loss,
       median(loss) FILTER (isfinite(loss)) AS median_loss,
       min(loss) FILTER (isfinite(loss)) AS min_loss
FROM reports JOIN training_runs USING (run_id) WHERE split = 'validation' GROUP BY ALL"""

RUN_OUTCOMES = f"""
WITH {REPORTS}
SELECT run_id,
       CASE WHEN count(epoch) = 0 THEN 'no_logs'
            WHEN bool_or(NOT isfinite(loss)) THEN 'diverged'
            WHEN max(epoch) < coalesce(max_epochs, 20) THEN 'unfinished'
            ELSE 'finished' END AS outcome,
       max(epoch) AS last_epoch,
       min(epoch) FILTER (split = 'test' AND accuracy >= 0.85 AND NOT isnan(accuracy))
           AS first_good_epoch
FROM training_runs LEFT JOIN reports USING (run_id) GROUP BY run_id, max_epochs"""
