"""Reference query for the only job in :mod:`gradfree.plans.selection` that does no training."""

from gradfree.plans.sql.evaluation import LEARNING_CURVES

CHOSEN_EPOCHS = f"""
WITH curves AS MATERIALIZED (SELECT * FROM ({LEARNING_CURVES}) WHERE validation_loss IS NOT NULL),
marked AS (
    SELECT *, validation_loss >= least(9999, min(validation_loss) OVER (
        ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS is_stale
    FROM curves),
counted AS (SELECT *, sum(is_stale::INT) OVER (ORDER BY epoch ROWS 5 PRECEDING) AS n FROM marked),
choices(choice, epoch) AS (
    SELECT 'best', first(epoch ORDER BY validation_loss, epoch) FROM curves
    UNION ALL SELECT 'stopped', coalesce(min(epoch) FILTER (n = 6), max(epoch)) FROM counted)
SELECT choice, epoch, validation_loss, test_loss, test_accuracy
FROM choices JOIN curves USING (epoch)"""
