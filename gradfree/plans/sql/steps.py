"""Reference queries for the jobs in :mod:`gradfree.plans.steps` that need no matrix inversion."""

from gradfree.plans.sql.inputs import STATES, activation_sql

RELU_ACTIVATIONS = """
SELECT DISTINCT network, sample_id,
       list_transform(z1, lambda v: greatest(v, 0)) AS h1,
       list_transform(z2, lambda v: greatest(v, 0)) AS h2
FROM sample_states"""

SIGMOID_ACTIVATIONS = """
SELECT DISTINCT network, sample_id,
       list_transform(z1, lambda v: (1 + tanh(v / 2)) / 2) AS h1,
       list_transform(z2, lambda v: (1 + tanh(v / 2)) / 2) AS h2
FROM sample_states"""

HIDDEN_PRE_ACTIVATIONS = f"""
WITH {STATES},
elements AS (
    SELECT network, sample_id, h_function, beta, gamma, 1 AS layer,
           generate_subscripts(a1, 1) AS unit, unnest(a1) AS a, unnest(m1) AS m FROM projected
    UNION ALL
    SELECT network, sample_id, h_function, beta, gamma, 2,
           generate_subscripts(a2, 1), unnest(a2), unnest(m2) FROM projected),
candidates AS (
    SELECT *, greatest((gamma * a + beta * m) / (gamma + beta), 0) AS p, least(m, 0) AS q
    FROM elements),
chosen AS (
    SELECT *, CASE WHEN gamma * (a - {activation_sql("p")}) ** 2 + beta * (p - m) ** 2
                     <= gamma * (a - {activation_sql("q")}) ** 2 + beta * (q - m) ** 2
                   THEN p ELSE q END AS z
    FROM candidates)
SELECT network, sample_id, list(z ORDER BY unit) FILTER (layer = 1) AS z1,
       list(z ORDER BY unit) FILTER (layer = 2) AS z2
FROM chosen GROUP BY ALL"""

OUTPUT_PRE_ACTIVATIONS = f"""
WITH {STATES}
SELECT network, sample_id,
       list_transform(m3, lambda m, i: (target[i] - multiplier[i] + beta * m) / (1 + beta)) AS z3
FROM projected"""

MULTIPLIERS = f"""
WITH {STATES}
SELECT network, sample_id, list_transform(m3, lambda m, i: beta * (z3[i] - m)) AS multiplier
FROM projected"""

CONSTRAINT_RESIDUALS = f"""
WITH {STATES},
residuals(network, term, factor, residual) AS (
    SELECT network, 'z1', beta, unnest(z1) - unnest(m1) FROM projected
    UNION ALL SELECT network, 'z2', beta, unnest(z2) - unnest(m2) FROM projected
    UNION ALL SELECT network, 'z3', beta, unnest(z3) - unnest(m3) FROM projected
    UNION ALL SELECT network, 'a1', gamma, unnest(a1) - {activation_sql("unnest(z1)")} FROM projected
    UNION ALL SELECT network, 'a2', gamma, unnest(a2) - {activation_sql("unnest(z2)")} FROM projected
    UNION ALL SELECT network, 'target', 1, unnest(z3) - unnest(target) FROM projected)
SELECT network, term, sqrt(avg(residual ** 2)) AS rms, max(abs(residual)) AS max_abs,
       sum(factor * residual ** 2) AS penalty
FROM residuals GROUP BY ALL"""
