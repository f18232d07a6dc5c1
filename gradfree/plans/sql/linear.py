"""Reference query for the only job in :mod:`gradfree.plans.linear` with no matrix decomposition."""

from gradfree.plans.sql.inputs import IMAGES

PIXEL_PROFILE = f"""
WITH {IMAGES},
greys AS (
    SELECT (generate_subscripts(x, 1) - 1)::INT AS in_idx, unnest(x) AS grey
    FROM samples WHERE split = 'train')
SELECT in_idx, count(*) FILTER (grey > 0) AS n_nonzero, avg(grey) AS mean,
       stddev_pop(grey) AS stddev, min(grey) = max(grey) AS is_constant
FROM greys GROUP BY ALL"""
