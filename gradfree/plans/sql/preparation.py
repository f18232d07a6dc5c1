"""Reference queries for :mod:`gradfree.plans.preparation`."""

from gradfree.plans.sql.inputs import IMAGES

_TARGET = "list_transform(range(10), lambda digit: (digit = label)::DOUBLE)"

ASSEMBLED_SAMPLES = f"""
WITH {IMAGES}
SELECT sample_id, split, label, x AS features, {_TARGET} AS target FROM samples"""

VECTOR_STATUSES = """
SELECT sample_id,
       CASE WHEN features IS NULL THEN 'no_features'
            WHEN len(features) <> 16 THEN 'bad_width'
            WHEN len(list_filter(features, lambda v: isfinite(v))) <> 16 THEN 'not_finite'
            WHEN target IS NULL THEN 'no_target'
            WHEN len(target) <> 10 OR len(list_filter(target, lambda v: v = 0)) <> 9
                 OR len(list_filter(target, lambda v: v = 1)) <> 1 THEN 'bad_target'
            ELSE 'ok' END AS status,
       count(*) AS copies
FROM pen_vectors GROUP BY ALL"""

ONE_HOT_TARGETS = f"""
SELECT DISTINCT sample_id, label, CASE WHEN label BETWEEN 0 AND 9 THEN {_TARGET} END AS target
FROM digit_images"""

DECODED_TARGETS = """
WITH comparable AS (
    SELECT DISTINCT sample_id,
           CASE WHEN len(target) > 0
                 AND len(list_filter(target, lambda v: NOT isnan(v))) = len(target)
                THEN target END AS target
    FROM pen_vectors)
SELECT sample_id, (list_position(target, list_max(target)) - 1)::INT AS label,
       len(list_filter(target, lambda v: v = list_max(target))) > 1 AS tied
FROM comparable"""

SAMPLE_SPLITS = """
SELECT DISTINCT sample_id,
       CASE WHEN sample_id % 14 <= 10 THEN 'train'
            WHEN sample_id % 14 = 11 THEN 'validation' ELSE 'test' END AS split
FROM pen_vectors"""

CLASS_COUNTS = f"""
WITH {IMAGES}
SELECT split, digit::INT AS label, count(*) FILTER (samples.label = digit) AS n,
       n / count(*) AS share
FROM samples, range(10) AS digits(digit) GROUP BY split, digit"""

MERGED_LABELS = """
WITH own AS (
    SELECT DISTINCT sample_id, CASE WHEN label BETWEEN 0 AND 9 THEN label END AS own_label
    FROM digit_images),
late AS (
    SELECT sample_id, label AS late_label FROM late_labels WHERE label BETWEEN 0 AND 9
    QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY labeled_at DESC, label_id DESC) = 1)
SELECT sample_id, coalesce(late_label, own_label) AS label,
       CASE WHEN late_label IS NULL AND own_label IS NULL THEN 'missing'
            WHEN own_label IS NULL THEN 'added'
            WHEN late_label <> own_label THEN 'corrected' ELSE 'kept' END AS outcome
FROM own LEFT JOIN late USING (sample_id)"""
