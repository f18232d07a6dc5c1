"""Common table expressions (CTEs) shared by the reference queries."""

IMAGES = """
images AS MATERIALIZED (
    SELECT sample_id, writer_id, split, label, captured_at,
           list_transform(pixels, lambda grey: grey::DOUBLE / 255) AS x
    FROM (SELECT DISTINCT * FROM digit_images) WHERE len(pixels) = 784),
samples AS (SELECT * FROM images WHERE label BETWEEN 0 AND 9)"""

STATES = """
states AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM sample_states) JOIN networks USING (network)
    JOIN (
        SELECT network,
               list(weights::DOUBLE[] ORDER BY out_idx) FILTER (layer = 1) AS w1,
               list(weights::DOUBLE[] ORDER BY out_idx) FILTER (layer = 2) AS w2,
               list(weights::DOUBLE[] ORDER BY out_idx) FILTER (layer = 3) AS w3
        FROM network_weights GROUP BY network) USING (network)),
projected AS (
    SELECT * EXCLUDE (w1, w2, w3),
           list_transform(w1, lambda unit: list_dot_product(unit, features)) AS m1,
           list_transform(w2, lambda unit: list_dot_product(unit, a1)) AS m2,
           list_transform(w3, lambda unit: list_dot_product(unit, a2)) AS m3
    FROM states)"""

REPORTS = """
reports AS MATERIALIZED (
    SELECT * FROM epoch_logs
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, split ORDER BY logged_at DESC) = 1)"""


def activation_sql(expr: str) -> str:
    """Return SQL that applies the activation selected by the row's ``h_function`` to ``expr``."""
    return f"CASE WHEN h_function = 1 THEN greatest({expr}, 0) ELSE 1 / (1 + exp(-({expr}))) END"


def forward_pass(weights_query: str) -> str:
    """Build CTEs ending in ``scored`` and ``judged`` for each network in ``weights_query``."""
    return f"""{IMAGES},
units AS ({weights_query}),
layer_1 AS (
    SELECT network, h_function, sample_id, out_idx, list_dot_product(x, weights::DOUBLE[]) AS z
    FROM images, units WHERE layer = 1),
hidden_1 AS (
    SELECT network, sample_id, list({activation_sql("z")} ORDER BY out_idx) AS a
    FROM layer_1 GROUP BY ALL),
layer_2 AS (
    SELECT network, h_function, sample_id, out_idx, list_dot_product(a, weights::DOUBLE[]) AS z
    FROM hidden_1 JOIN units USING (network) WHERE layer = 2),
hidden_2 AS (
    SELECT network, sample_id, list({activation_sql("z")} ORDER BY out_idx) AS a
    FROM layer_2 GROUP BY ALL),
outputs AS (
    SELECT network, sample_id,
           list(list_dot_product(a, weights::DOUBLE[]) ORDER BY out_idx) AS scores
    FROM hidden_2 JOIN units USING (network) WHERE layer = 3 GROUP BY ALL),
scored AS MATERIALIZED (
    SELECT * EXCLUDE (x), (list_position(scores, list_max(scores)) - 1)::INT AS prediction
    FROM outputs JOIN images USING (sample_id)),
judged AS (
    SELECT *, prediction = label AS is_right,
           list_avg(list_transform(scores, lambda s, i: (s - (i - 1 = label)::INT) ** 2)) AS loss
    FROM scored WHERE label BETWEEN 0 AND 9)"""


MAIN_PASS = forward_pass(
    "SELECT *, 1 AS h_function FROM network_weights WHERE network = 'main'"
)
COMPACT_PASS = forward_pass(
    "SELECT *, 1 AS h_function FROM network_weights WHERE network = 'compact'"
)
IMAGE_NETWORKS_PASS = forward_pass(
    "SELECT * FROM network_weights JOIN networks USING (network) WHERE input_kind = 'pixels'"
)
EPOCHS_PASS = forward_pass(
    "SELECT *, epoch AS network, 1 AS h_function FROM epoch_weights"
)
