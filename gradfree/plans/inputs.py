"""Job inputs: valid samples, saved networks and their default settings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct, xxhash64

from gradfree.digits import IMAGE_PIXELS, MAX_PIXEL_VALUE, N_DIGITS, PEN_FEATURES
from gradfree.functions.vectors import has_width, is_class, predict_class
from gradfree.network import Network
from gradfree.operators.samples import OK, assign_split, vector_status
from gradfree.run import Run
from gradfree.settings import Settings
from gradfree.sinks.images import read_images
from gradfree.sources.networks import (
    Matrices,
    load_catalogue,
    load_model,
    load_runs,
    load_settings,
    load_weights,
    load_weights_in_batches,
)
from gradfree.sources.store import Store
from gradfree.sources.tables import read_table, spread

MAIN_NETWORK = "main"
COMPACT_NETWORK = "compact"

IMAGES, PEN_VECTORS = "images", "pen vectors"
_INPUT_WIDTHS = {IMAGES: IMAGE_PIXELS, PEN_VECTORS: PEN_FEATURES}

IMAGE_SETTINGS = Settings(
    (IMAGE_PIXELS, 256, 256, N_DIGITS), input_divisor=MAX_PIXEL_VALUE
)
PEN_SETTINGS = Settings((PEN_FEATURES, 32, 32, N_DIGITS))


def has_digit_label() -> Column:
    """Return whether a row's ``label`` is a digit."""
    return is_class(col("label"), N_DIGITS)


def full_size_images(images: DataFrame) -> DataFrame:
    """Filter to images with the expected pixel count and rename ``pixels`` to ``features``."""
    complete = images.filter(has_width(col("pixels"), IMAGE_PIXELS))
    return complete.withColumnRenamed("pixels", "features")


def read_raw_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full-size images, including duplicates.

    Scoring a few duplicates and deduplicating the results is far cheaper than shuffling every
    image's pixels to deduplicate the input.
    """
    return full_size_images(spread(read_table(spark, data_dir, "digit_images")))


def read_raw_labelled_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`read_raw_images` that have a digit label."""
    return read_raw_images(spark, data_dir).filter(has_digit_label())


def deduplicate_images(df: DataFrame) -> DataFrame:
    """Deduplicate images by ``sample_id`` and ``split``.

    Duplicates always share a split. Including it in the key leaves only numeric columns to
    aggregate in most jobs, so Spark uses hash aggregation rather than sort aggregation.
    """
    return df.dropDuplicates(["sample_id", "split"])


def distinct_images(
    spark: SparkSession, data_dir: str, where: Column | None = None
) -> DataFrame:
    """Read distinct full-size images. ``where`` is applied at the scan, before deduplication."""
    images = full_size_images(read_table(spark, data_dir, "digit_images"))
    return deduplicate_images(images if where is None else images.filter(where))


def image_samples(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    """Read distinct full-size images with a digit label, optionally filtered to one split."""
    in_split = lit(True) if split is None else col("split") == split
    return distinct_images(spark, data_dir, has_digit_label() & in_split)


def ingested_samples(store: Store) -> DataFrame:
    """Read the ingested labelled images from the store as samples."""
    images = read_images(store.snapshot()).withColumnRenamed("pixels", "features")
    return images.withColumn("sample_id", xxhash64("shard_id", "record_no"))


def pen_status() -> Column:
    """Return the first failed check for a pen vector, or ``ok``."""
    return vector_status(col("features"), col("target"), PEN_FEATURES, N_DIGITS)


def valid_pen_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``sample_id, writer_id, features, label`` for the rows that pass validation."""
    label = predict_class(col("target")).alias("label")
    return vectors.filter(pen_status() == OK).select(
        "sample_id", "writer_id", "features", label
    )


def pen_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid pen vectors, deduplicate them and assign a ``split`` by ``sample_id``."""
    valid = valid_pen_vectors(read_table(spark, data_dir, "pen_vectors"))
    return valid.dropDuplicates(["sample_id"]).withColumn(
        "split", assign_split(col("sample_id"))
    )


def delivered_pen_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``sample_id, features, label`` from each sample's earliest valid delivery."""
    valid = read_table(spark, data_dir, "pen_deliveries").filter(pen_status() == OK)
    sample = struct("features", predict_class(col("target")).alias("label"))
    earliest = valid.groupBy("sample_id").agg(
        min_by(sample, "delivery_no").alias("first")
    )
    return earliest.select("sample_id", "first.*")


def sample_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated per-sample state of the stopped networks."""
    return read_table(spark, data_dir, "sample_states").dropDuplicates(
        ["network", "sample_id"]
    )


def validate_network_shape(input_kind: str, network: Network) -> Network:
    """Return the network if its shape fits :data:`IMAGES` or :data:`PEN_VECTORS`, else raise."""
    if (network.layers[0], network.layers[-1]) != (_INPUT_WIDTHS[input_kind], N_DIGITS):
        raise ValueError(
            f"a network of widths {network.layers} does not map {input_kind} to digits"
        )
    return network


def image_network(
    spark: SparkSession,
    data_dir: str,
    name: str | None = None,
    model_dir: str | None = None,
    default: str = MAIN_NETWORK,
) -> Network:
    """Load the requested image network with its activation function.

    Loads from ``model_dir`` if given, otherwise looks up ``name`` in the ``networks`` table.
    The ``default`` networks are known to use ReLU, so only their weights are read.
    """
    if model_dir:
        return validate_network_shape(IMAGES, load_model(spark, model_dir, name))
    weight_rows = read_table(spark, data_dir, "network_weights")
    network = _build_image_network(
        _load_weights_for_key(weight_rows, "network", name or default)
    )
    if name is None:
        return network
    settings = load_settings(
        read_table(spark, data_dir, "networks").filter(col("network") == name)
    )
    if name not in settings:
        raise ValueError(f"the table networks does not tell the activation of {name}")
    return replace(network, activation=settings[name].activation)


def image_settings(network: Network, **overrides) -> Settings:
    """Return the default image training settings, adapted to a network's layers and activation."""
    hidden_rule = (
        "newton" if network.activation == "sigmoid" else IMAGE_SETTINGS.hidden_rule
    )
    params = {
        "layers": network.layers,
        "activation": network.activation,
        "hidden_rule": hidden_rule,
    }
    return replace(IMAGE_SETTINGS, **params, **overrides)


def image_networks(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> dict[str, Network]:
    """Load all image networks from the catalogue, ordered by name, or from ``model_dir``."""
    if model_dir:
        runs = load_runs(Store(spark, model_dir).snapshot())
    else:
        runs = image_runs(spark, data_dir)
    return {
        name: validate_network_shape(IMAGES, run.network) for name, run in runs.items()
    }


def image_runs(spark: SparkSession, data_dir: str) -> dict[str, Run]:
    """Load the catalogue's image networks with their settings, ordered by name."""
    catalogue = read_table(spark, data_dir, "networks").filter(
        col("input_kind") == "pixels"
    )
    return load_catalogue(catalogue, read_table(spark, data_dir, "network_weights"))


def pen_network(spark: SparkSession, data_dir: str, name: str) -> Network:
    """Load a saved pen vector network that is known to use ReLU."""
    weights = _load_weights_for_key(
        read_table(spark, data_dir, "network_weights"), "network", name
    )
    return validate_network_shape(PEN_VECTORS, Network(weights))


def stopped_runs(spark: SparkSession, data_dir: str) -> dict[str, Run]:
    """Load the saved runs that have per-sample state.

    They resume with the QR solver, as saved state can have extreme values and near-duplicate units.
    """
    weight_rows = read_table(spark, data_dir, "network_weights")
    runs = load_catalogue(_stopped_networks(spark, data_dir), weight_rows)
    return {name: run.with_settings(solver="qr") for name, run in runs.items()}


def stopped_settings(spark: SparkSession, data_dir: str) -> dict[str, Settings]:
    """Load the settings of the :func:`stopped_runs` without reading their weights."""
    settings_by_name = load_settings(_stopped_networks(spark, data_dir))
    return {
        name: replace(settings, solver="qr")
        for name, settings in settings_by_name.items()
    }


def epoch_network(spark: SparkSession, data_dir: str, epoch: int) -> Network:
    """Load the network saved after the given epoch."""
    return _build_image_network(
        _load_weights_for_key(
            read_table(spark, data_dir, "epoch_weights"), "epoch", epoch
        )
    )


def epoch_networks(spark: SparkSession, data_dir: str) -> Iterator[dict[int, Network]]:
    """Yield the saved networks in ascending epoch order, in batches small enough to broadcast."""
    for batch in load_weights_in_batches(
        read_table(spark, data_dir, "epoch_weights"), "epoch"
    ):
        yield {epoch: _build_image_network(weights) for epoch, weights in batch.items()}


def _stopped_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    with_state = (
        read_table(spark, data_dir, "sample_states").select("network").distinct()
    )
    return read_table(spark, data_dir, "networks").join(with_state, "network", "semi")


def _load_weights_for_key(weight_rows: DataFrame, key: str, value: object) -> Matrices:
    weights = load_weights(weight_rows.filter(col(key) == value), key)
    if value not in weights:
        raise ValueError(f"no weights for {key} {value}")
    return weights[value]


def _build_image_network(weights: Matrices) -> Network:
    return validate_network_shape(IMAGES, Network(weights, "relu", MAX_PIXEL_VALUE))
