"""Reference implementation of training: dense matrices, layer by layer, a direct pseudo-inverse.

It shares no code or optimizations with the library.
"""

from dataclasses import dataclass

import numpy as np

from tests.support import read_rows


def relu(values):
    return values.clip(min=0)


def logistic(values):
    return (1 + np.tanh(values / 2)) / 2


def least_squares(inputs, outputs):
    return np.linalg.lstsq(inputs, outputs, rcond=1e-6)[0].T


@dataclass
class DenseModel:
    x: np.ndarray
    y: np.ndarray
    z: list
    multiplier: np.ndarray
    weights: list | None = None
    beta: float = 5.0
    gamma: float = 5.0
    h: object = relu
    residual: float | None = None

    def __post_init__(self):
        if self.weights is None:
            pairs = zip(self.z, [self.x, *self.z])
            self.weights = [
                np.zeros((outputs.shape[1], inputs.shape[1]))
                for outputs, inputs in pairs
            ]

    def activations(self, layer):
        next_weights = self.weights[layer + 1]
        sqrt_beta = self.beta**0.5
        sqrt_gamma = self.gamma**0.5
        design_matrix = np.vstack(
            [sqrt_beta * next_weights, sqrt_gamma * np.eye(next_weights.shape[1])]
        )
        targets = np.hstack(
            [sqrt_beta * self.z[layer + 1], sqrt_gamma * self.h(self.z[layer])]
        )
        return np.linalg.lstsq(design_matrix, targets.T)[0].T

    def sweep(self, multiplier_rule="replace"):
        """Run one sweep. Pass None as ``multiplier_rule`` for a warm-up sweep."""
        beta = self.beta
        gamma = self.gamma
        inputs = self.x
        for layer in range(len(self.z)):
            self.weights[layer] = least_squares(inputs, self.z[layer])
            m = inputs @ self.weights[layer].T
            if layer < len(self.z) - 1:
                inputs = self.activations(layer)
                candidates = np.stack(
                    [relu((gamma * inputs + beta * m) / (gamma + beta)), -relu(-m)]
                )
                costs = (
                    gamma * (inputs - self.h(candidates)) ** 2
                    + beta * (candidates - m) ** 2
                )
                self.z[layer] = np.choose(costs.argmin(axis=0), candidates)
        self.z[-1] = (self.y - self.multiplier + beta * m) / (1 + beta)
        self.residual = np.sqrt(np.mean((self.z[-1] - m) ** 2))
        if multiplier_rule:
            base_multiplier = self.multiplier if multiplier_rule == "accumulate" else 0
            self.multiplier = base_multiplier + beta * (self.z[-1] - m)

    def forward(self, x):
        layers = [x @ self.weights[0].T]
        for weights in self.weights[1:]:
            layers.append(self.h(layers[-1]) @ weights.T)
        return layers

    def figures(self, x, y):
        scores = self.forward(x)[-1]
        return {
            "n": len(x),
            "loss": float(np.mean((scores - y) ** 2)),
            "accuracy": float(np.mean(scores.argmax(axis=1) == y.argmax(axis=1))),
        }


def column(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


def entries(matrix, **keys):
    return [
        keys | {"out_idx": out_idx, "in_idx": in_idx, "weight": float(weight)}
        for (out_idx, in_idx), weight in np.ndenumerate(matrix)
    ]


def distinct(rows):
    return list({row["sample_id"]: row for row in rows}.values())


def units_to_matrices(units):
    units = sorted(units, key=lambda unit: unit["out_idx"])
    return [
        column([unit for unit in units if unit["layer"] == n], "weights")
        for n in (1, 2, 3)
    ]


def load_saved_weights(data_dir, network):
    units = read_rows(data_dir, "network_weights")
    return units_to_matrices(unit for unit in units if unit["network"] == network)


def load_stopped_networks(data_dir):
    """Yield each stopped network's row, deduplicated state rows and a model built from them."""
    states = read_rows(data_dir, "sample_states")
    for network in read_rows(data_dir, "networks"):
        if rows := distinct(
            row for row in states if row["network"] == network["network"]
        ):
            model = DenseModel(
                x=column(rows, "features"),
                y=column(rows, "target"),
                z=[column(rows, name) for name in ("z1", "z2", "z3")],
                multiplier=column(rows, "multiplier"),
                weights=load_saved_weights(data_dir, network["network"]),
                beta=network["beta"],
                gamma=network["gamma"],
                h=relu if network["h_function"] == 1 else logistic,
            )
            yield network, rows, model


def load_image_splits(data_dir):
    """Return the inputs and targets of the valid images, keyed by split."""
    rows = distinct(read_rows(data_dir, "digit_images"))
    valid_rows = [
        row
        for row in rows
        if len(row["pixels"] or []) == 784 and row["label"] in range(10)
    ]
    splits = {}
    for split in {row["split"] for row in valid_rows}:
        split_rows = [row for row in valid_rows if row["split"] == split]
        labels = [row["label"] for row in split_rows]
        splits[split] = column(split_rows, "pixels") / 255, np.eye(10)[labels]
    return splits


def has_valid_features(row):
    features = np.array(row["features"] or [], float)
    return len(features) == 16 and np.isfinite(features).all()


def is_sound(row):
    target = row["target"] or []
    return has_valid_features(row) and (
        len(target),
        target.count(0),
        target.count(1),
    ) == (10, 9, 1)


def load_pen_splits(data_dir):
    """Return the valid pen vector rows, keyed by split."""
    split_names = ["train"] * 11 + ["validation", "test", "test"]
    splits = {}
    for row in filter(is_sound, distinct(read_rows(data_dir, "pen_vectors"))):
        splits.setdefault(split_names[row["sample_id"] % 14], []).append(row)
    return splits


def load_first_valid_deliveries(data_dir):
    valid_rows = filter(is_sound, read_rows(data_dir, "pen_deliveries"))
    return distinct(sorted(valid_rows, key=lambda row: -row["delivery_no"]))


def get_features_and_targets(rows):
    return column(rows, "features"), column(rows, "target")
