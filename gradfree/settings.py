"""Training settings and settings file parsing."""

from __future__ import annotations

import configparser
import math
from dataclasses import dataclass

from gradfree.functions.moments import SOLVERS
from gradfree.functions.updates import ACTIVATIONS

HIDDEN_RULES = ("candidates", "newton")
MULTIPLIER_RULES = ("replace", "accumulate")

DEFAULT_BEST_LOSS = 9999.0
DEFAULT_PATIENCE = 5
DEFAULT_MAX_EPOCHS = 20
DEFAULT_SEED = 42

# Activation code for ReLU in tables and settings files. Any other code means sigmoid.
RELU_CODE = 1


def activation_name(code: int) -> str:
    """Return the activation name for an ``h_function`` code."""
    return "relu" if code == RELU_CODE else "sigmoid"


@dataclass(frozen=True)
class Settings:
    """Training hyperparameters, validated on construction.

    Attributes:
        layers: Layer widths from input to output, including at least one hidden layer.
        activation: ``relu`` or ``sigmoid``.
        beta: Penalty on the residual between a layer's pre-activations and its weighted input.
        gamma: Penalty on the residual between activations and activated pre-activations.
        warmup_sweeps: Sweeps before the first epoch, with the multiplier frozen and no evaluation.
        max_epochs: Maximum number of epochs.
        patience: Stop early after more than this many consecutive epochs without improvement in
            validation loss. ``None`` disables early stopping.
        initial_best_loss: Baseline validation loss that the first epoch must improve on.
        hidden_rule: Update rule for hidden pre-activations. ``candidates`` picks the lower-cost of
            two candidates and is exact for ReLU; ``newton`` steps train a sigmoid much better.
        multiplier_rule: Whether an epoch's output residual replaces the Lagrange multiplier
            (``replace``) or is added to it, as in the textbook method (``accumulate``).
        multiplier_start: Initial multiplier value for random initialization.
        solver: ``normal`` equations, or the slower ``qr``, which stays accurate when a layer's
            inputs are nearly collinear.
        input_divisor: Divisor used to scale features; 255 for grayscale pixels.
        seed: Seed for random initialization, combined with each sample's ID.
        report_every_epoch: If false, a run without early stopping evaluates only its last epoch.
    """

    layers: tuple[int, ...]
    activation: str = "relu"
    beta: float = 5.0
    gamma: float = 5.0
    warmup_sweeps: int = 10
    max_epochs: int = DEFAULT_MAX_EPOCHS
    patience: int | None = None
    initial_best_loss: float = DEFAULT_BEST_LOSS
    hidden_rule: str = "candidates"
    multiplier_rule: str = "replace"
    multiplier_start: float = 1.0
    solver: str = "normal"
    input_divisor: float = 1.0
    seed: int = DEFAULT_SEED
    report_every_epoch: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "layers", tuple(self.layers))
        checks = {
            "layers must be three or more positive widths": (
                len(self.layers) >= 3 and min(self.layers) > 0
            ),
            f"activation must be one of {ACTIVATIONS}": self.activation in ACTIVATIONS,
            "beta must be finite and above 0": 0 < self.beta < math.inf,
            "gamma must be finite and above 0": 0 < self.gamma < math.inf,
            "warmup_sweeps must not be negative": self.warmup_sweeps >= 0,
            "max_epochs must not be negative": self.max_epochs >= 0,
            "patience must not be negative": self.patience is None
            or self.patience >= 0,
            "initial_best_loss must be a number": not math.isnan(
                self.initial_best_loss
            ),
            f"hidden_rule must be one of {HIDDEN_RULES}": self.hidden_rule
            in HIDDEN_RULES,
            "newton steps need the sigmoid": (
                self.hidden_rule != "newton" or self.activation == "sigmoid"
            ),
            f"multiplier_rule must be one of {MULTIPLIER_RULES}": (
                self.multiplier_rule in MULTIPLIER_RULES
            ),
            "multiplier_start must be finite": math.isfinite(self.multiplier_start),
            f"solver must be one of {SOLVERS}": self.solver in SOLVERS,
            "input_divisor must be finite and above 0": 0
            < self.input_divisor
            < math.inf,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))


# Settings file keys mapped to their type converters.
_REQUIRED_KEYS = {
    "n_inputs": int,
    "n_hidden": lambda text: [int(width) for width in text.split(",")],
    "n_outputs": int,
    "h_function": int,
    "beta": float,
    "gamma": float,
    "warmup_epochs": int,
    "max_epochs": int,
    "initial_best_loss": float,
    "patience": int,
}
_OPTIONAL_KEYS = {
    "partitions": int,
    "seed": int,
    "hidden_rule": str,
    "multiplier_rule": str,
    "multiplier_start": float,
    "solver": str,
}

# Aliases and ignored keys for compatibility with existing properties files. The ignored keys are
# unnecessary: the sample count comes from the data, and curves are written to the output directory.
_KEY_ALIASES = {
    "epochs_training": "max_epochs",
    "epochs_warning": "warmup_epochs",
    "best_loss": "initial_best_loss",
    "calls_to_stop": "patience",
}
_IGNORED_KEYS = ("n_train_batches", "plots_save_here")


def parse_settings(text: str) -> tuple[Settings, int | None]:
    """Parse ``key = value`` lines into settings and an optional partition count.

    A single ``n_hidden`` means two hidden layers of that width; a list gives each layer's width.
    Raises ``ValueError`` for missing, unknown or invalid settings.
    """
    values = _parse_typed_values(text)
    if values["max_epochs"] < 1:
        raise ValueError("max_epochs must be at least 1")
    if values.get("partitions", 1) < 1:
        raise ValueError("partitions must be at least 1")
    hidden_widths = (
        values["n_hidden"] * 2 if len(values["n_hidden"]) == 1 else values["n_hidden"]
    )
    settings = Settings(
        layers=(values["n_inputs"], *hidden_widths, values["n_outputs"]),
        activation=activation_name(values["h_function"]),
        beta=values["beta"],
        gamma=values["gamma"],
        warmup_sweeps=values["warmup_epochs"],
        max_epochs=values["max_epochs"],
        patience=values["patience"],
        initial_best_loss=values["initial_best_loss"],
        **{
            key: values[key]
            for key in _OPTIONAL_KEYS
            if key in values and key != "partitions"
        },
    )
    return settings, values.get("partitions")


def _parse_typed_values(text: str) -> dict:
    parser = configparser.ConfigParser(interpolation=None)
    parser.optionxform = lambda key: _KEY_ALIASES.get(key.lower(), key.lower())
    try:
        parser.read_string(f"[settings]\n{text}")
    except configparser.Error as error:
        raise ValueError(f"unreadable settings: {error}") from error
    options = {
        key: value
        for key, value in parser["settings"].items()
        if key not in _IGNORED_KEYS
    }

    converters = _REQUIRED_KEYS | _OPTIONAL_KEYS
    if missing := [key for key in _REQUIRED_KEYS if key not in options]:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    if unknown := [key for key in options if key not in converters]:
        raise ValueError(f"unknown settings: {', '.join(unknown)}")
    values = {}
    for key, value in options.items():
        try:
            values[key] = converters[key](value)
        except ValueError as error:
            raise ValueError(f"{key} cannot be {value!r}") from error
    return values
