"""Training state and progress of a single network."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from gradfree.network import Network
from gradfree.settings import Settings


@dataclass(frozen=True)
class Run:
    """A run's settings, current weights and progress counters, excluding per-sample state."""

    settings: Settings
    network: Network
    best_loss: float
    warmups_done: int = 0
    epochs_done: int = 0
    stale_epochs: int = 0
    best_epoch: int | None = None
    stopped: bool = False

    def __post_init__(self) -> None:
        for name in ("layers", "activation", "input_divisor"):
            expected = getattr(self.settings, name)
            actual = getattr(self.network, name)
            if expected != actual:
                raise ValueError(
                    f"the settings have {name} {expected}, but the weights {actual}"
                )

    @classmethod
    def start(cls, settings: Settings, network: Network | None = None) -> Run:
        """Create a new run, with zero weights unless ``network`` is provided."""
        if network is None:
            zeros = tuple(
                np.zeros((n_out, n_in)) for n_in, n_out in pairwise(settings.layers)
            )
            network = Network(zeros, settings.activation, settings.input_divisor)
        return cls(settings, network, settings.initial_best_loss)

    def with_settings(self, **overrides) -> Run:
        """Return a copy with the given settings overridden, preserving weights and progress."""
        return replace(self, settings=replace(self.settings, **overrides))

    @property
    def sums_bytes(self) -> int:
        """Size in bytes of the run's least-squares sums, also an upper bound for its weights."""
        shapes = pairwise(self.settings.layers)
        if self.settings.solver == "qr":
            return 8 * sum((n_in + n_out) ** 2 for n_in, n_out in shapes)
        return 8 * sum(n_in * (n_in + n_out) for n_in, n_out in shapes)

    @property
    def warming_up(self) -> bool:
        """Whether the next sweep is a warm-up sweep."""
        return self.warmups_done < self.settings.warmup_sweeps

    @property
    def sweeps_left(self) -> int:
        """Number of sweeps remaining, unless a later epoch triggers early stopping."""
        if self.stopped:
            return 0
        warmups_left = max(self.settings.warmup_sweeps - self.warmups_done, 0)
        return warmups_left + max(self.settings.max_epochs - self.epochs_done, 0)

    @property
    def evaluates(self) -> bool:
        """Whether the next sweep must compute loss and accuracy."""
        eval_every_epoch = (
            self.settings.report_every_epoch or self.settings.patience is not None
        )
        return not self.warming_up and (eval_every_epoch or self.sweeps_left == 1)

    def after_sweep(self, validation_loss: float | None) -> Run:
        """Return the run advanced by one sweep.

        Only a strictly lower loss is an improvement. A missing loss leaves the best loss and
        ``stale_epochs`` unchanged.
        """
        if self.warming_up:
            return replace(self, warmups_done=self.warmups_done + 1)
        epoch = self.epochs_done + 1
        patience = self.settings.patience
        if validation_loss is not None and validation_loss < self.best_loss:
            updates = {
                "best_loss": validation_loss,
                "best_epoch": epoch,
                "stale_epochs": 0,
            }
            return replace(self, epochs_done=epoch, **updates)
        stale_epochs = self.stale_epochs + (validation_loss is not None)
        stopped = patience is not None and stale_epochs > patience
        return replace(
            self, epochs_done=epoch, stale_epochs=stale_epochs, stopped=stopped
        )
