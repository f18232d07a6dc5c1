"""A training sweep that requires only one aggregation over the samples.

A naive sweep updates weights, activations and pre-activations layer by layer, with a barrier at
each refit. However, the new activations depend only on old values, and no refit reads a new
pre-activation. Alternating between two phases therefore gives the same result:

* :class:`SamplePass` runs in tasks. It updates each sample's pre-activations and multiplier,
  evaluates it, computes the next sweep's activations and accumulates the sums for all layers.
* :class:`RunProgress` fits new weights from the merged sums, whose size depends only on the layer
  widths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from gradfree.digits import TRAIN, VALIDATION
from gradfree.functions.batches import one_hot_rows, slices, to_matrix
from gradfree.functions.moments import InputBasis, MomentAccumulator
from gradfree.functions.updates import (
    ActivationUpdate,
    hidden_update,
    multiplier_step,
    newton_hidden_update,
    output_update,
)
from gradfree.run import Run
from gradfree.training.blocks import Block, block_rows, downcast_lossless
from gradfree.training.starts import StateInitializer

_SCORES_PREFIX = "scores:"
_REPORTED_TERMS = (_SCORES_PREFIX, "residual")


class SamplePass:
    """Processes one partition of a run's samples and accumulates its partial sums.

    With ``is_redone``, the pass recomputes the same block updates without accumulating sums.
    """

    def __init__(self, run: Run, is_redone: bool = False):
        self.totals = MomentAccumulator()
        self._run = run
        self._is_redone = is_redone
        settings = run.settings
        self._activation_updates = [
            ActivationUpdate(
                weights, settings.beta, settings.gamma, settings.activation
            )
            for weights in run.network.weights[1:]
        ]

    def enter(
        self, run_name: str, split: str, rows: pa.RecordBatch, start: StateInitializer
    ) -> Iterator[Block]:
        """Stack sample rows into blocks initialized for the first sweep."""
        layers = self._run.settings.layers
        for row_slice in slices(rows.num_rows, block_rows(layers)):
            chunk = rows[row_slice]
            if "target" in chunk.schema.names:
                targets = downcast_lossless(to_matrix(chunk["target"], layers[-1]))
            else:
                targets = one_hot_rows(
                    chunk["label"].to_numpy(zero_copy_only=False), layers[-1]
                )
            features = downcast_lossless(to_matrix(chunk["features"], layers[0]))
            block = Block(
                run_name, split, chunk["sample_id"].to_numpy(), features, targets
            )
            if not self._run.warming_up:
                self._evaluate(block, self._run.network.scores(features))
            if split == TRAIN:
                inputs = self._run.network.inputs(features)
                pre_activations, multiplier = start(self._run, chunk)
                activations = self._look_ahead(inputs, pre_activations, entering=True)
                block = replace(block, multiplier=multiplier, activations=activations)
            yield block

    def advance(self, block: Block, keep_pre_activations: bool = False) -> Block:
        """Complete the current sweep with the run's weights and prepare the block for the next."""
        run, settings = self._run, self._run.settings
        should_evaluate = run.evaluates and not self._is_redone
        if block.split != TRAIN and not should_evaluate:
            return block
        inputs = run.network.inputs(block.features)
        projections = [
            layer_input @ weights.T
            for layer_input, weights in zip(
                [inputs, *block.activations], run.network.weights
            )
        ]
        if should_evaluate:
            self._evaluate(block, run.network.propagate(projections[0])[-1])
        if block.split != TRAIN:
            return block

        pre_activations = list(map(self._hidden, block.activations, projections))
        outputs = output_update(
            block.targets, block.multiplier, projections[-1], settings.beta
        )
        pre_activations.append(outputs)
        return replace(
            block,
            multiplier=self._next_multiplier(
                block.multiplier, outputs, projections[-1]
            ),
            activations=self._look_ahead(inputs, pre_activations),
            pre_activations=pre_activations if keep_pre_activations else (),
        )

    def evaluate(self, block: Block) -> None:
        """Evaluate the run's weights without updating state, as needed after the final refit."""
        self._evaluate(block, self._run.network.scores(block.features))

    def _hidden(self, activations: np.ndarray, projection: np.ndarray) -> np.ndarray:
        settings = self._run.settings
        penalties = settings.beta, settings.gamma
        if settings.hidden_rule == "newton":
            return newton_hidden_update(activations, projection, *penalties)
        return hidden_update(activations, projection, *penalties, settings.activation)

    def _next_multiplier(
        self, multiplier: np.ndarray, outputs: np.ndarray, projection: np.ndarray
    ) -> np.ndarray:
        if self._run.warming_up:
            return multiplier
        settings = self._run.settings
        if not self._is_redone:
            self.totals.add("residual", [np.square(outputs - projection).sum()])
        step = multiplier_step(outputs, projection, settings.beta)
        return multiplier + step if settings.multiplier_rule == "accumulate" else step

    def _look_ahead(
        self,
        inputs: np.ndarray,
        pre_activations: list[np.ndarray],
        entering: bool = False,
    ) -> list[np.ndarray]:
        solver = self._run.settings.solver
        activations = [
            update(pre_activations[layer], pre_activations[layer + 1])
            for layer, update in enumerate(self._activation_updates)
        ]
        if self._is_redone:
            return activations
        for layer, (layer_input, layer_target) in enumerate(
            zip([inputs, *activations], pre_activations), 1
        ):
            if layer == 1 and solver == "normal" and not entering:
                # The inputs never change, so their Gram matrix (the largest) is computed only once.
                self.totals.add("cross:1", layer_target.T @ layer_input)
            else:
                self.totals.add_samples(layer_input, layer_target, solver, layer)
        return activations

    def _evaluate(self, block: Block, scores: np.ndarray) -> None:
        squared_error = np.square(scores - block.targets).sum()
        n_correct = np.count_nonzero(
            scores.argmax(axis=1) == block.targets.argmax(axis=1)
        )
        self.totals.add(
            _SCORES_PREFIX + block.split, [len(scores), squared_error, n_correct]
        )


class EpochReport(NamedTuple):
    """A run's metrics on one split after an epoch, with its early-stopping counters.

    ``residual`` is the root mean square violation of the output constraint (training split only).
    """

    run: str
    epoch: int
    split: str
    n: int
    loss: float
    accuracy: float
    residual: float | None
    stale_epochs: int
    best_epoch: int | None


class Memory(Protocol):
    """A source of additional moment sums to merge with those of a run's samples."""

    sums: MomentAccumulator

    def advance(self, run: Run) -> None:
        """Complete the current sweep with the run's weights and refresh ``sums``."""


class RunProgress:
    """Tracks a run between passes, fitting the next weights from the previous pass's sums.

    ``memory`` represents samples that are not reprocessed. Its sums are included in every refit,
    and it is updated with the new weights after each sweep. ``start_reports`` holds the metrics
    for the run's initial weights, and is empty if the run still needs warm-up.
    """

    def __init__(
        self,
        name: str,
        run: Run,
        initial_sums: MomentAccumulator,
        memory: Memory | None = None,
    ):
        self.name = name
        self.run = run
        self.start_reports = self._reports(initial_sums)
        self._sums = MomentAccumulator(initial_sums)
        self._memory = memory
        gram = self._moments().get("gram:1")
        self._input_basis = None if gram is None else InputBasis.of(gram)

    def refit(self) -> Run:
        """Fit the weights for the next sweep. They are zero if there are no training samples."""
        moments, weights = self._moments(), []
        for layer, old_weights in enumerate(self.run.network.weights, start=1):
            if not moments:
                weights.append(np.zeros_like(old_weights))
            elif layer == 1 and self._input_basis:
                weights.append(self._input_basis.fit(moments["cross:1"]))
            else:
                weights.append(moments.fit(old_weights.shape[1], layer))
        self.run = replace(
            self.run, network=replace(self.run.network, weights=tuple(weights))
        )
        return self.run

    def record(self, sums: MomentAccumulator) -> list[EpochReport]:
        """Record a completed sweep and return a report for each evaluated split."""
        self._sums.update(sums)
        if self._memory:
            self._memory.advance(self.run)
        losses = {report.split: report.loss for report in self._reports(sums)}
        self.run = self.run.after_sweep(losses.get(VALIDATION))
        return self._reports(sums)

    def _moments(self) -> MomentAccumulator:
        sums = self._sums.merged(self._memory.sums) if self._memory else self._sums
        return MomentAccumulator(
            item for item in sums.items() if not item[0].startswith(_REPORTED_TERMS)
        )

    def _reports(self, sums: MomentAccumulator) -> list[EpochReport]:
        run, reports = self.run, []
        for term in sorted(term for term in sums if term.startswith(_SCORES_PREFIX)):
            split, (n, squared_error, n_correct) = (
                term.removeprefix(_SCORES_PREFIX),
                sums[term],
            )
            n_values = n * run.settings.layers[-1]
            has_residual = split == TRAIN and "residual" in sums
            report = EpochReport(
                run=self.name,
                epoch=run.epochs_done,
                split=split,
                n=int(n),
                loss=float(squared_error / n_values),
                accuracy=float(n_correct / n),
                residual=(
                    math.sqrt(sums["residual"][0] / n_values) if has_residual else None
                ),
                stale_epochs=run.stale_epochs,
                best_epoch=run.best_epoch,
            )
            reports.append(report)
        return reports
