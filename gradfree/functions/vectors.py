"""Column expressions over array columns. All of them run in the JVM."""

from __future__ import annotations

from functools import reduce
from math import inf, nan
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    concat,
    exp,
    forall,
    get,
    isnan,
    lit,
    size,
    sort_array,
    transform,
    when,
    zip_with,
)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def all_finite(vector: Column) -> Column:
    """Check that every element is a finite number."""
    # Unlike ``forall``, ``array_contains`` supports codegen. It returns null if there is no match
    # and the array contains a null.
    non_finite_checks = [
        array_contains(vector, lit(value).cast("float")) for value in (nan, inf, -inf)
    ]
    return when(vector.isNotNull(), reduce(or_, non_finite_checks).eqNullSafe(False))


def has_width(vector: Column, width: int) -> Column:
    """Check that the vector has exactly ``width`` elements. A null vector gives false, not null."""
    return vector.isNotNull() & (size(vector) == width)


def is_class(label: Column, n_classes: int) -> Column:
    """Check that the label is between 0 and ``n_classes - 1``. A null label gives false."""
    return label.isNotNull() & label.between(0, n_classes - 1)


def one_hot(label: Column, n_classes: int) -> Column:
    """One-hot encode the label. An invalid label gives null rather than an all-zero vector."""
    zeros_before = array_repeat(lit(0.0), label.cast("int"))
    zeros_after = array_repeat(lit(0.0), n_classes - 1 - label.cast("int"))
    target = concat(zeros_before, array(lit(1.0)), zeros_after)
    return when(is_class(label, n_classes), target)


def is_one_hot(target: Column, n_classes: int) -> Column:
    """Check that the target consists of a single 1 and ``n_classes - 1`` zeros."""
    return has_width(target, n_classes) & (array_remove(target, 0.0) == array(lit(1.0)))


def relu(vector: Column) -> Column:
    """Apply ``max(0, v)`` element-wise."""
    return transform(vector, lambda value: when(value <= 0, 0.0).otherwise(value))


def sigmoid(vector: Column) -> Column:
    """Apply the logistic function element-wise. The result is exactly 0 if ``exp`` overflows."""
    return transform(vector, lambda value: 1 / (1 + exp(-value)))


def predict_class(scores: Column) -> Column:
    """Return the 0-based argmax of the scores, breaking ties by lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def has_valid_scores(scores: Column) -> Column:
    """Check that the argmax is defined: the vector is non-empty and contains no null or NaN."""
    return (size(scores) > 0) & forall(scores, lambda v: v.isNotNull() & ~isnan(v))


def has_tied_max(scores: Column) -> Column:
    """Check whether multiple elements are tied for the maximum."""
    return size(scores) - size(array_remove(scores, array_max(scores))) > 1


def margin(scores: Column) -> Column:
    """Return the difference between the top two scores."""
    sorted_scores = sort_array(scores, asc=False)
    return get(sorted_scores, 0) - get(sorted_scores, 1)


def mse_loss(scores: Column, target: Column) -> Column:
    """Compute the per-sample mean squared error between the scores and the target."""
    squared_errors = zip_with(
        scores, target, lambda y_pred, y_true: (y_pred - y_true) * (y_pred - y_true)
    )
    return aggregate(squared_errors, lit(0.0), lambda acc, x: acc + x) / size(scores)
