"""DuckDB reference queries for the jobs, run against views named after the input tables.

Each module corresponds to the job module of the same name. The queries share no code with the
jobs, and the tests compare their results.
"""

from gradfree.plans.sql import (
    evaluation,
    linear,
    preparation,
    runs,
    scoring,
    selection,
    steps,
    streams,
)

__all__ = [
    "evaluation",
    "linear",
    "preparation",
    "runs",
    "scoring",
    "selection",
    "steps",
    "streams",
]
