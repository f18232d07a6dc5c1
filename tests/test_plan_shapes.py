"""Tests for physical plan properties that affect job scalability."""

import re

import pytest

from gradfree.plans import evaluation, linear, preparation, runs, scoring
from gradfree.session import sibling_session
from gradfree.sources.tables import read_table, spread
from gradfree.training.lineage import StateLineage
from tests.support import (
    WEIGHT_TABLES,
    copy_tables,
    get_physical_plan,
    read_rows,
    write_table,
)


@pytest.fixture(scope="module")
def many_files(spark, small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many")
    images = read_rows(small_tables, "digit_images")
    copy_tables(small_tables, data_dir, [*WEIGHT_TABLES, "epoch_logs", "training_runs"])
    for part in range(8):
        write_table(data_dir, "digit_images", images[part::8])
    return str(data_dir)


def get_shuffle_schemas(df):
    """Return the (column name, type) pairs for each distinct shuffle in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    schemas = {}
    while stack:
        node = stack.pop()
        stack += [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "Exchange":
            fields = node.schema().fields()
            schemas[node.semanticHash()] = [
                (f.name(), f.dataType().simpleString()) for f in fields
            ]
    return list(schemas.values())


def get_shuffled_types(df):
    return [data_type for schema in get_shuffle_schemas(df) for _, data_type in schema]


@pytest.fixture
def without_broadcasts(spark):
    return sibling_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_spread_repartitions_only_scans_with_few_splits(
    spark, small_tables, many_files
):
    assert "Exchange" in get_physical_plan(
        spread(read_table(spark, small_tables, "digit_images"))
    )
    assert "Exchange" not in get_physical_plan(
        spread(read_table(spark, many_files, "digit_images"))
    )


@pytest.mark.parametrize(
    "job",
    [
        evaluation.evaluate_splits,
        evaluation.prediction_churn,
        evaluation.compare_networks,
        evaluation.confusion_matrix,
        evaluation.accuracy_by_writer,
        evaluation.worst_samples,
        evaluation.reject_curve,
        scoring.ensemble_scores,
        linear.refit_output_layer,
    ],
)
def test_pixels_are_read_once_scored_once_and_never_shuffled(spark, many_files, job):
    result_df = job(spark, many_files)
    plan = get_physical_plan(result_df)
    assert plan.count("FileScan") == 1
    assert plan.count("ArrowEvalPython") <= 1
    assert "array<smallint>" not in get_shuffled_types(result_df)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan)


def test_filters_and_projections_are_pushed_down(spark, many_files):
    assert "EqualTo(split,train)" in get_formatted_plan(
        linear.pixel_profile(spark, many_files)
    )
    assert "EqualTo(split,test)" in get_formatted_plan(
        evaluation.compare_networks(spark, many_files)
    )
    assert "pixels" not in get_formatted_plan(
        preparation.one_hot_targets(spark, many_files)
    )


@pytest.mark.parametrize("job", [evaluation.worst_samples, runs.run_leaderboard])
def test_top_n_applies_partial_limit_before_shuffle(spark, many_files, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(job(spark, many_files))
    )


def test_sketch_shuffles_pixels_once(spark, many_files):
    weights_df = linear.approx_weight_update(spark, many_files)
    assert get_shuffled_types(weights_df).count("array<smallint>") == 1


def test_early_stopping_avoids_shuffling_whole_run_to_one_partition(
    without_broadcasts, many_files
):
    result_df = runs.replay_early_stopping(without_broadcasts, many_files)
    epoch_schemas = [
        schema
        for schema in map(dict, get_shuffle_schemas(result_df))
        if "epoch" in schema
    ]
    assert sorted("stretch" in schema for schema in epoch_schemas) == [False, True]


def get_formatted_plan(df):
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")
