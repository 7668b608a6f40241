"""Tests for the scans and shuffles in physical plans, which determine job cost on large tables."""

import re

import pytest

from tablelab.plans.catalog import JOBS
from tests.support import final_plan


@pytest.fixture
def plan_of(spark, awkward):
    return lambda name: final_plan(JOBS[name](spark, awkward))


def scanned_columns(plan):
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in scans]


@pytest.mark.parametrize(
    "name, columns",
    [
        ("religion_not_working_rates", {"job", "religion"}),
        ("mpg_weight_raster", {"mpg", "wt"}),
        ("mpg_quartiles_by_model", {"model_name", "mpg"}),
        ("score_auc", {"classifier_name", "outcome", "score"}),
        ("fold_scaling_parameters", {"profile_id", "age"}),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    scans = scanned_columns(plan_of(name))
    assert scans
    assert all(scan == columns for scan in scans)


@pytest.mark.parametrize(
    "name",
    [
        "profiles_csv_ingest",
        "profiles_split_and_folds",
        "cars_unpivot",
        "car_designs_scoring",
        "formula_design_matrix",
        "essay_term_counts",
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search(r" Exchange |EvalPython|InPandas|InArrow", plan_of(name))


def test_each_text_is_tokenized_once(plan_of):
    assert plan_of("essay_frequent_terms_approx").count("regexp_extract_all") == 1


def test_approximate_roc_does_not_shuffle_by_score(plan_of):
    assert not re.search(
        r"hashpartitioning\([^\n]*(score|_falling)#", plan_of("score_roc_thinned")
    )
