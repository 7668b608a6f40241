"""Test reports on small tables against hand-computed results."""

from tablelab.operators.contingency import compute_associations
from tablelab.plans import car_models, profile_reports, scores
from tests.odd_tables import write_tables
from tests.support import assert_same_rows


def test_calibration(spark, tmp_path):
    cases = [
        (0.0, 0),
        (0.05, 1),
        (0.1, 0),
        (0.9, 1),
        (1.0, 1),
        (0.95, 0),
        (1.5, 1),
        (None, 1),
    ]
    rows = [
        {"classifier_name": "a", "score": score, "outcome": label}
        for score, label in cases
    ]
    actual = scores.score_calibration(
        spark, write_tables(tmp_path, {"classifier_scores": rows})
    )
    assert_same_rows(
        actual,
        [("a", 0, 2, 0.025, 0.5), ("a", 1, 1, 0.1, 0.0), ("a", 9, 3, 0.95, 2 / 3)],
    )


def test_association(table):
    # The contingency table of a and b is [[3, 1], [1, 3]], so every cell differs by 1 from the
    # expected count of 2. Column c is a copy of b.
    rows = [("p", "x")] * 3 + [("p", "y"), ("q", "x")] + [("q", "y")] * 3
    df = table("a string, b string", rows).selectExpr("*", "b AS c")
    assert_same_rows(
        compute_associations(df, ["a", "b", "c"]),
        [
            ("a", "b", 2, 2, 2.0, 0.25),
            ("a", "c", 2, 2, 2.0, 0.25),
            ("b", "c", 2, 2, 8.0, 1.0),
        ],
    )


def test_missing_values(spark, tmp_path):
    raw_values = [None, "-1", "missing", "", "60k", " 7e1 "]
    rows = [
        {"age": 30, "income": text, "height": text, "essay0": text}
        for text in raw_values
    ]
    tables = write_tables(tmp_path, {"member_profiles": rows})
    report = profile_reports.profiles_missing_value_report(spark, tables)
    assert_same_rows(
        report.where("column_name IN ('age', 'income', 'height', 'essay0', 'sex')"),
        [
            ("age", 0, 0, 0, 6),
            ("income", 1, 2, 2, 1),
            ("height", 1, 1, 2, 2),
            ("essay0", 1, 1, 0, 4),
            ("sex", 6, 0, 0, 0),
        ],
    )


def test_mpg_regression_by_model(spark, tmp_path):
    points = {
        "rising": [(1, 1), (2, 3), (3, 2), (4, None)],
        "level": [(1, 5), (2, 5)],
        "upright": [(1, 1), (1, 2)],
    }
    rows = [
        {"model_name": name, "hp": hp, "mpg": mpg}
        for name in points
        for hp, mpg in points[name]
    ]
    assert_same_rows(
        car_models.mpg_regression_by_model(
            spark, write_tables(tmp_path, {"cars": rows})
        ),
        [
            ("rising", 3, 1.0, 0.5, 0.25),
            ("level", 2, 5.0, 0.0, None),
            ("upright", 2, None, None, None),
        ],
    )
