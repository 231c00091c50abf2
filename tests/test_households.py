"""Features per period and household, surveys matched to occupants, and changes between months."""

import datetime as dt

from pyspark.sql import functions as F

from gridlens.operators import features, households
from tests.fixtures import readings_df, series_rows

D = dt.date
PERIODS = "meter_id bigint, move_in date, move_out date"


def test_month_rows_equal_the_matrix_of_that_month_alone(spark):
    first = series_rows([None, 1, 2, 5, 1], start=dt.datetime(2024, 1, 31, 23, 15))  # ends in February
    rows = first + series_rows([3, None, 4] * 9, meter=2, start=dt.datetime(2024, 2, 3)) + first[:2]
    r = readings_df(spark, rows)
    got = {(x["meter_id"], x["month"]): x for x in features.feature_matrix_by_month(r).collect()}
    assert set(got) == {(1, D(2024, 1, 1)), (1, D(2024, 2, 1)), (2, D(2024, 2, 1))}
    for month in (1, 2):
        for want in features.build_feature_matrix(r.where(F.month("ts") == month)).collect():
            x = got[want["meter_id"], D(2024, month, 1)]
            assert all(x[c] == want[c] for c in features.FEATURE_COLUMNS)


def test_surveys_meet_the_readings_of_their_own_household(spark):
    occupancy = spark.createDataFrame(
        [
            (1, D(2023, 1, 1), D(2024, 1, 3)), (1, D(2024, 1, 3), None), (1, D(2024, 1, 3), None), (1, None, None),
            (2, D(2023, 1, 1), D(2024, 1, 3)), (2, D(2024, 1, 2), None),  # an overlap: the later household has 2 January
            (3, D(2023, 1, 1), None), (4, D(2023, 1, 1), D(2023, 6, 1)),
        ],
        PERIODS,
    )
    surveys = spark.createDataFrame(
        [
            (1, D(2023, 5, 1), "PV_Only"), (1, D(2023, 4, 1), "Baseline"), (1, D(2024, 5, 1), "EV_PV"), (1, D(2024, 5, 1), "EV_PV"),
            (2, D(2023, 5, 1), "HP_PV"), (2, None, "EV_PV"), (2, D(2024, 5, 1), None),
            (3, D(2023, 5, 1), "EV_PV"), (3, D(2023, 5, 1), "PV_Only"),  # contradictory
            (4, D(2024, 5, 1), "EV_PV"), (9, D(2024, 5, 1), "EV_PV"),  # nobody lives there
        ],
        "meter_id bigint, surveyed_on date, category_label string",
    )
    rows = [r for m in (1, 2, 3, 4, 9) for r in series_rows(range(1, 97 * 3), meter=m)]  # 1 to 3 January and a bit
    readings = readings_df(spark, rows)
    got = households.survey_matched_feature_matrix(readings, surveys, occupancy)
    assert got.columns == ["meter_id", "move_in", "surveyed_on", "label", *features.FEATURE_COLUMNS]
    found = {tuple(r)[:4]: r for r in got.collect()}
    assert set(found) == {
        (1, D(2023, 1, 1), D(2023, 5, 1), "PV_Only"), (1, D(2024, 1, 3), D(2024, 5, 1), "EV_PV"), (2, D(2023, 1, 1), D(2023, 5, 1), "HP_PV"),
    }
    own = readings.where("meter_id = 2 AND ts < timestamp_ntz'2024-01-02'")
    want = features.build_feature_matrix(own).first()
    assert all(found[2, D(2023, 1, 1), D(2023, 5, 1), "HP_PV"][c] == want[c] for c in features.FEATURE_COLUMNS)


def test_changes_of_class_apart_from_changes_of_occupant(spark):
    jan, feb, mar, apr = (D(2024, m, 1) for m in (1, 2, 3, 4))
    predictions = [
        (1, jan, "Baseline"), (1, feb, "EV_Only"), (1, mar, "EV_Only"),
        (2, jan, "Baseline"), (2, mar, "PV_Only"), (2, apr, "Baseline"),  # February is missing
        (3, jan, "Baseline"), (3, feb, "PV_Only"), (8, jan, "Baseline"), (8, feb, "PV_Only"),
    ]
    registry = [(1, "1000"), (2, "1000"), (3, "2000")]
    occupancy = [(1, D(2020, 1, 1), mar), (1, D(2020, 1, 1), mar), (2, mar, None), (3, D(2024, 1, 2), None), (3, None, None)]
    got = households.adoption_change_by_month(
        spark.createDataFrame(predictions, "meter_id bigint, month date, predicted_label string"),
        spark.createDataFrame(registry, "meter_id bigint, postcode string"),
        spark.createDataFrame(occupancy, PERIODS),
    )
    assert sorted(map(tuple, got.collect())) == [
        ("1000", feb, 1, 1, 1, 1), ("1000", mar, 1, 0, 0, 0), ("1000", apr, 1, 1, 1, 1), ("2000", feb, 1, 1, 0, 0),
    ]
