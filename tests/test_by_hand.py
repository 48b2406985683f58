"""Test queries against hand-computed results on synthetic tower and book data."""

import math

from lexmast.plans import towers, words
from tests import made_up
from tests.comparing import assert_rows_equal
from tests.made_up import NAN, make_timestamp

KM_PER_DEGREE = math.radians(6371)


def test_position_faults_handle_all_fault_types_tied_votes_and_clean_areas(
    spark, tmp_path
):
    valid_positions = [(50.1, 11.1), (50.2, 11.2), (50.3, 11.3)]
    faults = {
        (None, 11.0): "missing",
        (NAN, 11.0): "missing",
        (11.2, 50.2): "swapped",
        (999.0, 999.0): "impossible",
        (40.0, 11.0): "stray",
        (0.0, 0.0): "placeholder",
    }
    areas = {
        1: [*valid_positions, (51.5, 12.5), *faults],
        2: valid_positions,
        3: [(44.9, 1.7), (-20.0, -55.0)],
        **{area: [(44.9, 1 + area / 100), (0.0, 0.0)] for area in range(4, 13)},
    }
    area_positions = [
        (area, position) for area, positions in areas.items() for position in positions
    ]
    rows = [
        {"seq": seq, "mcc": 1, "net": 1, "area": area, "lat": lat, "lon": lon}
        for seq, (area, (lat, lon)) in enumerate(area_positions)
    ]
    faults_df = towers.tower_position_faults(
        spark, made_up.write_data_dir(tmp_path, towers=rows)
    )
    expected = [
        (seq, faults[position])
        for seq, (_, position) in enumerate(area_positions)
        if position in faults
    ]
    assert_rows_equal(faults_df["seq", "fault"], expected)


def test_position_jumps_are_measured_from_previous_valid_report(spark, tmp_path):
    fields = ("update_id", "cell", "lon", "updated")
    reports = [
        (9, 1, 0.0, make_timestamp(1)),
        (8, 1, 0.3, make_timestamp(2)),
        (7, 1, NAN, make_timestamp(3)),
        (6, 1, 1.3, make_timestamp(4)),
    ]
    reports += [
        (6, 1, 1.3, make_timestamp(4)),
        (5, 1, 90.0, None),
        (1, 2, 179.9, make_timestamp(1)),
        (2, 2, -179.9, make_timestamp(1)),
    ]
    reports += [(3, 2, -177.9, make_timestamp(1))]
    tower = {"radio": "GSM", "mcc": 1, "net": 1, "area": 1, "lat": 0.0}
    rows = [tower | dict(zip(fields, report)) for report in reports]
    jumps_df = towers.tower_position_jumps(
        spark, made_up.write_data_dir(tmp_path, tower_updates=rows)
    )
    assert_rows_equal(
        jumps_df["cell", "update_id", "previous_update_id", "distance_km"],
        [(1, 6, 8, KM_PER_DEGREE), (2, 3, 2, 2 * KM_PER_DEGREE)],
    )


def test_collocations_are_scored_by_pointwise_mutual_information(spark, tmp_path):
    # The seven bigrams are ab, bc, ca, ab, ba, ac and ca.
    lines = [(1, 1, "a b c"), (1, 2, "A b, a c"), (2, 1, "c a")]
    rows = [dict(zip(("book_id", "line_no", "line"), line)) for line in lines]
    data_dir = made_up.write_data_dir(tmp_path, book_lines=rows)
    assert_rows_equal(
        words.word_collocations(spark, data_dir, min_count=2),
        [
            ("a", "b", 2, math.log(2 * 7 / (3 * 2))),
            ("c", "a", 2, math.log(2 * 7 / (2 * 3))),
        ],
    )
