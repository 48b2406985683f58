"""Test the command-line interface."""

import pytest

from lexmast.cli import main
from lexmast.plans.inputs import read_complete_towers
from lexmast.sources import tower_csv
from tests.made_up import read_part_files, write_text_files

# Synthetic CSV export with one deliberately malformed line.
EXPORT_LINES = [
    tower_csv.HEADER,
    "LTE,,2,,7,,1,1",
    "GSM,,1,,1,,2,3",
    "GSM,,5,,1,,-4,5",
    "junk",
]


def test_prints_rows_to_stdout_when_output_is_omitted(spark, tmp_path, capsys):
    assert (
        main(["word-count", "--input", write_text_files(tmp_path, a=["To be, to be"])])
        == 0
    )
    assert sorted(capsys.readouterr().out.split()) == ["be,2", "to,2"]


def test_commands_can_be_chained_via_output_files(spark, tmp_path, capsys):
    exports_dir = write_text_files(tmp_path / "exports", a=EXPORT_LINES)
    city_dir, clusters_dir, centers_dir = (
        tmp_path / name for name in ("city", "clusters", "centers")
    )
    for command in (
        f"city-extract --input {exports_dir} --output {city_dir} --box 0 9 -9 9",
        f"cell-cluster --input {city_dir} --output {clusters_dir} --mnc 1;6 --k 5 --centers {centers_dir}",
        f"cluster-series --input {clusters_dir}",
        f"cell-label --input {exports_dir} --centers {centers_dir} --mnc 5",
    ):
        assert main(command.split()) == 0
    assert read_part_files(clusters_dir) == [["7,3.0,2.0"]]
    assert capsys.readouterr().out.split() == ["7,1,0,0,3.0,2.0", "7,5.0,-4.0"]


def test_query_accepts_parameter_overrides(spark, sample_dir, tmp_path):
    command = f"query tower_split --input {sample_dir} --output {tmp_path}"
    assert main([*command.split(), "--set", "k=None", "--set", "networks=[]"]) == 0
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == read_complete_towers(spark, sample_dir).count()
    )


@pytest.mark.parametrize(
    "command", ["word-count", "cell-cluster --k 3", "cluster-series"]
)
def test_missing_input_exits_with_usage_error(command, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
    assert "--input" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("cell-cluster --mnc one", "mnc must be"),
        ("query top_words --set m=1", "no parameter m"),
    ],
)
def test_invalid_arguments_are_reported_on_stderr(
    spark, sample_dir, capsys, command, message
):
    assert main([*command.split(), "--input", sample_dir]) == 2
    assert message in capsys.readouterr().err
