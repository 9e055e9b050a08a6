"""End-to-end tests that run the jobs on files through the CLI and job entry points."""

import csv
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gatelag.catalog import QUERIES
from gatelag.cli import main
from gatelag.columns import MEASURE_COLUMNS, SOURCE_TYPES
from gatelag.jobs.exploration import describe_file, run_exploration
from gatelag.plans import profiles_sql
from tests.building import CSV_HEADER, make_csv_line
from tests.comparing import assert_matches_sql, assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def write_source_csv(data_dir: str, output_dir: Path) -> Path:
    """Write the flights in their source format: a single CSV file with an uppercase header and no IDs."""
    path = output_dir / "flights.csv"
    flights = pq.read_table(
        f"{data_dir}/flights.parquet", columns=list(SOURCE_TYPES)
    ).to_pylist()
    records = [
        ["NaN" if str(value) == "nan" else value for value in flight.values()]
        for flight in flights
    ]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([CSV_HEADER.split(","), *records])
    return path


def test_exploration_rerun_overwrites_output_and_tolerates_undefined_metrics(
    spark, tiny_dir, tmp_path
):
    output = tmp_path / "out"
    run_exploration(spark, str(write_source_csv(tiny_dir, tmp_path)), str(output))
    lines = [
        CSV_HEADER,
        make_csv_line(arr_delay=5, snow_in=0, origin=7),
        make_csv_line(arr_delay="NA", snow_in=0, origin=7),
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines))
    run_exploration(spark, str(tmp_path / "odd.csv"), str(output), infer_types=True)

    metrics = pd.read_parquet(output / "report").set_index(
        ["section", "item", "measure"]
    )["figure"]
    assert (metrics["shape", "all", "n_rows"], metrics["shape", "all", "n_cols"]) == (
        2,
        56,
    )
    assert metrics["describe", "arr_delay", "mean"] == 5
    assert len(metrics["correlation"]) == 10 and metrics["correlation"].isna().all()
    assert pd.read_parquet(output / "charts" / "weather_correlations").empty


def test_declared_and_inferred_schemas_produce_same_report_with_na_and_nan(
    spark, tmp_path
):
    malformed_lines = [
        make_csv_line(arr_delay="NA", arr_del15="NA", distance="NaN"),
        make_csv_line(arr_delay="NaN", month="NaN"),
    ]
    lines = [
        CSV_HEADER,
        make_csv_line(arr_delay=5, month=1, distance=9, origin="007", dep_del15="NaN"),
        *malformed_lines,
    ]
    (tmp_path / "odd.csv").write_text("\n".join(lines))
    declared, inferred = (
        run_exploration(
            spark, str(tmp_path / "odd.csv"), str(tmp_path / str(infer)), infer
        )
        for infer in (False, True)
    )
    assert_same_rows(declared, inferred)
    metrics = (
        inferred.toPandas()
        .set_index(["section", "item", "measure"])["figure"]
        .sort_index()
    )
    assert all(
        metrics["missing", name, "n_missing"] + metrics["describe", name, "count"] == 3
        for name in MEASURE_COLUMNS
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "False" / "malformed_rows")),
        list(enumerate(malformed_lines, start=2)),
    )


def test_training_fails_and_reports_blank_or_invalid_flight_ids(tmp_path, capsys):
    lines = [
        f"FLIGHT_ID,{CSV_HEADER}",
        *(f"{flight_id},{make_csv_line()}" for flight_id in (1, "", "x")),
    ]
    (tmp_path / "ids.csv").write_text("\n".join(lines))
    assert run("train", tmp_path / "ids.csv", tmp_path / "out") == 1
    assert "flight_id is blank or unreadable in 2 rows" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("command", ["explore", "train"])
def test_missing_columns_are_reported_and_no_output_is_written(
    tmp_path, capsys, command
):
    (tmp_path / "short.csv").write_text(
        CSV_HEADER.replace("SNOW_IN,", "").replace("ORIGIN,", "") + "\n"
    )
    assert run(command, tmp_path / "short.csv", tmp_path / "out") == 1
    message = capsys.readouterr().err
    assert "snow_in" in message and "origin" in message
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("flags", [[], ["--infer-types"]])
def test_training_on_a_file_without_ids(tiny_dir, tmp_path, flags):
    output = tmp_path / "out"
    flight_file = write_source_csv(tiny_dir, tmp_path)
    with flight_file.open("a") as file:
        file.write(make_csv_line(distance="NA"))
    assert run("train", flight_file, output, *flags) == 0
    assert list(pd.read_parquet(output / "malformed_rows")["malformed_line"]) == [
        make_csv_line(distance="NA")
    ]
    scores = pd.read_parquet(output / "scores").set_index("model_name")
    clf_scores = scores.loc["RF Classifier"]
    reg_scores = scores.loc["RF Regressor"]
    funnel = pd.read_parquet(output / "row_funnel").set_index("stage")["n_rows"]
    assert (clf_scores.n_loaded, clf_scores.n_train, clf_scores.n_test) == (
        funnel["loaded"],
        funnel["train"],
        funnel["test"],
    )
    assert funnel["train"] / funnel["complete"] == pytest.approx(0.8, abs=0.04)
    assert (
        pd.read_parquet(output / "class_balance")["n_rows"].sum() == funnel["complete"]
    )
    assert (
        (scores["auc"].dropna() > 0.8).all()
        and scores["auc"].count() == 2
        and scores["r2"].count() == 1
    )

    clf_predictions, reg_predictions = (
        pd.read_parquet(output / name)
        for name in ("clf_predictions", "reg_predictions")
    )
    assert clf_predictions.shape == reg_predictions.shape == (funnel["test"], 8)
    assert (
        clf_predictions["label"] == clf_predictions["prediction"]
    ).mean() == pytest.approx(clf_scores.accuracy)
    assert (
        reg_predictions["arr_delay"] - reg_predictions["prediction"]
    ).abs().mean() == pytest.approx(reg_scores.mae)
    chart_row_counts = {
        path.name: len(pd.read_parquet(path)) for path in (output / "charts").iterdir()
    }
    assert chart_row_counts == {
        "top_features": 15,
        "classifier_scores": 6,
        "actual_vs_predicted": pytest.approx(2, abs=8),
    }


def test_delivery_commands(tiny_dir, tmp_path, capsys):
    incoming_dir = tmp_path / "incoming"
    flights_path = f"{tiny_dir}/flights.parquet"
    incoming_dir.mkdir()
    (incoming_dir / "1.csv").write_text(
        "\n".join(
            [CSV_HEADER, make_csv_line(distance=99999), make_csv_line(distance="far")]
        )
    )
    assert run("ingest", incoming_dir, tmp_path / "ingested") == 0
    assert "bad_value|distance" in capsys.readouterr().out
    assert run("load", incoming_dir, tmp_path / "store") == 0
    assert "1.csv" in capsys.readouterr().out
    assert run("update-statistics", flights_path, incoming_dir, tmp_path / "store") == 0
    assert "99999.0" in capsys.readouterr().out
    assert run("merge", flights_path, incoming_dir, tmp_path / "store") == 0
    assert len(list(tmp_path.glob("store/history/versions/*.json"))) == 2


def test_model_commands(tiny_dir, tmp_path):
    departures_path = f"{tiny_dir}/departures.parquet"
    assert run("save-model", f"{tiny_dir}/flights.parquet", tmp_path / "model") == 0
    assert (
        run("forecast", tmp_path / "model", departures_path, tmp_path / "forecasts")
        == 0
    )
    assert (
        len(pd.read_parquet(tmp_path / "forecasts"))
        == pd.read_parquet(departures_path)["leg_id"].nunique()
    )


def test_queries_and_streams_run_by_name(tiny_dir, tmp_path, capsys):
    assert run("list") == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    options = "--save-as", tmp_path / "worst", "--vertical", "--rows", 1
    assert run("query", "worst_delayed_flights", tiny_dir, *options) == 0
    assert (
        "RECORD 0" in capsys.readouterr().out
        and len(pd.read_parquet(tmp_path / "worst")) == 20
    )
    assert (
        run("query", "consistency_audit", tiny_dir, "--output-dir", tmp_path / "audit")
        == 0
    )
    assert list(pd.read_parquet(tmp_path / "audit" / "findings")) == [
        "flight_id",
        "rule_name",
    ]
    assert run("stream", "stream_carrier_summary", tiny_dir, tmp_path / "store") == 0
    assert "max_arr_delay" in capsys.readouterr().out


def test_describe_reports_inferred_schema(spark, small_dir, tmp_path, capsys):
    path = write_source_csv(small_dir, tmp_path)
    expected_sql = f"SELECT * REPLACE (upper(column_name) AS column_name) FROM ({profiles_sql.TABLE_SCHEMA_SHAPE_SQL})"
    assert_matches_sql(describe_file(spark, str(path)), expected_sql, small_dir)
    assert run("describe", path) == 0
    assert "DAY_OF_WEEK" in capsys.readouterr().out
