"""End-to-end tests for the command-line interface."""

import json

import pytest

from sessionworth import cli
from sessionworth.operators.concurrency import map_concurrently
from sessionworth.schema import EVENT_COLUMNS, LABEL
from tests.comparing import read_submission
from tests.samples import event, write_csv

SMALL_SEARCH_ARGS = (
    "--preset basic --trials 1 --folds 2 --stacking-folds 2 --trees 1 2 --max-depth 1 2"
)

# Synthetic malformed records: one with an unescaped quote and one with an extra field.
MALFORMED_CSV_LINES = ',view,27" tv,c,u,s\n,view,p,c,u,s,1,\n'


@pytest.fixture
def run(spark):
    return lambda command: cli.main(command.split(), spark)


def test_predict_matches_train_then_score(run, spark, tmp_path, capsys):
    event_specs = [("view", 2.0), ("buy", 50.0)] * 150
    rows = [
        event(f"s{i}", kind=event_type, value=value)
        for i, (event_type, value) in enumerate(event_specs)
    ]
    train_path = write_csv(tmp_path / "train.csv", [(*EVENT_COLUMNS, LABEL), *rows])
    unlabelled_rows = [event("b", kind="buy")[:6], event("a")[:6]]
    test_path = write_csv(tmp_path / "test.csv", [EVENT_COLUMNS, *unlabelled_rows])
    predict_dir = tmp_path / "once"
    train_dir = tmp_path / "later"

    predict_cmd = f"predict --train {train_path} --test {test_path} --output {predict_dir} {SMALL_SEARCH_ARGS}"
    train_cmd = f"train --train {train_path} --output {train_dir} {SMALL_SEARCH_ARGS}"
    assert map_concurrently(spark, run, [predict_cmd, train_cmd]) == [0, 0]
    assert read_submission(predict_dir) == [("a", 2.0), ("b", 50.0)]
    report = json.loads(
        (predict_dir / "submission" / "_best_settings.json").read_text()
    )
    assert list(report["settings"]) == ["leaf_capped", "subsampled"]

    assert run(train_cmd) == 1
    assert (
        run(
            f"score --model {train_dir}/model --events {test_path} --output {train_dir} --single-file"
        )
        == 0
    )
    assert read_submission(train_dir) == read_submission(predict_dir)
    assert len(list(train_dir.glob("submission/part-*"))) == 1

    trial_files = sorted(train_dir.glob("trials/*/*.json"))
    assert (
        run(f"tune --train {train_path} --output {train_dir} {SMALL_SEARCH_ARGS}") == 0
    )
    best_trials = json.loads(capsys.readouterr().out)
    assert {model: trial["setting"] for model, trial in best_trials.items()} == report[
        "settings"
    ]
    assert sorted(train_dir.glob("trials/*/*.json")) == trial_files

    with open(test_path, "a") as csv_file:
        csv_file.write(MALFORMED_CSV_LINES)
    score_cmd = (
        f"score --model {train_dir}/model --events {test_path} --output {train_dir}"
    )
    assert (run(score_cmd), run(f"{score_cmd} --quarantine")) == (1, 0)
    assert spark.read.parquet(f"{train_dir}/quarantine").count() == 2


@pytest.mark.parametrize(
    "command",
    [
        "predict --train {0} --test {0}",
        "train --train {0}",
        "tune --train {0}",
        "features --events {0}",
    ],
)
def test_malformed_csv_fails_with_file_and_line_number(run, tmp_path, capsys, command):
    log_path = write_csv(tmp_path / "log.csv", [(*EVENT_COLUMNS, LABEL), event("a")])
    with open(log_path, "a") as csv_file:
        csv_file.write(MALFORMED_CSV_LINES)
    assert run(f"{command.format(log_path)} --output {tmp_path}/out") == 1
    assert (
        f"2 CSV line(s) cannot be read, first line 3 of file:{log_path}"
        in capsys.readouterr().err
    )


def test_missing_label_column_fails_with_clear_error(run, tiny_dir, tmp_path, capsys):
    unlabelled_path = f"{tiny_dir}/test_events.parquet"
    assert (
        run(
            f"predict --train {unlabelled_path} --test {unlabelled_path} --output {tmp_path}"
        )
        == 1
    )
    assert "lacks the required column(s): session_value" in capsys.readouterr().err


def test_query_command_resolves_builtin_query_by_name(run, spark, tiny_dir, tmp_path):
    assert (
        run(f"query blending.stack_gain --data {tiny_dir} --output {tmp_path}/gain")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/gain").count() == 7
    assert (
        run(f"query blending.nothing --data {tiny_dir} --output {tmp_path}/other") == 1
    )
