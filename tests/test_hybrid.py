"""Tests for the hybrid recommender, run on input tables and on raw files via the CLI."""

import csv
import json
import math
import re
from functools import partial
from pathlib import Path

import pytest

from starcast.__main__ import main
from starcast.operators import boosting, item_cf
from starcast.operators.blend import blend
from starcast.plans import filtering_sql, hybrid
from starcast.plans._inputs import load_labelled_pairs
from starcast.sources import feeds
from starcast.sources.delivery import find_files, load_files
from tests.support import assert_matches_sql, assert_same_rows, create_df, relative_rmse


def test_blend_joins_scores_by_seq_not_position(spark):
    cf_df = create_df(
        spark,
        [(1, "u", "a", "cf", 2.0), (2, "u", "b", "cf", 5.0)],
        "seq long, user_id string, business_id string, route string, prediction double",
    )
    model_df = create_df(spark, [(2, 5.0), (1, 4.0)], "seq long, model_score double")
    assert_same_rows(
        blend(cf_df, model_df).select("seq", "prediction"), [(1, 3.9998), (2, 5.0)]
    )


@pytest.fixture(scope="module")
def resumed_run(spark, medium_dir, tmp_path_factory):
    """Fail a run at its last stage, resume without recomputation and return the work directory."""
    work_dir = tmp_path_factory.mktemp("hybrid")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(hybrid, "blend", lambda *_: 1 / 0)
        hybrid.hybrid_predictions(spark, medium_dir, str(work_dir))
    assert not (work_dir / "predictions").exists()
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(boosting, "fit")
        patch.delattr(item_cf, "predict")
        hybrid.hybrid_predictions(spark, medium_dir, str(work_dir))
    return str(work_dir)


def test_predictions_blend_both_scores(spark, medium_dir, resumed_run):
    predictions_df = hybrid.hybrid_predictions(spark, medium_dir, resumed_run)
    cf_df = predictions_df.selectExpr(
        *predictions_df.columns[:4], "cf_score AS prediction"
    )
    assert_matches_sql(cf_df, medium_dir, filtering_sql.ITEM_CF_PREDICTIONS)
    expected_df = predictions_df.selectExpr(
        "seq", "0.9999D * model_score + 0.0001D * cf_score"
    )
    assert_same_rows(predictions_df.select("seq", "prediction"), expected_df)
    assert relative_rmse(predictions_df, medium_dir) < 0.9


def test_evaluation_report_matches_blend_weight_search(spark, medium_dir, resumed_run):
    report = hybrid.hybrid_evaluation_report(spark, medium_dir, resumed_run).first()
    assert (
        report.evaluated_rows
        == sum(report[3:])
        == load_labelled_pairs(spark, medium_dir).count()
    )
    predictions_df = hybrid.hybrid_predictions(spark, medium_dir, resumed_run)
    rmse_ratio = relative_rmse(predictions_df, medium_dir)
    assert report.rmse / report.baseline_rmse == pytest.approx(rmse_ratio)

    search_pdf = hybrid.blend_weight_search(spark, medium_dir, resumed_run).toPandas()
    search_pdf = search_pdf.set_index("model_weight_bp")
    assert search_pdf.rmse[9_999] == pytest.approx(report.rmse)
    assert list(search_pdf.cf_rmse) == pytest.approx([search_pdf.rmse[0]] * 7)
    assert list(search_pdf.index[search_pdf.is_best]) == [search_pdf.rmse.idxmin()]


def test_resume_with_different_inputs_raises(spark, small_dir, resumed_run):
    with pytest.raises(FileExistsError, match="other inputs or settings"):
        hybrid.hybrid_predictions(spark, small_dir, resumed_run)


@pytest.fixture
def delivery(tmp_path):
    """Write raw input files in which every rating equals the stars in the business profile."""
    users = ["ann", 'bo, "b"', "cy"]
    stars = {"good": 5, "poor": 2}
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    ratings = [(user, name, rating) for user in users for name, rating in stars.items()]
    write_csv(
        input_dir / "ratings_train.csv", [("user", "business", "stars"), *ratings] * 2
    )
    for filename, records in {
        "user.json": [{"user_id": user, "fans": 1} for user in users],
        "business.json": [
            {"business_id": name, "stars": rating} for name, rating in stars.items()
        ],
        "review_train.json": [{"user_id": user, "stars": 3} for user in users],
    }.items():
        (input_dir / filename).write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
    return input_dir


def write_csv(path, rows):
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(rows)


def run_command(input_dir, pairs, *options, pairs_name="pairs.csv") -> list[tuple]:
    pairs_path = input_dir.parent / pairs_name
    output_dir = input_dir.parent / "out"
    write_csv(pairs_path, pairs)
    paths = map(str, (input_dir, pairs_path, output_dir))
    main(["predict", *paths, "--trees=2", "--model-weight=0.5", *options])
    files = sorted(output_dir.glob("*.csv"))
    parts = [list(csv.reader(file.read_text().splitlines())) for file in files]
    assert all(part[0] == ["user_id", "business_id", "prediction"] for part in parts)
    return [
        (user, business, float(score))
        for part in parts
        for user, business, score in part[1:]
    ]


def test_cli_writes_predictions_and_prints_metrics(spark, delivery, capsys):
    pairs = [
        ("u", "b", "s"),
        ('bo, "b"', "good", 5),
        ("cy", "poor", 1),
        ("cy", "poor", ""),
    ]
    # Each business is the other's neighbour with weight 1, so every CF score is 3.5.
    expected = [('bo, "b"', "good", 4.25), ("cy", "poor", 2.75), ("cy", "poor", 2.75)]
    work_dir = delivery.parent / "work"
    assert_same_rows(run_command(delivery, pairs, f"--work-dir={work_dir}"), expected)
    assert (work_dir / "feeds" / "train" / "status=header").exists() and (
        work_dir / "model"
    ).exists()
    report = dict(line.split(": ") for line in capsys.readouterr().out.splitlines()[1:])
    assert float(report["rmse"]) == pytest.approx(math.sqrt((0.75**2 + 1.75**2) / 2))
    assert (report["errors_0_to_1"], report["errors_1_to_2"]) == ("1", "1")

    assert_same_rows(
        run_command(delivery, [("u", "b"), ("ann", "good")]), [("ann", "good", 4.25)]
    )
    assert "nothing to evaluate" in capsys.readouterr().out


@pytest.mark.parametrize("stars", [1, 5])
def test_pairs_file_named_like_training_data_does_not_leak_labels(
    spark, delivery, stars
):
    cold_user_pair = ("new", "poor", stars)
    pairs = [("u", "b", "s"), cold_user_pair, ("ann", "good", stars), cold_user_pair]
    predictions = run_command(
        delivery, pairs, "--keep-order", pairs_name="in/train_holdout.csv"
    )
    assert predictions == [
        ("new", "poor", 2.0),
        ("ann", "good", 4.25),
        ("new", "poor", 2.0),
    ]


def test_find_files_rejects_ambiguous_and_overlapping_feeds(spark, delivery):
    (delivery / "review_val.json").write_text("")
    (delivery / "pairs.csv").write_text("")
    find = partial(find_files, spark, str(delivery), str(delivery / "pairs.csv"))
    with pytest.raises(ValueError, match="review feed could be any of"):
        find()
    overrides = {"review": str(delivery / "review_train.json")}
    assert [Path(path).name for path in find(overrides)["review"]] == [
        "review_train.json"
    ]
    for train_path in (delivery / "*.csv", delivery):
        with pytest.raises(ValueError, match="belongs to both"):
            find({**overrides, "train": str(train_path)})


def test_malformed_lines_fail_strict_mode_and_are_counted_otherwise(
    spark, delivery, capsys, monkeypatch
):
    pairs = [("u", "b"), ("ann", "good"), ("lonely",)]
    assert len(run_command(delivery, pairs)) == 1
    assert (
        "rejected_train_lines: 0\nrejected_pairs_lines: 1\n" in capsys.readouterr().out
    )
    output_files = sorted((delivery.parent / "out").iterdir())
    monkeypatch.delattr(boosting, "fit")
    with pytest.raises(SystemExit, match="train 0, pairs 2"):
        run_command(delivery, [*pairs, ("alone",)], "--strict")
    assert sorted((delivery.parent / "out").iterdir()) == output_files
    rejected_df = spark.read.parquet(str(delivery.parent / "out-rejected"))
    assert_same_rows(
        rejected_df.select("line_no", "line_text"), [(3, "lonely"), (4, "alone")]
    )


def test_loaded_feeds_are_not_parsed_again(spark, delivery, tmp_path, monkeypatch):
    (delivery / "tip.json").write_text("")
    write_csv(tmp_path / "pairs.csv", [("user", "business"), ("ann", "good")])
    paths = find_files(spark, str(delivery), str(tmp_path / "pairs.csv"))
    first_load = load_files(spark, paths, str(tmp_path / "feeds"))
    monkeypatch.delattr(feeds, "load")
    second_load = load_files(spark, paths, str(tmp_path / "feeds"))
    assert len(first_load) == 6
    for name, feed in first_load.items():
        assert_same_rows(second_load[name].accepted, feed.accepted)


def test_missing_feed_error_includes_name_and_path(spark, delivery):
    with pytest.raises(FileNotFoundError, match="pairs feed at .*absent.csv"):
        find_files(spark, str(delivery), str(delivery / "absent.csv"))


def test_cli_runs_listed_job_with_saved_model(
    spark, medium_dir, resumed_run, tmp_path, capsys
):
    main(["jobs"])
    assert "\nboosted_tree_predictions: Score every pair" in capsys.readouterr().out
    options = [f"--model-dir={resumed_run}/model", f"--result={tmp_path}/scores"]
    main(["run", "boosted_tree_predictions", medium_dir, *options])
    scores_df, published_df = (
        spark.read.parquet(path).select("seq", "model_score")
        for path in (f"{tmp_path}/scores", f"{resumed_run}/predictions")
    )
    assert_same_rows(scores_df, published_df)
    with pytest.raises(SystemExit, match="takes no model_dir"):
        main(["run", "rating_means", medium_dir, *options])
