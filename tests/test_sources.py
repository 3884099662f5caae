"""Tests for raw file ingestion and exports. All malformed input lines are synthetic."""

import csv
import gzip
import io
import json
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.plans import loading
from starcast.sources import exports, feeds
from starcast.sources.lines import read_feed_lines
from starcast.sources.quarantine import BrokenDelivery
from tests.odd_tables import EDGE_CASE_IDS
from tests.support import assert_same_rows, final_plan, create_df, with_seq, write_table

IDS = st.text(alphabet='ab ,"\\#é😀\t', min_size=1, max_size=6)
HYPOTHESIS_SETTINGS = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def create_lines_df(spark, feed, lines):
    return create_df(
        spark, with_seq((feed.name, "file", line) for line in lines), "csv_lines"
    )


def test_csv_load_splits_valid_and_invalid_lines(spark, tmp_path):
    header = "who,where,5"
    valid = {
        "u,b,4.0": ("u", "b", 4.0),
        '"a,""b""",b, -.5 ,extra': ('a,"b"', "b", -0.5),
        "u,wide,2" + "," * 30_000: ("u", "wide", 2.0),
        " u , b ,12": (" u ", " b ", 12.0),
    }
    invalid = [
        "",
        "u,b",
        ",b,4",
        "u;b;4",
        "u,b,NaN",
        "u,b,1e0",
        "u,b,five",
        'u,b,4,"open',
    ]
    lines_df = create_lines_df(
        spark, feeds.TRAINING_RATINGS, [header, *valid, header, *invalid]
    )
    loaded = feeds.load(feeds.TRAINING_RATINGS, lines_df, str(tmp_path / "train"))
    assert_same_rows(loaded.accepted.drop("seq", "file_name"), valid.values())
    assert_same_rows(loaded.rejected.drop("seq"), [("file", line) for line in invalid])


def test_stars_are_optional_for_candidate_pairs(spark, tmp_path):
    lines_df = create_lines_df(
        spark, feeds.CANDIDATE_PAIRS, ["user,business", "u,b", "u,c,five", "u,d,3"]
    )
    accepted_df = feeds.load(
        feeds.CANDIDATE_PAIRS, lines_df, str(tmp_path / "pairs")
    ).accepted
    assert_same_rows(
        accepted_df.select("business_id", "stars"),
        [("b", None), ("c", None), ("d", 3.0)],
    )


def test_strict_loading_fails_on_non_numeric_stars_and_publishes_nothing(
    spark, tmp_path
):
    strict_feed = replace(feeds.TRAINING_RATINGS, strict=True)
    lines = ["user,business,stars", "u,b,4", "user,business,stars", ""]
    loaded = feeds.load(
        strict_feed, create_lines_df(spark, strict_feed, lines), str(tmp_path / "ok")
    )
    assert loaded.accepted.count() == 1
    with pytest.raises(Exception, match="stars are not a number in file: u,b,five"):
        feeds.load(
            strict_feed,
            create_lines_df(spark, strict_feed, [*lines, "u,b,five"]),
            str(tmp_path / "bad"),
        )
    assert not (tmp_path / "bad").exists()


def test_json_load_splits_valid_and_invalid_lines(spark, tmp_path):
    valid = {
        '{"business_id": "a", "stars": 4, "categories": "x"}': ("a", 4.0, "x", None),
        ' {"stars": "4", "categories": 7, "business_id": "\\u00e9"} ': (
            "é",
            None,
            None,
            None,
        ),
        '{"more": {"stars": 1}, "attributes": "none", "business_id": ""}': (
            "",
            None,
            None,
            None,
        ),
        '{"business_id": "d", "attributes": {"a": true, "b": 2, "c": null}}': (
            "d",
            None,
            None,
            [("a", "true"), ("b", "2"), ("c", None)],
        ),
    }
    invalid = [
        "",
        '{"business_id": "a"',
        '{"business_id": 7}',
        '{"Business_Id": "a"}',
        "{'business_id': 'a'}",
        '[{"business_id": "a"}]',
        '{"business_id": "a"} tail',
        '{"business_id": "a"},{"business_id": "b"}',
        '{"business_id": "a"},null]}',
        '{"business_id": "a"}],"list":[{"business_id": "b"}',
        '{"business_id": "a", "stars": NaN}',
        '{"categories": [.], "business_id": "a"}',
    ]
    feed = feeds.BUSINESS_PROFILES
    loaded = feeds.load(
        feed,
        create_lines_df(spark, feed, [*valid, *invalid]),
        str(tmp_path / "business"),
    )
    accepted_df = loaded.accepted.select(
        "business_id", "stars", "categories", "attributes"
    )
    assert_same_rows(accepted_df, valid.values())
    assert_same_rows(loaded.rejected.select("line_text"), [(line,) for line in invalid])


def test_json_lines_are_parsed_once(spark, small_dir):
    parsed_df = feeds.USER_PROFILES.parse(
        spark.read.parquet(f"{small_dir}/json_lines.parquet")
    )
    assert (
        final_plan(feeds.to_storage_format(feeds.USER_PROFILES, parsed_df)).count(
            "from_json"
        )
        == 1
    )


def test_quarantine_records_line_number_and_reason(spark, tmp_path):
    train_lines = [
        "who,where,stars",
        "u,b,4",
        "  ",
        'u,"b',
        ",b,five",
        "who,where,stars",
        "u,b,five",
    ]
    tip_lines = ["[1]", '{"user_id": "u"}', '{"user_id": 7}', "null"]
    for table, feed, lines in (
        ("csv_lines", "train", train_lines),
        ("json_lines", "tip", tip_lines),
    ):
        write_table(
            tmp_path, table, [(10 * i, feed, "f", line) for i, line in enumerate(lines)]
        )
    with pytest.raises(BrokenDelivery, match="train 4, pairs 0, .* tip 3"):
        loading.delivery_quarantine(
            spark, str(tmp_path), str(tmp_path / "out"), strict=True
        )
    expected = [
        ("train", 3, "blank"),
        ("train", 4, "malformed"),
        ("train", 5, "missing_id"),
    ]
    expected += [
        ("train", 7, "bad_stars"),
        ("tip", 1, "malformed"),
        ("tip", 3, "missing_id"),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out")).select(
        "feed", "line_no", "reason"
    )
    assert_same_rows(rejected_df, [*expected, ("tip", 4, "malformed")])


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(IDS, IDS, st.integers(1, 5).map(float)), min_size=30, max_size=60
    )
)
def test_stdlib_csv_and_json_output_round_trips(spark, rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    lines_df = create_lines_df(
        spark, feeds.TRAINING_RATINGS, buffer.getvalue().splitlines()
    )
    parsed_df = feeds.TRAINING_RATINGS.parse_each_alone(lines_df).filter(
        "status = 'accepted'"
    )
    assert_same_rows(parsed_df.select("user_id", "business_id", "stars"), rows)

    tip_lines = [
        json.dumps({"likes": likes, "user_id": user}) for user, _, likes in rows
    ]
    parsed_df = feeds.TIPS.parse(create_lines_df(spark, feeds.TIPS, tip_lines))
    assert_same_rows(
        parsed_df.select("user_id", "likes"), [(user, likes) for user, _, likes in rows]
    )


def test_read_feed_lines_preserves_order_across_partitions_and_files(spark, tmp_path):
    lines = [f"line {i}" if i % 50 else "" for i in range(3_000)]
    (tmp_path / "a.txt").write_text("\r\n".join(lines[:2_000]) + "\r\n")
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[2_000:]).encode())
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        lines_df = read_feed_lines(spark, {"feed": [str(tmp_path)]})
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(lines_df.select("seq", "line_text"), enumerate(lines, start=1))


def test_predictions_round_trip_after_overwrite(spark, tmp_path):
    ids = [*EDGE_CASE_IDS, "two\nlines", "tab\t", "user_id"]
    rows = [(user, business, 1 / 3) for user in ids for business in ids]
    path = str(tmp_path / "out")
    exports.write_predictions(
        create_df(spark, [("old", "old", 1.0)], exports.PREDICTION_SCHEMA), path
    )
    exports.write_predictions(create_df(spark, rows, exports.PREDICTION_SCHEMA), path)
    assert_same_rows(
        exports.read_predictions(spark, path, line_breaks_in_ids=True), rows
    )


def test_prediction_csv_has_header_and_minimal_quoting(spark, tmp_path):
    predictions_df = create_df(
        spark, [(" u ", 'a "b", c', 3.5)], exports.PREDICTION_SCHEMA
    )
    exports.write_predictions(predictions_df, str(tmp_path / "out"))
    (part_file,) = (tmp_path / "out").glob("*.csv")
    assert (
        part_file.read_text()
        == 'user_id,business_id,prediction\n u ,"a ""b"", c",3.5\n'
    )


def test_read_predictions_skips_repeated_headers(spark, tmp_path):
    (tmp_path / "all.csv").write_text(
        "user_id,business_id,prediction\r\nu,b,2.5\r\n" * 2
    )
    assert_same_rows(
        exports.read_predictions(spark, str(tmp_path)), [("u", "b", 2.5)] * 2
    )


def test_large_prediction_file_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "all.csv").write_text(
        "user_id,business_id,prediction\n" + "u,b,2.5\n" * 1_000
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        partition_ids_df = exports.read_predictions(spark, str(tmp_path)).selectExpr(
            "spark_partition_id()"
        )
        assert (
            partition_ids_df.count() == 1_000
            and partition_ids_df.distinct().count() >= 4
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
