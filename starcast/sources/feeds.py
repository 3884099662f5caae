"""Definitions of the six input feeds, with parsers that convert raw lines to typed rows.

Parsers take a DataFrame of lines (``seq``, ``feed``, ``file_name``, ``line_text``). No line is
dropped: each gets a ``status`` of ``accepted``, ``rejected`` or ``header``. Rejected lines also get
the first matching ``reason``: ``blank``, ``malformed``, ``missing_id`` or ``bad_stars``.
"""

import secrets
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    from_csv,
    from_json,
    isnull,
    lit,
    min_by,
    raise_error,
    regexp_count,
    regexp_extract,
    schema_of_variant,
    trim,
    when,
)

from starcast.operators.features import BUSINESS_FIELDS, REVIEW_FIELDS, USER_FIELDS
from starcast.operators.skew import join_lookups, repartition_if_needed
from starcast.storage import publish_table, stage

_CSV_SCHEMA = "user_id string, business_id string, stars string"
# A line with more fields than maxColumns would fail the whole job.
_CSV_OPTIONS = {"escape": '"', "maxColumns": "1000000"}
_PLAIN_DECIMAL = r"\A *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)) *\z"
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"


@dataclass(frozen=True)
class CsvFeed:
    """Headed CSV whose first fields are user, business and stars, whatever the header calls them.

    A line needs closed quotes and both ids and, with ``needs_stars``, stars that are a plain
    decimal number. With ``strict``, stars that are given but are no such number fail the job.
    """

    name: str
    needs_stars: bool
    strict: bool = False

    columns = {"user_id": "string", "business_id": "string", "stars": "double"}
    numbers = ("stars",)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse this feed's lines into typed columns and a status.

        Any line equal to the first line of its file is a header, to support concatenated files.
        """
        feed_df = lines.filter(col("feed") == self.name)
        headers_df = feed_df.groupBy("file_name").agg(
            min_by("line_text", "seq").alias("header")
        )
        joined_df = join_lookups(
            repartition_if_needed(feed_df), (stage(headers_df, "headers"), "file_name")
        )
        return self._parse(joined_df, is_header=expr("line_text = header")).drop(
            "header"
        )

    def parse_each_alone(self, lines: DataFrame) -> DataFrame:
        """Parse like ``parse``, but without header detection, for streaming input."""
        return self._parse(lines.filter(col("feed") == self.name), is_header=lit(False))

    def _parse(self, lines: DataFrame, is_header: Column) -> DataFrame:
        parsed_df = lines.withColumn(
            "fields", from_csv("line_text", _CSV_SCHEMA, _CSV_OPTIONS)
        )
        stars = regexp_extract("fields.stars", _PLAIN_DECIMAL, 1).try_cast("double")
        has_unclosed_quote = regexp_count("line_text", lit('"')) % 2 == 1
        is_missing_id = expr(
            "(fields.user_id != '' AND fields.business_id != '') IS NOT TRUE"
        )
        reason = _rejection_reason(has_unclosed_quote, is_missing_id)
        if self.strict:
            message = format_string(
                "stars are not a number in %s: %s", "file_name", "line_text"
            )
            has_invalid_stars = expr("stars IS NULL AND trim(fields.stars) != ''")
            reason = reason.when(has_invalid_stars, raise_error(message))
        if self.needs_stars:
            reason = reason.when(isnull("stars"), "bad_stars")
        return (
            parsed_df.withColumn("stars", stars)
            .withColumn("reason", when(~is_header, reason))
            .select(
                *lines.columns,
                "fields.user_id",
                "fields.business_id",
                "stars",
                "reason",
            )
            .withColumn("status", when(is_header, "header").otherwise(_status()))
        )


@dataclass(frozen=True)
class JsonFeed:
    """A JSON Lines feed. Each line must be exactly one object whose ``id`` field is a string.

    Other fields that are missing or have the wrong type become null without rejecting the row.
    """

    name: str
    id: str
    numbers: tuple[str, ...]
    texts: tuple[str, ...] = ()
    maps: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        return {
            self.id: "string",
            **dict.fromkeys(self.numbers, "double"),
            **dict.fromkeys(self.texts, "string"),
            **dict.fromkeys(self.maps, "map<string, string>"),
        }

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse this feed's lines into typed columns and a status."""
        string_fields = (self.id, *self.texts)
        # Spark ignores trailing content after an object, so wrap the line in an array to validate
        # all of it. The array's key and end sentinel are random so input cannot close or reopen it.
        wrapped_json = concat(
            lit(f'{{"{_SENTINEL_FIELD}":['),
            "line_text",
            lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
        )
        # Parse as variant: string or double would coerce a mismatched value or fail the line.
        variant_ddl = _ddl(dict.fromkeys(string_fields + self.numbers, "variant"))
        wrapper_schema = f"{_SENTINEL_FIELD} array<struct<{variant_ddl}, {_SENTINEL_FIELD} boolean>>, corrupt string"
        is_well_formed = (
            f"doc.corrupt IS NULL AND get(doc.{_SENTINEL_FIELD}, 1).{_SENTINEL_FIELD}"
        )
        fields = {
            name: _extract_typed_field(name, "STRING", "string")
            for name in string_fields
        }
        fields |= {
            name: _extract_typed_field(name, "BIGINT|DECIMAL|DOUBLE", "double")
            for name in self.numbers
        }
        if self.maps:
            # Parse maps from the raw line, since a variant would reformat their numeric values.
            map_schema = _ddl({name: self.columns[name] for name in self.maps})
            parsed_maps = from_json("line_text", map_schema, _JSON_OPTIONS)
            fields |= {name: parsed_maps[name] for name in self.maps}
        return (
            repartition_if_needed(lines.filter(col("feed") == self.name))
            .withColumn("doc", from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS))
            .withColumn(
                "record",
                expr(f"if({is_well_formed}, get(doc.{_SENTINEL_FIELD}, 0), NULL)"),
            )
            .withColumns(fields)
            .withColumn("reason", _rejection_reason(isnull("record"), isnull(self.id)))
            .select(*lines.columns, *fields, "reason", _status().alias("status"))
        )


Feed = CsvFeed | JsonFeed

TRAINING_RATINGS = CsvFeed("train", needs_stars=True)
CANDIDATE_PAIRS = CsvFeed("pairs", needs_stars=False)
USER_PROFILES = JsonFeed("user", "user_id", USER_FIELDS)
BUSINESS_PROFILES = JsonFeed(
    "business",
    "business_id",
    BUSINESS_FIELDS,
    texts=("categories",),
    maps=("attributes", "hours"),
)
REVIEWS = JsonFeed("review", "user_id", REVIEW_FIELDS)
TIPS = JsonFeed("tip", "user_id", ("likes",))

CSV_FEEDS = (TRAINING_RATINGS, CANDIDATE_PAIRS)
JSON_FEEDS = (USER_PROFILES, BUSINESS_PROFILES, REVIEWS, TIPS)


class LoadedFeed(NamedTuple):
    """A parsed feed. ``lines`` holds the position, ``status`` and ``reason`` of every line."""

    accepted: DataFrame
    rejected: DataFrame
    lines: DataFrame


def clear_accepted_line_text(parsed_df: DataFrame) -> DataFrame:
    """Set ``line_text`` to null for accepted lines."""
    return parsed_df.withColumn(
        "line_text", expr("if(status = 'accepted', NULL, line_text)")
    )


def to_storage_format(feed: Feed, parsed_df: DataFrame) -> DataFrame:
    columns = ["seq", "file_name", *feed.columns, "line_text", "reason", "status"]
    return clear_accepted_line_text(parsed_df).select(*columns)


def load(feed: Feed, lines: DataFrame, path: str) -> LoadedFeed:
    """Parse a feed once and write it to ``path``, partitioned by ``status``."""
    return write_feed(feed, feed.parse(lines), path)


def write_feed(feed: Feed, parsed_df: DataFrame, path: str) -> LoadedFeed:
    publish_table(to_storage_format(feed, parsed_df), path, partition_by="status")
    return read_loaded_feed(parsed_df.sparkSession, feed, path)


def read_loaded_feed(spark: SparkSession, feed: Feed, path: str) -> LoadedFeed:
    metadata_columns = dict.fromkeys(
        ["file_name", "line_text", "reason", "status"], "string"
    )
    df = spark.read.schema(
        _ddl({"seq": "bigint", **feed.columns, **metadata_columns})
    ).parquet(path)
    return LoadedFeed(
        df.filter("status = 'accepted'").select("seq", "file_name", *feed.columns),
        df.filter("status = 'rejected'").select("seq", "file_name", "line_text"),
        df.select("seq", *metadata_columns),
    )


def validate_lines(csv_lines: DataFrame, json_lines: DataFrame) -> DataFrame:
    """Return per-file line counts by parse status, plus incomplete and duplicate counts."""
    parsed_dfs = [
        feed.parse(lines).selectExpr(
            "feed",
            "file_name",
            "status",
            f"{' OR '.join(f'{name} IS NULL' for name in feed.numbers)} AS incomplete",
            "unhex(sha2(line_text, 256)) AS digest",
        )
        for feeds, lines in ((CSV_FEEDS, csv_lines), (JSON_FEEDS, json_lines))
        for feed in feeds
    ]
    is_accepted = "status = 'accepted'"
    return (
        reduce(DataFrame.union, parsed_dfs)
        .groupBy("feed", "file_name")
        .agg(
            expr("count(*) AS total_lines"),
            expr("count_if(status = 'header') AS header_lines"),
            expr(f"count_if({is_accepted}) AS accepted_lines"),
            expr("count_if(status = 'rejected') AS rejected_lines"),
            expr(f"count_if({is_accepted} AND incomplete) AS incomplete_lines"),
            expr(f"count(DISTINCT if({is_accepted}, digest, NULL)) AS distinct_lines"),
        )
        .withColumn("repeated_lines", expr("accepted_lines - distinct_lines"))
        .drop("distinct_lines")
    )


def _rejection_reason(is_malformed: Column, is_missing_id: Column) -> Column:
    reason = when(trim("line_text") == "", "blank")
    return reason.when(is_malformed, "malformed").when(is_missing_id, "missing_id")


def _status() -> Column:
    return expr("if(reason IS NULL, 'accepted', 'rejected')")


def _extract_typed_field(field: str, type_pattern: str, kind: str) -> Column:
    """Cast a ``record`` field to ``kind`` if its variant type matches the pattern, else null."""
    value = col(f"record.{field}")
    return when(schema_of_variant(value).rlike(f"^({type_pattern})"), value.cast(kind))


def _ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
