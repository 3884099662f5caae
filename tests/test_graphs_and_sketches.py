"""Tests comparing graph, set-similarity and sketch results with brute-force and exact values."""

import random
from collections import defaultdict

import numpy as np
import pytest
from starcast.plans import profiling, profiling_sql, rating_tables
from starcast.sources.tables import read_table
from tests.support import assert_same_rows, with_seq, run_sql, write_table


def flood_fill_components(ratings_df) -> list[tuple]:
    adjacency = defaultdict(set)
    for row in ratings_df.dropna().collect():
        adjacency["user", row.user_id].add(("business", row.business_id))
        adjacency["business", row.business_id].add(("user", row.user_id))
    rows, unvisited = [], set(adjacency)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += adjacency[node] & unvisited
            unvisited -= adjacency[node]
        businesses = [
            node_id for node_type, node_id in component if node_type == "business"
        ]
        rows += [
            (
                node_id,
                min(businesses),
                len(businesses),
                len(component) - len(businesses),
            )
            for node_id in businesses
        ]
    return rows


def assert_components_match_reference(spark, data_dir):
    expected = flood_fill_components(read_table(spark, data_dir, "ratings"))
    assert_same_rows(rating_tables.rating_graph_components(spark, data_dir), expected)


def test_connected_components_without_ratings(spark, barren_dir):
    assert_components_match_reference(spark, barren_dir)


def test_connected_components_with_two_long_chains(spark, tmp_path):
    businesses = [f"b{i}" for i in random.Random(0).sample(range(600), 600)]
    rows = [
        (f"u{i}", businesses[i + step], 3.0)
        for i in range(599)
        for step in (0, 1)
        if i != 400
    ]
    write_table(tmp_path, "ratings", with_seq([*rows, ("loner", "alone", 1.0)]))
    assert_components_match_reference(spark, str(tmp_path))


def test_approx_audience_sizes_are_within_tolerance(spark, medium_dir, odd_dir):
    for data_dir in (medium_dir, odd_dir):
        approx_pdf = profiling.approx_audience_sizes(spark, data_dir).toPandas()
        exact_pdf = run_sql(data_dir, profiling_sql.EXACT_AUDIENCE_SIZES).to_pandas()
        merged_pdf = approx_pdf.merge(exact_pdf, on=["category", "rating_count"])
        assert len(merged_pdf) == len(approx_pdf) == len(exact_pdf)
        assert np.allclose(
            merged_pdf.rater_estimate, merged_pdf.raters, rtol=0.03, atol=1
        )
