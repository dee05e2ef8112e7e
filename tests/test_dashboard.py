"""Tests for time series, trends and the JSON envelope. All payloads, valid or not, are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import SparkRuntimeException

from moodatlas.operators import payloads, trends
from moodatlas.plans import dashboard, stages
from moodatlas.plans.inputs_sql import DOCUMENTS
from moodatlas.schemas import RESULTS
from tests.builders import DAY, NEXT_DAY, make_document, make_df, write_tables
from tests.comparison import assert_rows, run_sql

ORDERED_USABLE_DOCUMENTS_SQL = f"""
WITH {DOCUMENTS} SELECT view, location, date, sentiment, count FROM usable ORDER BY date, doc_id
"""


def make_response_body(*points: str) -> str:
    return f'{{"documentResponse": [{", ".join(points)}]}}'


def point(extra_fields: str = '"count": 1') -> str:
    return f'{{"location": "Chile", "date": "2022-03-10", {extra_fields}}}'


def make_responses_df(spark, bodies):
    rows = [(index, "overall", None, 200, body) for index, body in enumerate(bodies)]
    return make_df(spark, rows, "api_responses").repartition(2)


def make_series_df(spark, values: dict[int, tuple[float | None, int]]):
    rows = [
        ("overall", "Chile", DAY + timedelta(offset), *value)
        for offset, value in values.items()
    ]
    return make_df(spark, rows, RESULTS)


def load_stored_points(data_dir: str) -> dict[tuple, list[dict]]:
    points = defaultdict(list)
    for view, location, day, sentiment, count in run_sql(
        data_dir, ORDERED_USABLE_DOCUMENTS_SQL
    ):
        timestamp = f"{day}T00:00:00.000Z"
        points[view, location].append(
            {
                "location": location,
                "date": timestamp,
                "sentiment": sentiment,
                "count": count,
            }
        )
    return points


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_payloads_contain_stored_points_in_order(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = dashboard.serve_result_payloads(spark, data_dir).collect()
    actual = {
        (row.view, row.location): (row.n_points, json.loads(row.payload))
        for row in rows
    }
    expected = load_stored_points(data_dir).items()
    assert actual == {
        key: (len(points), {"documentResponse": points}) for key, points in expected
    }


def test_concatenated_pages_match_full_payload(spark, awkward_dir):
    actual = defaultdict(list)
    pages_df = dashboard.serve_result_pages(spark, awkward_dir, page_size=7).orderBy(
        "page"
    )
    for view, location, page, n_points, payload in pages_df.collect():
        assert len(actual[view, location]) == 7 * (page - 1) and 1 <= n_points <= 7
        actual[view, location] += json.loads(payload)["documentResponse"]
    assert actual == load_stored_points(awkward_dir)


def test_payload_encoding_round_trips(spark, awkward_dir):
    responses_df = dashboard.serve_result_payloads(spark, awkward_dir).selectExpr(
        "0 AS response_id", "view AS view_name", "200 AS http_status", "payload"
    )
    decoded_df = payloads.decode_points(responses_df).drop("response_id", "position")
    assert_rows(decoded_df, run_sql(awkward_dir, ORDERED_USABLE_DOCUMENTS_SQL))


def test_response_validation_enforces_strict_json(spark):
    expected = {
        make_response_body(): "ok",
        f" \n{make_response_body(point())}\r\n": "ok",
        make_response_body(point('"count": "1", "count": 1')): "ok",
        make_response_body(point('"c\\u006funt": -0, "sentiment": null')): "ok",
        make_response_body(point('"count": 1, "sentiment": 1E-400')): "ok",
        make_response_body(point('"count": 1.0')): "bad_point",
        make_response_body(point('"count": 1e2')): "bad_point",
        make_response_body(point('"Count": 1')): "bad_point",
        make_response_body(point('"count": 1, "sentiment": "0.5"')): "bad_point",
        make_response_body(point(), "null"): "bad_point",
        f"[{make_response_body()}]": "no_envelope",
        json.dumps(make_response_body()): "no_envelope",
        "null": "no_envelope",
        make_response_body(point('"count": 1, "sentiment": NaN')): "bad_json",
        make_response_body(point('"count": 01')): "bad_json",
        make_response_body(point(), ""): "bad_json",
        make_response_body().replace('"', "'"): "bad_json",
        make_response_body() + " x": "bad_json",
        make_response_body() + ",0]": "bad_json",
        "": "bad_json",
    }
    rows = (
        payloads.validate_responses(make_responses_df(spark, expected))
        .orderBy("response_id")
        .collect()
    )
    assert dict(zip(expected, (row.verdict for row in rows))) == expected


def test_unparseable_payload_over_size_limit_raises(spark, monkeypatch):
    monkeypatch.setattr(payloads, "MAX_SAFE_PAYLOAD_BYTES", 50)
    large_body = make_response_body(point(), point())
    validated_df = payloads.validate_responses(
        make_responses_df(spark, [large_body, "{"])
    ).select("response_id", "verdict")
    assert_rows(validated_df, [(0, "ok"), (1, "bad_json")])
    with pytest.raises(
        SparkRuntimeException, match="response 0 is broken or too large"
    ):
        payloads.validate_responses(
            make_responses_df(spark, [large_body[:-1]])
        ).collect()


def test_invalid_value_does_not_affect_other_fields_or_points(spark):
    body = make_response_body(
        point('"count": "many", "sentiment": 1'), "7", point('"count": 1, "count": 2')
    )
    decoded_df = payloads.decode_points(make_responses_df(spark, [body])).drop(
        "response_id", "view"
    )
    expected = [
        (1, "Chile", DAY, 1.0, None),
        (2, *[None] * 4),
        (3, "Chile", DAY, None, 2),
    ]
    assert_rows(decoded_df, expected)


def test_cutoff_is_inclusive_and_later_series_are_empty(spark, tmp_path):
    documents = [
        make_document(1, str(DAY), 0.9),
        make_document(2, str(DAY), None),
        make_document(3, "2022-03-05", 0.25),
        make_document(4, str(NEXT_DAY), location="Peru"),
    ]
    data_dir = write_tables(tmp_path, store_documents=documents)
    points = [(date(2022, 3, 5), "05 Mar", 0.25), (DAY, "10 Mar", 0.0)]
    series_df = stages.country_series(spark, data_dir, cutoff=DAY)
    assert dict(series_df.drop("view").collect()) == {"Chile": points, "Peru": []}
    title = dashboard.chart_titles(spark, data_dir, cutoff=NEXT_DAY).first().title
    assert title == "Overall sentiment per country over time (10 Mar to 11 Mar)"
    assert dashboard.chart_titles(spark, data_dir, cutoff=date(2022, 3, 5)).isEmpty()


def test_country_series_keeps_latest_point_per_day(spark, awkward_dir):
    expected = defaultdict(dict)
    for view, location, day, sentiment, _ in run_sql(
        awkward_dir, ORDERED_USABLE_DOCUMENTS_SQL
    ):
        series = expected[view, location]
        if day <= DAY:
            series[day] = (day, f"{day.day:02} Mar", sentiment or 0.0)
    rows = stages.country_series(spark, awkward_dir, cutoff=DAY).collect()
    actual = {(row.view, row.location): row.points for row in rows}
    assert actual == {key: list(series.values()) for key, series in expected.items()}


def test_rolling_mean_includes_missing_dates(spark):
    smoothed_df = trends.compute_rolling_mean(
        make_series_df(spark, {0: (0.2, 1), 1: (0.6, 3), 4: (1.0, 2)}), days=2
    )
    actual = [
        (row.sentiment, row["count"]) for row in smoothed_df.orderBy("date").collect()
    ]
    expected = [(0.2, 1), (0.5, 4), (0.6, 3), (None, 0), (1.0, 2)]
    assert actual == [
        (pytest.approx(sentiment), count) for sentiment, count in expected
    ]


def test_shift_detection_requires_minimum_history_and_nonzero_variance(spark):
    def detect_shifts(history: list[float]):
        values = {offset: (value, 1) for offset, value in enumerate([*history, 0.9])}
        return trends.detect_sentiment_shifts(make_series_df(spark, values)).select(
            "baseline", "n_history", "z"
        )

    assert_rows(detect_shifts([0.4, 0.6] * 3 + [0.5]), [(0.5, 7, 4.0)])
    assert detect_shifts([0.4, 0.6] * 3).isEmpty()
    assert detect_shifts([0.1] * 9).isEmpty()
