"""Model tests against brute-force solutions, ground truth and holdout data."""

from datetime import timedelta
from math import lgamma, log
from random import Random

import numpy as np
import pytest

from hyetal.functions.utc import midnight
from hyetal.models import climates, gamma, suspects
from hyetal.queries import modelling
from hyetal.queries.statements import load_sql
from tests.duck import assert_matches_sql, connect
from tests.odd_inputs import generate_edge_case_tables
from tests.rows import (
    READINGS_SCHEMA,
    at,
    make_df,
    mm,
    collect_sorted_rows,
    write_inputs,
)

HOURLY_RAINFALL_SQL = f"({load_sql('plausible_hours')})"
DAILY_TOTALS_SQL = f"""(
    SELECT city, hour_ts::DATE AS day, sum(rainfall_mm)::DECIMAL(16, 2) AS total_mm
    FROM {HOURLY_RAINFALL_SQL} GROUP BY ALL
)"""
HOLDOUT_START_SQL = f"DATE '{modelling.HOLDOUT_START_DATE}'"
FEATURES_SCHEMA = "city STRING, wet_share DOUBLE, intensity DOUBLE"


def estimate_shape_by_bisection(totals: np.ndarray) -> float:
    target = log(totals.mean()) - np.log(totals).mean()
    low = 1e-3
    high = 1e3
    for _ in range(80):
        k = (low * high) ** 0.5
        digamma = (lgamma(k * 1.00001) - lgamma(k * 0.99999)) / (k * 0.00002)
        low, high = (k, high) if log(k) - digamma > target else (low, k)
    return low


def test_gamma_fit_solves_likelihood_equation(spark, medium_inputs):
    sql = f"SELECT city, list(total_mm::DOUBLE) FROM {DAILY_TOTALS_SQL} WHERE total_mm > 0 GROUP BY 1"
    totals = connect(medium_inputs).sql(sql).fetchall()
    wet_totals = {city: np.array(days) for city, days in totals if len(days) >= 10}
    fits = collect_sorted_rows(modelling.fit_rain_distribution(spark, medium_inputs))
    assert [city for city, *_ in fits] == sorted(wet_totals)
    for city, *fit in fits:
        mean = wet_totals[city].mean()
        shape = estimate_shape_by_bisection(wet_totals[city])
        assert fit == pytest.approx(
            [len(wet_totals[city]), mean, shape, mean / shape], rel=1e-7
        )


def test_gamma_fit_handles_extreme_inputs(spark):
    totals = {
        "equal": [0.07] * 12,
        "few": [0, -1, *range(1, 10)],
        "narrow": [12000] * 5 + [11999.99] * 5,
        "wide": [0.01] * 30 + [12000],
    }
    rows = [(city, mm(x)) for city, values in totals.items() for x in values]
    daily_df = make_df(spark, "city STRING, total_mm DECIMAL(16,2)", rows)
    assert dict(
        collect_sorted_rows(gamma.fit_gamma(daily_df), "city", "gamma_shape")
    ) == pytest.approx(
        {
            "narrow": (11999.995 / 0.005) ** 2,
            "wide": estimate_shape_by_bisection(np.array(totals["wide"])),
        }
    )


def test_climate_clusters_are_compact_and_converged(spark, large_inputs):
    result_df = modelling.cluster_city_climates(spark, large_inputs)
    expected_sql = f"""
        SELECT city, avg((rainfall_mm > 0)::INT) AS wet_share,
               coalesce(avg(ln(1 + rainfall_mm)) FILTER (rainfall_mm > 0), 0) AS intensity
        FROM {HOURLY_RAINFALL_SQL} GROUP BY city HAVING count(*) >= 168
    """
    assert_matches_sql(result_df.drop("cluster_no"), large_inputs, expected_sql)

    cities_pdf = result_df.toPandas()
    points = cities_pdf[["wet_share", "intensity"]].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(cities_pdf.cluster_no) == set(range(5))
    centroids = np.array(
        [points[cities_pdf.cluster_no == n].mean(axis=0) for n in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cities_pdf.cluster_no).mean() >= 0.99
    assert ((points - centroids[cities_pdf.cluster_no]) ** 2).sum() <= 0.3 * (
        points**2
    ).sum()


@pytest.mark.parametrize(
    "shares", [[0.1], [0.1, 0.2, 0.3], [0.0, 1e-5, 1e-3, 0.1, 1.0]]
)
def test_few_distinct_climates_each_get_a_cluster(spark, shares):
    rows = [(f"C{n}", share, 0.1) for n, share in enumerate(shares + [shares[0]] * 300)]
    result_df = climates.cluster_climates(make_df(spark, FEATURES_SCHEMA, rows))
    assignments = set(collect_sorted_rows(result_df, "wet_share", "cluster_no"))
    assert (
        len(assignments) == len({cluster for _, cluster in assignments}) == len(shares)
    )


@pytest.mark.parametrize("size", ["medium_inputs", "large_inputs"])
def test_next_hour_prediction_outperforms_baselines(spark, request, size):
    input_dir = request.getfixturevalue(size)
    result_df = modelling.predict_next_hour_rain(spark, input_dir)
    labels_sql = f"""
        WITH hours AS MATERIALIZED {HOURLY_RAINFALL_SQL}
        SELECT h.city, h.hour_ts, n.rainfall_mm > 0 AS next_wet
        FROM hours h
        LEFT JOIN hours n ON n.city = h.city AND n.hour_ts = h.hour_ts + INTERVAL 1 HOUR
        WHERE h.hour_ts >= {HOLDOUT_START_SQL}
    """
    assert_matches_sql(result_df.drop("p_next_wet"), input_dir, labels_sql)

    conn = connect(input_dir).register("result", result_df.toArrow())
    baseline_sql = f"SELECT avg((rainfall_mm > 0)::INT) FROM {HOURLY_RAINFALL_SQL} WHERE hour_ts < {HOLDOUT_START_SQL}"
    ((wet_share,),) = conn.sql(baseline_sql).fetchall()
    model_brier, persistence_brier, climatology_brier, in_range = conn.sql(f"""
        WITH hours AS MATERIALIZED {HOURLY_RAINFALL_SQL}
        SELECT avg((p_next_wet - next_wet::INT) ** 2),
               avg(((rainfall_mm > 0)::INT - next_wet::INT) ** 2),
               avg(({wet_share} - next_wet::INT) ** 2),
               bool_and((p_next_wet BETWEEN 0 AND 1) IS TRUE)
        FROM result LEFT JOIN hours USING (city, hour_ts)
    """).fetchall()[0]
    assert in_range and model_brier <= 0.95 * min(persistence_brier, climatology_brier)


@pytest.mark.parametrize("size", ["medium_inputs", "large_inputs"])
def test_next_day_forecast_outperforms_baselines(spark, request, size):
    input_dir = request.getfixturevalue(size)
    result_df = modelling.forecast_next_day_total(spark, input_dir)
    labels_sql = f"""
        SELECT d.*, n.total_mm AS next_mm
        FROM {DAILY_TOTALS_SQL} d LEFT JOIN {DAILY_TOTALS_SQL} n ON n.city = d.city AND n.day = d.day + 1
        WHERE d.day >= {HOLDOUT_START_SQL}
    """
    assert_matches_sql(result_df.drop("forecast_mm"), input_dir, labels_sql)

    conn = connect(input_dir).register("result", result_df.toArrow())
    baseline_sql = f"SELECT avg(ln(1 + total_mm)) FROM {DAILY_TOTALS_SQL} WHERE day < {HOLDOUT_START_SQL}"
    ((mean_log_total,),) = conn.sql(baseline_sql).fetchall()
    model_msle, persistence_msle, constant_msle, in_range = conn.sql(f"""
        SELECT avg((ln(1 + forecast_mm) - ln(1 + next_mm)) ** 2),
               avg((ln(1 + total_mm) - ln(1 + next_mm)) ** 2),
               avg(({mean_log_total} - ln(1 + next_mm)) ** 2),
               bool_and((isfinite(forecast_mm) AND forecast_mm >= 0) IS TRUE)
        FROM result
    """).fetchall()[0]
    assert in_range and model_msle < min(persistence_msle, constant_msle)


@pytest.mark.parametrize(
    ("query", "time", "estimate"),
    [
        (modelling.predict_next_hour_rain, "hour_ts", "p_next_wet"),
        (modelling.forecast_next_day_total, "day", "forecast_mm"),
    ],
)
def test_future_readings_do_not_leak_into_predictions(
    spark, odd_inputs, tmp_path, query, time, estimate
):
    earlier_rows = [
        row
        for row in generate_edge_case_tables(seed=7)["rainfall"]
        if row[2] < at("07-30 00:00")
    ]
    as_of_predictions, full_predictions = (
        {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                query(spark, input_dir), "city", time, estimate
            )
        }
        for input_dir in (write_inputs(tmp_path, rainfall=earlier_rows), odd_inputs)
    )
    assert len(as_of_predictions) > 20
    assert as_of_predictions == pytest.approx(
        {key: full_predictions[key] for key in as_of_predictions}
    )


@pytest.mark.parametrize("history", [[], [0, 0, 0], [1, 1, 4]])
def test_forecasts_handle_insufficient_history(spark, tmp_path, history):
    holdout_start = midnight(modelling.HOLDOUT_START_DATE)
    days = enumerate([*history, 2], start=-len(history))
    rows = [
        (n, "A", holdout_start + timedelta(days=n), mm(amount), None)
        for n, amount in days
    ]
    input_dir = write_inputs(tmp_path, rainfall=rows)
    ((probability,),) = collect_sorted_rows(
        modelling.predict_next_hour_rain(spark, input_dir), "p_next_wet"
    )
    ((total,),) = collect_sorted_rows(
        modelling.forecast_next_day_total(spark, input_dir), "forecast_mm"
    )
    assert 0 <= probability <= 1 and 0 <= total <= 24 * 500


def test_detects_injected_gauge_faults_in_simulated_storms(spark):
    rng, rows, injected_faults = Random(5), [], {}
    for city, interval_seconds in (
        ("often", 600),
        ("hourly", 3600),
        ("many gauges", 100),
    ):
        level, amounts = 0.0, []
        for _ in range(3000):
            level = 0.98 * level + rng.gauss(0, (interval_seconds / 30_000) ** 0.5)
            amounts.append(round(min(np.expm1(max(level - 0.3, 0)), 400), 2))
        times = [
            at("06-01 00:00") + timedelta(seconds=n * interval_seconds)
            for n in range(3000)
        ]
        spike_index = next(
            n for n in range(1000, 3000) if not any(amounts[n - 12 : n + 12])
        )
        faults = {spike_index: (120, "spike")} | dict.fromkeys(
            range(600, 720), (3.33, "stuck")
        )
        for n, (amounts[n], fault) in faults.items():
            injected_faults[city, times[n]] = fault
        rows += [
            (city, time, mm(amount))
            for time, amount in zip(times, amounts, strict=True)
        ]
    rows += [("alone", at("06-01 00:00"), mm(4)), ("often", at("05-01 00:00"), mm(501))]

    scored_rows = collect_sorted_rows(
        suspects.score_readings(make_df(spark, READINGS_SCHEMA, rows))
    )
    assert len(scored_rows) == len(rows) - 1
    assert all(score >= 0 for *_, score, _ in scored_rows)
    assert {
        (city, time): fault for city, time, *_, fault in scored_rows if fault
    } == injected_faults


def test_faults_are_not_masked_by_adjacent_faults_or_gaps(spark):
    rng, rows, injected_faults = Random(6), [], set()
    faults = {f"burst of {n}": [480 + 3 * k for k in range(n)] for n in range(2, 7)}
    faults |= {
        "low burst": [40, 45, 41],
        "held high": [499] * 3,
        "held low": [3.33] * 6,
    }
    for city, amounts in (faults | {"after a gap": [499]}).items():
        drizzle = [round(rng.uniform(0.01, 0.6), 2) * (n % 50 < 20) for n in range(600)]
        series = dict(enumerate(drizzle)) | dict(enumerate(amounts, start=310))
        for n, amount in series.items():
            time = at("06-01 00:00") + timedelta(minutes=10 * n)
            if city != "after a gap" or n == 310 or abs(n - 310) > 42:
                rows.append((city, time, mm(amount)))
            if 310 <= n < 310 + len(amounts):
                injected_faults.add((city, time))

    scored_rows = collect_sorted_rows(
        suspects.score_readings(make_df(spark, READINGS_SCHEMA, rows))
    )
    assert {
        (city, time) for city, time, *_, fault in scored_rows if fault
    } == injected_faults


def test_sample_storms_produce_no_false_positives(spark, medium_inputs):
    """The only faults in the sample are jumps from zero to the gauge maximum of 500 mm."""
    scored_df = modelling.score_suspect_readings(spark, medium_inputs)
    flags_df = scored_df.selectExpr("rainfall_mm = 500", "fault IS NOT NULL").distinct()
    assert collect_sorted_rows(flags_df) == [(False, False), (True, True)]
