import math
from datetime import date

import numpy as np
import pytest

from starloom.plans.models import jobs, sql
from starloom.sources.catalog import read_table
from starloom.sources.warehouse import read_facts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_order_lines,
    collect_sorted_rows,
    run_sql,
)

KEY_COLUMNS = ["product_sk", "order_month"]
FEATURES = [*KEY_COLUMNS, "employee_sk", "customer_sk", "total_price"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def observed(data_dir):
    pdf = sort_by_key(run_sql(sql.MONTHLY_DEMAND, data_dir).to_pandas())
    return pdf.rename(columns=lambda name: name.removesuffix("_sum")).astype(float)


def sort_by_key(pdf):
    return pdf.sort_values(KEY_COLUMNS, ignore_index=True)


def fit_numpy_model(train_pdf):
    """Fit a NumPy reference model and return its coefficients (intercept last) and a prediction function."""
    feature_min = train_pdf[FEATURES].min()
    feature_max = train_pdf[FEATURES].max()

    def build_design_matrix(pdf):
        return (
            ((pdf[FEATURES] - feature_min) / (feature_max - feature_min))
            .fillna(0)
            .assign(intercept=1)
            .to_numpy()
        )

    coefficients = np.linalg.lstsq(
        build_design_matrix(train_pdf), train_pdf.quantity, rcond=1e-9
    )[0]
    return coefficients, lambda pdf: build_design_matrix(pdf) @ coefficients


def is_fraction_within_tolerance(flags, fraction):
    return abs(flags.sum() - fraction * len(flags)) <= 4 * math.sqrt(
        fraction * (1 - fraction) * len(flags)
    )


def test_regression_is_fitted_on_training_split_only(
    spark, data_dir, observed, output_dir
):
    scored_pdf = sort_by_key(
        jobs.demand_regression(spark, data_dir, output_dir).toPandas()
    )
    assert (
        scored_pdf[[*KEY_COLUMNS, "quantity"]] == observed[[*KEY_COLUMNS, "quantity"]]
    ).all(axis=None)
    assert is_fraction_within_tolerance(scored_pdf.is_test, 0.2)
    _, predict = fit_numpy_model(observed[~scored_pdf.is_test])
    assert list(scored_pdf.predicted_quantity) == pytest.approx(
        predict(observed), abs=1e-7 * observed.quantity.std()
    )

    test_pdf = observed[scored_pdf.is_test]
    mse = ((test_pdf.quantity - predict(test_pdf)) ** 2).mean()
    expected_metrics = pytest.approx((mse, 1 - mse / test_pdf.quantity.var(ddof=0)))
    assert list({*zip(scored_pdf.test_mse, scored_pdf.test_r2)}) == [expected_metrics]
    assert collect_sorted_rows(jobs.regression_metrics(spark, data_dir)) == [
        expected_metrics
    ]
    assert_matches_sql(
        read_table(spark, f"{output_dir}/demand_correlations"),
        sql.DEMAND_CORRELATIONS,
        data_dir,
    )


def test_actual_vs_predicted_matches_regression_for_five_lowest_product_keys(
    spark, data_dir
):
    scored_rows = jobs.demand_regression(spark, data_dir).collect()
    ranks = {
        key: rank
        for rank, key in enumerate(
            sorted({row.product_sk for row in scored_rows})[:5], start=1
        )
    }
    expected = [
        (
            row.product_sk,
            row.order_month,
            ranks[row.product_sk],
            row.quantity,
            row.predicted_quantity,
        )
        for row in scored_rows
        if row.product_sk in ranks
    ]
    assert_same_rows(jobs.demand_actual_vs_predicted(spark, data_dir), expected)


def test_saved_model_is_fitted_on_all_rows(spark, data_dir, observed, output_dir):
    coefficients, predict = fit_numpy_model(observed)
    terms_pdf = (
        jobs.demand_model_coefficients(spark, data_dir, output_dir)
        .toPandas()
        .set_index("term")
    )
    assert list(terms_pdf.coefficient[[*FEATURES, "intercept"]]) == pytest.approx(
        coefficients
    )
    assert list(terms_pdf.feature_min[FEATURES]) == list(observed[FEATURES].min())
    assert list(terms_pdf.feature_max[FEATURES]) == list(observed[FEATURES].max())
    scored_pdf = sort_by_key(
        jobs.demand_predictions(spark, data_dir, output_dir).toPandas()
    )
    assert list(scored_pdf.predicted_quantity) == pytest.approx(
        predict(observed), abs=1e-7 * observed.quantity.std()
    )


def test_scoring_new_data_does_not_refit_model(spark, make_data, output_dir):
    training_lines = make_order_lines(
        *({"product_sk": units, "product_quantity": units} for units in (1, 2, 3))
    )
    jobs.demand_model_coefficients(
        spark,
        make_data(dw_order_details=training_lines),
        output_dir,
        features=["total_price"],
    )
    scoring_dir = make_data(
        dw_order_details=make_order_lines({"product_listprice": 70})
    )
    assert_same_rows(
        jobs.demand_predictions(spark, scoring_dir, output_dir), [(1, 1, 1, 7.0)]
    )


def test_fits_one_model_per_category_with_enough_observations(
    spark, data_dir, observed
):
    category_by_product = dict(
        collect_sorted_rows(
            run_sql("SELECT product_sk, product_category FROM dw_product", data_dir)
        )
    )
    expected = []
    for category, pdf in observed.groupby(observed.product_sk.map(category_by_product)):
        mse = ((pdf.quantity - fit_numpy_model(pdf)[1](pdf)) ** 2).mean()
        if len(pdf) >= 12:
            expected.append(
                (
                    category,
                    len(pdf),
                    float(mse),
                    float(1 - mse / pdf.quantity.var(ddof=0)),
                )
            )
    assert expected
    assert_same_rows(
        jobs.demand_regression_by_category(spark, data_dir, min_observations=12),
        expected,
    )


def test_forecast_captures_yearly_seasonality_without_data_leakage(spark, make_data):
    months = [
        date(year, month, 1) for year in (2020, 2021, 2022) for month in range(1, 13)
    ]
    lines = [
        {"order_date": month, "product_quantity": month.month**2} for month in months
    ]
    outlier = {"order_date": months[-1], "product_quantity": 5000}
    forecasts_df = jobs.demand_forecast_backtest(
        spark, make_data(dw_order_details=make_order_lines(*lines, outlier))
    )
    expected = [(month, float(month.month**2)) for month in months[-12:]]
    assert_same_rows(forecasts_df.select("order_month", "predicted_quantity"), expected)


def test_holdout_fraction_is_within_tolerance_per_company_and_year(spark, data_dir):
    facts_df = read_facts(spark, data_dir)
    split_pdf = facts_df.join(
        jobs.holdout_split(spark, data_dir), "order_details_sk"
    ).toPandas()
    assert len(split_pdf) == facts_df.count()
    for _, pdf in [*split_pdf.groupby("source"), *split_pdf.groupby("order_year")]:
        assert is_fraction_within_tolerance(
            pdf.is_test_15, 0.15
        ) and is_fraction_within_tolerance(pdf.is_test_20, 0.2)
    assert is_fraction_within_tolerance(
        split_pdf.is_test_15 & split_pdf.is_test_20, 0.03
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.demand_regression,
        jobs.demand_actual_vs_predicted,
        jobs.demand_predictions,
        jobs.demand_regression_by_category,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
