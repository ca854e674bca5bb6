import numpy as np

from custvalue.operators import features as FE
from custvalue.plans import forecasts
from custvalue.plans.attributes import DEFAULT_AS_OF, customer_attributes
from custvalue.plans.features import split_attributes
from custvalue.sources.storage import read_history, read_snapshot
from custvalue.sources.tables import EVENT_TABLES, KEY, read_table, table_path


def _frame(df):
    return df.toPandas().set_index(KEY).sort_index()


def _design(frame, columns):
    return np.c_[np.ones(len(frame)), frame[columns].fillna(0).to_numpy(float)]


def _least_squares(design, y):
    unit = np.abs(design).max(axis=0)
    return np.linalg.lstsq(design / unit, y.to_numpy(float), rcond=None)[0] / unit


def test_stored_model_is_the_least_squares_fit(spark, sf001, tmp_path):
    got = _frame(forecasts.score_with_feature_table(spark, sf001, str(tmp_path)))
    fitted = FE.transform_from_rows(read_snapshot(spark, f"{tmp_path}/model/features"))
    attributes = customer_attributes(spark, sf001)
    train = _frame(fitted.apply(split_attributes(attributes).where("split = 'train'")))
    names = fitted.feature_names()
    weights = _least_squares(_design(train, names), train["total_spend"])
    everyone = _frame(fitted.apply(attributes))
    assert list(got.index) == list(everyone.index)
    np.testing.assert_allclose(got["predicted_target"], _design(everyone, names) @ weights, rtol=1e-6)


def test_backtest_is_the_least_squares_forecast(spark, sf001, tmp_path):
    got = _frame(forecasts.future_spend_backtest(spark, sf001, str(tmp_path)))

    def customers(moment):
        future = forecasts.orders_between(spark, sf001, moment, moment + 92 * 86_400)
        return _frame(forecasts.attributes_at(spark, sf001, moment).where("ordered").join(future, KEY, "left"))

    before, after = customers(forecasts.SUMMER), customers(forecasts.AUTUMN)
    names = forecasts.NUMERIC_ATTRIBUTES
    weights = _least_squares(_design(before, names), before["spend"].fillna(0))
    assert list(got.index) == list(after.index)
    np.testing.assert_allclose(got["predicted_target"], _design(after, names) @ weights, rtol=1e-6)
    assert (got["actual_target"] == after["spend"].fillna(0)).all()
    assert read_history(spark, f"{tmp_path}/metrics").count() == 1


def test_propensity_is_the_penalised_optimum(spark, sf001, tmp_path):
    got = _frame(forecasts.purchase_propensity(spark, sf001, str(tmp_path)))
    names = forecasts.NUMERIC_ATTRIBUTES

    def design(moment):
        rows = _frame(forecasts.attributes_at(spark, sf001, moment))
        rows[names] = np.sign(rows[names]) * np.log1p(rows[names].abs())
        return rows.index, _design(rows, names)

    ids, x = design(forecasts.AUTUMN)
    buyers = _frame(forecasts.orders_between(spark, sf001, forecasts.AUTUMN, DEFAULT_AS_OF)).index
    y = ids.isin(buyers).astype(float)
    weights, penalty = np.zeros(x.shape[1]), np.r_[0, np.full(len(names), 0.02)]
    for _ in range(30):  # Newton steps
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + penalty * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(penalty), gradient)
    ids, x = design(DEFAULT_AS_OF)
    assert list(got.index) == list(ids)
    np.testing.assert_allclose(got["purchase_probability"], 1 / (1 + np.exp(-x @ weights)), atol=1e-6)


def test_later_events_change_no_feature(spark, odd, tmp_path):
    for name in ("profiles", *EVENT_TABLES):
        rows = read_table(spark, odd, name)
        if name in EVENT_TABLES:
            rows = rows.where(f"time < {forecasts.AUTUMN}")
        rows.write.parquet(table_path(str(tmp_path), name))
    want = forecasts.attributes_at(spark, odd, forecasts.AUTUMN)
    got = forecasts.attributes_at(spark, str(tmp_path), forecasts.AUTUMN)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_a_stored_fit_keeps_every_part(spark):
    fitted = FE.FeatureTransform(KEY, "spend", {"orders": (0.0, 3.5)}, {"top": ["b", "a"]}, {"all": ["z"]}, False, "spend_ln")
    assert FE.transform_from_rows(FE.transform_rows(spark, fitted)) == fitted
