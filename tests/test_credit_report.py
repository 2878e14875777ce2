"""The report on the balance models describes their predictions for held-out card holders."""

import os

import numpy as np
import pytest

from quarry.operators.factorization import initial_factors, solve_side
from quarry.plans import credit


def test_report_describes_the_predictions(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    rows = {r["model"]: r for r in credit.credit_model_report(spark, root).collect()}
    scored = credit.credit_balance_regression(spark, root).toPandas().astype({"balance": float})
    y, p = scored["balance"].to_numpy(), scored["prediction"].to_numpy()
    assert rows["ols"]["n_test"] == len(y)
    assert rows["ols"]["mse"] == pytest.approx(np.mean((y - p) ** 2))
    assert rows["ols"]["r2"] == pytest.approx(1 - np.mean((y - p) ** 2) / y.var())
    assert rows["ols"]["r2"] >= 0.75 and rows["elastic_net"]["r2"] >= 0.65 and rows["mean"]["r2"] <= 0
