"""Similar films, recommendations, sessions, segments and effects against direct computations."""

import os

import numpy as np
import pytest
from compare import duck

from quarry.operators import effects, factorization
from quarry.operators.factorization import best_unseen
from quarry.plans import  retail


def test_best_unseen_matches_the_full_product(spark):
    rng = np.random.default_rng(3)
    u, v = rng.integers(-2, 3, (50, 4)).astype(float), rng.integers(-2, 3, (70, 4)).astype(float)  # many ties
    users, items = (
        spark.createDataFrame([(i * 10**10, x.tolist()) for i, x in enumerate(m)], f"{name} long, factor array<double>")
        for name, m in (("user", u), ("item", v))
    )
    rated = {(int(a), int(b)) for a, b in zip(rng.integers(0, 50, 900), rng.integers(0, 70, 900))} | {(0, i) for i in range(65)}
    cells = spark.createDataFrame([(a * 10**10, b * 10**10) for a, b in rated], "user long, item long")
    expected = []
    for i, scores in enumerate(u @ v.T):
        open_items = sorted((-s, j) for j, s in enumerate(scores) if (i, j) not in rated)[:10]
        expected += [(i * 10**10, k, j * 10**10, -s) for k, (s, j) in enumerate(open_items, 1)]
    found = best_unseen(users, items, cells, "user", "item", block=16).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def dense_effects(rows, terms, amount):
    """Least squares over a column per level; also the levels in the order of their baselines."""
    levels = []
    for t in terms:
        counts = rows[t].map(lambda v: ("", v)[v is not None] if v is not None else None).value_counts(dropna=False)
        order = sorted(counts.items(), key=lambda c: (-c[1], not isinstance(c[0], str), str(c[0]).encode()))
        levels += [(t, v if isinstance(v, str) else None, n, i == 0) for i, (v, n) in enumerate(order)]
    own = lambda t, v: rows[t].isna() if v is None else rows[t] == v
    design = np.stack([np.ones(len(rows)), *(own(t, v) for t, v, _, base in levels if not base)], axis=1).astype(float)
    return levels, design, rows[amount].to_numpy(float)


@pytest.mark.parametrize("dependent", [False, True])
def test_effects_match_a_dense_solution(spark, dependent):
    import pandas as pd

    rng = np.random.default_rng(7)
    rows = pd.DataFrame({"a": rng.choice(["x", "y", " y", "z"], 400), "b": rng.choice(["1", "2", ""], 400), "c": rng.choice(["p", "q"], 400)})
    rows.loc[::9, "a"] = None
    if dependent:
        rows["c"] = np.where(rows["b"] == "1", "p", "q")
    rows["amount"] = rng.integers(0, 100, 400) + 50 * (rows["b"] == "2")
    df = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "a string, b string, c string, amount int")
    found = {(r["term"], r["level"]): r for r in effects.category_effects(df, "amount ~ a + b + c").collect()}
    levels, design, amount = dense_effects(rows.astype(object).where(rows.notna(), None), ["a", "b", "c"], "amount")
    assert len(found) == len(levels) + 1 and found["intercept", None]["n_rows"] == 400
    assert all(found[t, v]["n_rows"] == n and (not base or found[t, v]["effect"] == 0) for t, v, n, base in levels)
    solved = np.array([found["intercept", None]["effect"], *(found[t, v]["effect"] for t, v, _, base in levels if not base)])
    best = np.linalg.lstsq(design, amount, rcond=None)[0]
    assert design @ solved == pytest.approx(design @ best, abs=1e-6)
    if not dependent:
        assert solved == pytest.approx(best, abs=1e-6)


def test_retail_effects_of_given_formulas(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    everything = retail.retail_purchase_effects(spark, root).toPandas()
    assert set(everything["term"]) == {"intercept", *effects.parse_formula(retail.EFFECTS_FORMULA)[1]}
    small = retail.retail_purchase_effects(spark, root, "purchase ~ gender").toPandas().set_index(["term", "level"])
    means = duck(root).execute(
        "SELECT gender, avg(trim(purchase)::BIGINT) FROM retail_records WHERE regexp_full_match(trim(purchase), '-?[0-9]+') GROUP BY 1"
    ).fetchall()
    base = small.loc[("intercept",), "effect"].iloc[0]
    assert {g: base + small.loc[("gender", g), "effect"] for g, _ in means} == pytest.approx(dict(means))
    for wrong in ("purchase", "~ a", "y ~ a + a", "y ~ a +"):
        with pytest.raises(ValueError):
            effects.parse_formula(wrong)


def test_crowded_items_get_the_same_factors(spark, monkeypatch):
    monkeypatch.setattr(factorization, "CROWD", 1)
    rows = [(u, f, float(u * f % 5 + 1)) for u in range(30) for f in range(12) if f < 2 or (u + f) % 4 == 0]
    cells = spark.createDataFrame(rows, "user long, film long, rating double")
    users = factorization.initial_factors(cells.select("user").distinct(), "user", 3, 7)
    laid_out = factorization.lay_out(cells, "user", "film")
    assert {r["crowded"] for r in laid_out.collect()} == {True, False}
    plain, dealt = ({r["film"]: r["factor"] for r in factorization.solve_side(c, users, "user", "film", 3, 0.01).collect()} for c in (cells, laid_out))
    assert plain.keys() == dealt.keys() and all(dealt[f] == pytest.approx(plain[f], rel=1e-4) for f in plain)
