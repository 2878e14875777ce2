"""Jobs without an equivalent SQL statement, checked against a direct
computation over collected rows of the small sample."""

import itertools
import json
import math
import os
from collections import Counter

import numpy as np
import pytest
from compare import duck

from quarry.plans import baskets, credit, feeds, films, pages, points, texts
from quarry.sources.schemas import PAGE_FEATURES
from quarry.streaming import points as point_streams


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _number(text):
    try:
        v = float(text.strip())
    except (AttributeError, ValueError):
        return 0.0
    return 0.0 if math.isnan(v) or math.isinf(v) else v


def test_linear_svm_matches_direct_steps(spark, root):
    rows = duck(root).execute(
        "SELECT urlid, label, alchemy_category_score, " + ", ".join(PAGE_FEATURES) + " FROM page_stats"
    ).fetchall()
    x = np.array([[_number(v) for v in r[2:]] for r in rows])
    z = np.array([2.0 * r[1] - 1 for r in rows])
    w = np.zeros(x.shape[1])
    for t in range(1, 11):
        eta = 1 / math.sqrt(t)
        active = z * (x @ w) < 1
        g = (x * (z * active)[:, None]).sum(axis=0) / len(z)
        w = (1 - 0.01 * eta) * w + eta * g
    want = dict(zip((r[0] for r in rows), x @ w))
    got = {r["urlid"]: (r["margin"], r["prediction"]) for r in pages.page_linear_svm(spark, root).collect()}
    assert set(got) == set(want)
    for k, (m, p) in got.items():
        assert m == pytest.approx(want[k], rel=1e-9, abs=1e-6)
        assert p == int(m > 0)


def _valid_points(root):
    lines = duck(root).execute("SELECT DISTINCT line_id, arrived_at, line FROM point_lines").fetchall()
    out = []
    for line_id, arrived, line in lines:
        halves = line.split("\t")
        if len(halves) != 2:
            continue
        try:
            y = float(halves[0])
            xs = [float(v) for v in halves[1].split(",")]
        except ValueError:
            continue
        if len(xs) != 100 or not all(math.isfinite(v) for v in xs + [y]):
            continue
        out.append((line_id, arrived, y, np.array(xs)))
    return out


def test_logistic_descent_matches_direct_steps(spark, root):
    pts = _valid_points(root)
    x = np.array([p[3][:10] for p in pts])
    y = np.array([1.0 if p[2] > 0 else -1.0 for p in pts])
    w = np.zeros(10)
    for _ in range(5):
        coef = (1 / (1 + np.exp(-y * (x @ w))) - 1) * y
        w = w - (x * coef[:, None]).sum(axis=0)
    got = sorted((r["feature"], r["weight"]) for r in points.point_logistic_descent(spark, root).collect())
    assert [f for f, _ in got] == list(range(1, 11))
    assert [v for _, v in got] == pytest.approx(list(w), rel=1e-9, abs=1e-9)


def _direct_online(pts, step):
    batches = {}
    for line_id, arrived, y, x in pts:
        start = int(arrived.timestamp()) // 10 * 10
        batches.setdefault(start, []).append((line_id, y, x))
    w = np.zeros(100)
    weights, mses, preds = {}, {}, {}
    with np.errstate(all="ignore"):
        for start in sorted(batches):
            xs = np.array([b[2] for b in batches[start]])
            ys = np.array([b[1] for b in batches[start]])
            r = xs @ w - ys
            mses[start] = float(np.mean(r * r))
            w = w - step * (xs * r[:, None]).mean(axis=0)
            weights[start] = w.copy()
            for line_id, _, x in batches[start]:
                preds[line_id] = float(x @ w)
    return weights, mses, preds


def _close(a, b):
    if not (math.isfinite(a) and math.isfinite(b)):
        return not math.isfinite(a) and not math.isfinite(b)
    return a == pytest.approx(b, rel=1e-7, abs=1e-7)


def test_online_regression_matches_direct_updates(spark, root, scratch):
    pts = _valid_points(root)
    out = point_streams.run_online_regression(spark, root, scratch)
    weights, _, preds = _direct_online(pts, 0.01)
    got_w = {int(r["batch_start"].timestamp()): r["weights"] for r in point_streams.read_weights(spark, out).collect()}
    assert set(got_w) == set(weights)
    for k, w in got_w.items():
        assert all(_close(a, b) for a, b in zip(w, weights[k]))
    got_p = {r["line_id"]: r["prediction"] for r in point_streams.read_predictions(spark, out).collect()}
    assert set(got_p) == set(preds)
    assert all(_close(got_p[k], preds[k]) for k in preds)
    for step in (0.01, 1.0):
        _, mses, _ = _direct_online(pts, step)
        got_m = {
            int(r["batch_start"].timestamp()): r["mse"]
            for r in point_streams.read_monitor(spark, out).collect() if r["step"] == step
        }
        assert set(got_m) == set(mses)
        assert all(_close(got_m[k], mses[k]) for k in mses if math.isfinite(mses[k]) and mses[k] < 1e250)


def test_frequent_itemsets_match_exhaustive_count(spark, root):
    lines = [r[0] for r in duck(root).execute("SELECT line FROM basket_lines").fetchall()]
    sets = [frozenset(p for p in line.split(" ") if p) for line in lines]
    need = math.ceil(0.3 * len(sets))
    items = Counter(i for s in sets for i in s)
    frequent_items = sorted(i for i, c in items.items() if c >= need)
    want = {}
    for k in range(1, len(frequent_items) + 1):
        found = False
        for combo in itertools.combinations(frequent_items, k):
            c = sum(1 for s in sets if s.issuperset(combo))
            if c >= need:
                want[tuple(combo)] = c
                found = True
        if not found:
            break
    got = {tuple(r["items"]): r["freq"] for r in baskets.frequent_itemsets(spark, root).collect()}
    assert got == want


def murmur3_32(data: bytes, seed: int = 42) -> int:
    c1, c2, h = 0xCC9E2D51, 0x1B873593, seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    k = 0
    for i, b in enumerate(data[n:]):
        k |= b << (8 * i)
    if len(data) - n:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_counts_match_murmur3(spark, root):
    tokens = {r["snippet_id"]: r["tokens"] for r in texts.text_tokens(spark, root).collect()}
    got = {r["snippet_id"]: (r["buckets"], r["counts"]) for r in texts.text_hashed_term_counts(spark, root).collect()}
    assert set(got) == set(tokens)
    for sid, toks in tokens.items():
        want = Counter(murmur3_32(t.encode("utf-8")) % 1000 for t in toks)
        assert got[sid][0] == sorted(want)
        assert got[sid][1] == [float(want[b]) for b in sorted(want)]
        assert sum(got[sid][1]) == len(toks)


def _json_fields(payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        return None, None, None, True
    if not isinstance(obj, dict):
        return None, None, None, True
    topic = obj.get("topic") if isinstance(obj.get("topic"), str) else None
    v = obj.get("value")
    value = v if isinstance(v, str) else (json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None)
    s = obj.get("seq")
    seq = s if isinstance(s, int) and not isinstance(s, bool) else None
    return topic, value, seq, False


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_json_extract_matches_python_json(spark, data_dir, sample):
    root = os.path.join(data_dir, sample)
    payloads = dict(duck(root).execute("SELECT DISTINCT msg_id, payload FROM feed_messages").fetchall())
    got = {r["msg_id"]: (r["p_topic"], r["p_value"], r["p_seq"], r["corrupt"]) for r in feeds.feed_json_extract(spark, root).collect()}
    assert set(got) == set(payloads)
    for k, p in payloads.items():
        assert got[k] == _json_fields(p), p


def test_credit_feature_vectors_match_pandas(spark, root):
    df = duck(root).execute("SELECT * FROM credit_profiles").df()
    kept = df.dropna(subset=credit.NUMERIC)
    codes = {}
    for c in credit.CATEGORICAL:
        counts = kept[c].value_counts()
        order = sorted(counts.index, key=lambda v: (-counts[v], v.encode()))
        codes[c] = {v: i for i, v in enumerate(order)}
    want = {}
    for _, r in kept.iterrows():
        vec = [float(r[c]) for c in credit.NUMERIC]
        for c in credit.CATEGORICAL:
            k = len(codes[c])
            vec += [1.0 if codes[c][r[c]] == i else 0.0 for i in range(k - 1)]
        want[int(r["user_id"])] = vec
    got = {r["user_id"]: r["features"] for r in credit.credit_feature_vectors(spark, root).collect()}
    assert got == want


def test_approx_median_rank_within_one_percent(spark, root):
    years = sorted(
        y for (y,) in duck(root).execute(f"SELECT {films.YEAR_SQL} FROM films").fetchall() if y != 1900
    )
    row = films.release_year_approx_median(spark, root).first()
    n = len(years)
    assert row["n"] == n
    ranks = [i + 1 for i, y in enumerate(years) if y == row["median_approx"]]
    middle = math.ceil(n / 2)
    assert any(abs(r - middle) <= 0.01 * n for r in ranks) or min(ranks) <= middle <= max(ranks)


def test_parsed_points_match_python_parse(spark, root):
    want = {p[0]: (p[2], list(p[3])) for p in _valid_points(root)}
    got = {r.line_id: (r.label, r.features) for r in point_streams.parse_labeled_points(spark, root).collect()}
    assert got == want


def test_coefficient_table_matches_closed_form(spark, root):
    from quarry.plans import sensors

    pairs = np.array(duck(root).execute(
        "SELECT speed, flow FROM sensor_readings WHERE speed IS NOT NULL AND flow IS NOT NULL"
    ).fetchall())
    x, y = pairs[:, 0], pairs[:, 1]
    n = len(x)
    sxx = ((x - x.mean()) ** 2).sum()
    slope = ((x - x.mean()) * (y - y.mean())).sum() / sxx
    intercept = y.mean() - slope * x.mean()
    s2 = ((y - intercept - slope * x) ** 2).sum() / (n - 2)
    se = {"speed": math.sqrt(s2 / sxx), "intercept": math.sqrt(s2 * (1 / n + x.mean() ** 2 / sxx))}
    coef = {"speed": slope, "intercept": intercept}
    got = {r.term: r for r in sensors.sensor_coefficient_table(spark, root).collect()}
    assert set(got) == {"speed", "intercept"}
    for term, r in got.items():
        assert r.coefficient == pytest.approx(coef[term], rel=1e-9)
        assert r.std_err == pytest.approx(se[term], rel=1e-6)
        assert r.t_value == pytest.approx(coef[term] / se[term], rel=1e-6)
        # With thousands of degrees of freedom Student's t is within 1e-3 of the normal.
        normal_p = math.erfc(abs(r.t_value) / math.sqrt(2))
        assert r.p_value == pytest.approx(normal_p, abs=1e-3)


def test_logistic_grid_search_reports_all_candidates(spark, data_dir):
    large = os.path.join(data_dir, "sf0.1")
    _, predictions, report = pages.grid_search(spark, large)
    assert len(report) == 20 and sum(1 for _, _, best in report if best) == 1
    best_score = max(s for _, s, _ in report)
    assert [s for _, s, best in report if best] == [best_score]
    acc = pages.accuracy(predictions, "label", "prediction").first()
    counts = [r["count"] for r in predictions.groupBy("label").count().collect()]
    assert acc["accuracy"] >= max(counts) / sum(counts)
