"""Preparation jobs against SQL; linear fits and cross-validation against NumPy."""

import numpy as np
import pytest
from conftest import assert_same, duck, sf_dir

from hestia.plans import training as t

SQL_CASES = [
    (t.train_test_split, t.TRAIN_TEST_SPLIT_SQL),
    (t.assign_folds, t.ASSIGN_FOLDS_SQL),
    (t.standard_scale, t.STANDARD_SCALE_SQL),
    (t.prepare_training_data, t.PREPARE_TRAINING_DATA_SQL),
    (t.write_splits, t.WRITE_SPLITS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_job_matches_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert_same(job(spark, path), duck(path), sql)


def usable_frame(folder):
    con = duck(sf_dir(folder))
    df = con.sql(f"WITH {t.USABLE_CTE} SELECT * FROM usable ORDER BY record_id").df()
    return df


def standardized(df):
    x = df[t.FEATURES].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    return (x - mu) / sd, df[t.LABEL].to_numpy(float)


def coefficients(frame):
    d = {r.term: r.coefficient for r in frame.collect()}
    return d["intercept"], np.array([d[f] for f in t.FEATURES])


def brute_lasso(z, y, l1, l2, sweeps=20000):
    n, p = z.shape
    zc, yc = z - z.mean(0), y - y.mean()
    w = np.zeros(p)
    for _ in range(sweeps):
        old = w.copy()
        for j in range(p):
            r = yc - zc @ w + zc[:, j] * w[j]
            rho = zc[:, j] @ r
            w[j] = np.sign(rho) * max(abs(rho) - n * l1, 0) / (zc[:, j] @ zc[:, j] + n * l2)
        if np.max(np.abs(w - old)) < 1e-12:
            break
    return w


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_linear_fits_match_numpy(spark, folder):
    z, y = standardized(usable_frame(folder))
    n, p = z.shape
    a = np.column_stack([np.ones(n), z])
    ols = np.linalg.lstsq(a, y, rcond=None)[0]
    b0, w = coefficients(t.fit_ols(spark, sf_dir(folder)))
    assert np.allclose([b0, *w], ols, rtol=1e-7, atol=1e-6)
    zc, yc = z - z.mean(0), y - y.mean()
    ridge = np.linalg.solve(zc.T @ zc + np.eye(p), zc.T @ yc)
    b0, w = coefficients(t.fit_ridge(spark, sf_dir(folder)))
    assert np.allclose(w, ridge, rtol=1e-7, atol=1e-6) and np.isclose(b0, y.mean())
    for job, l1, l2 in ((t.fit_lasso, 1.0, 0.0), (t.fit_elastic_net, 0.5, 0.5)):
        b0, w = coefficients(job(spark, sf_dir(folder)))
        assert np.allclose(w, brute_lasso(z, y, l1, l2), rtol=1e-6, atol=1e-4)


def test_cross_validation_matches_numpy(spark):
    df = usable_frame("sf0.01")
    n = len(df)
    sizes = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    bounds = np.cumsum([0] + sizes)
    x, y = df[t.FEATURES].to_numpy(float), df[t.LABEL].to_numpy(float)

    def fold_r2(alpha):
        out = []
        for k in range(5):
            test = np.zeros(n, bool)
            test[bounds[k]:bounds[k + 1]] = True
            xt, yt = x[~test], y[~test]
            mu, sd = xt.mean(0), xt.std(0)
            sd[sd == 0] = 1
            zt = (xt - mu) / sd
            zc = zt - zt.mean(0)
            w = np.linalg.solve(zc.T @ zc + alpha * np.eye(8), zc.T @ (yt - yt.mean()))
            pred = yt.mean() + ((x[test] - mu) / sd) @ w
            out.append(1 - ((y[test] - pred) ** 2).sum() / (len(pred) * y[test].var()))
        return np.array(out)

    cv = {r.fold: r for r in t.cross_validate(spark, sf_dir("sf0.01")).collect()}
    ref = fold_r2(0.0)
    for k in range(5):
        assert cv[k].rows == sizes[k]
        assert np.isclose(cv[k].r2, ref[k], rtol=1e-8)
    assert np.isclose(cv[-1].r2, ref.mean()) and np.isclose(cv[-1].r2_std, ref.std())
    grid = {r.alpha: r for r in t.grid_search(spark, sf_dir("sf0.01")).collect()}
    for a in t.RIDGE_GRID:
        ref = fold_r2(a)
        assert np.isclose(grid[a].mean_r2, ref.mean(), rtol=1e-8)
        assert np.isclose(grid[a].std_r2, ref.std(), rtol=1e-6, atol=1e-12)
    assert sum(r.is_best for r in grid.values()) == 1


def test_random_search_takes_the_whole_space(spark):
    rows = t.random_search(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == 100
    assert np.allclose(sorted(r.alpha for r in rows), np.logspace(-3, 3, 100))
    assert sorted(r["rank"] for r in rows) == list(range(1, 101))


def test_tune_refit_evaluate_law(spark):
    r = t.tune_refit_evaluate(spark, sf_dir("sf0.01")).collect()[0]
    assert r.best_alpha in t.RIDGE_GRID
    assert r.test_rmse >= r.test_mae >= 0
    con = duck(sf_dir("sf0.01"))
    df = con.sql(f"WITH {t.SPLIT_CTE} SELECT * FROM split").df()
    tr, te = df[df.split == "train"], df[df.split == "test"]
    x, y = tr[t.FEATURES].to_numpy(float), tr[t.LABEL].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    zc = (x - mu) / sd
    zc = zc - zc.mean(0)
    w = np.linalg.solve(zc.T @ zc + r.best_alpha * np.eye(8), zc.T @ (y - y.mean()))
    pred = y.mean() + ((te[t.FEATURES].to_numpy(float) - mu) / sd) @ w
    e = te[t.LABEL].to_numpy(float) - pred
    assert np.isclose(r.test_rmse, np.sqrt((e ** 2).mean()), rtol=1e-8)
    assert np.isclose(r.test_mae, np.abs(e).mean(), rtol=1e-8)
    assert np.isclose(r.test_r2, 1 - (e ** 2).mean() / te[t.LABEL].var(ddof=0), rtol=1e-8)


def test_coefficient_ranking_and_roundtrip(spark):
    ranks = t.coefficient_ranking(spark, sf_dir("sf0.01")).collect()
    assert sorted(r["rank"] for r in ranks) == list(range(1, 9))
    by_rank = sorted(ranks, key=lambda r: r["rank"])
    assert all(a.abs_coefficient >= b.abs_coefficient for a, b in zip(by_rank, by_rank[1:]))
    rows = t.model_roundtrip(spark, sf_dir("sf0.01")).collect()
    assert len(rows) == len(usable_frame("sf0.01"))
    assert all(r.prediction_before == r.prediction_after for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_segment_model_quality_matches_numpy(spark, folder):
    df = usable_frame(folder)
    got = {r.segment: r for r in t.segment_model_quality(spark, sf_dir(folder)).collect()}
    groups = df.groupby(df.ocean_proximity.fillna("<null>"))
    assert len(got) == groups.ngroups
    for seg, g in groups:
        r = got[None if seg == "<null>" else seg]
        assert r.rows == len(g)
        if len(g) < 10:
            assert r.r2 is None and r.decision == "REJECT"
            continue
        x = np.column_stack([np.ones(len(g)), g[t.FEATURES].to_numpy(float)])
        y = g[t.LABEL].to_numpy(float)
        pred = x @ np.linalg.lstsq(x, y, rcond=None)[0]
        assert np.isclose(r.r2, 1 - ((y - pred) ** 2).mean() / y.var(), rtol=1e-6)


def test_grid_search_linear_against_direct_fits(spark):
    got = {(r.model_type, r.alpha, r.l1_ratio): r for r in t.grid_search_linear(spark, sf_dir()).collect()}
    assert len(got) == 31
    rows = t.usable(spark, sf_dir()).orderBy("record_id").toPandas()
    x, y = rows[t.FEATURES].to_numpy(float), rows[t.LABEL].to_numpy(float) / 100_000
    parts = np.array_split(np.arange(len(y)), 5)

    def score(alpha, ratio):
        out = []
        for part in parts:
            rest = np.setdiff1d(np.arange(len(y)), part)
            mu, sd = x[rest].mean(0), x[rest].std(0)
            w = brute_lasso((x[rest] - mu) / sd, y[rest], alpha * ratio, alpha * (1 - ratio))
            miss = y[part] - y[rest].mean() - ((x[part] - mu) / sd) @ w
            out.append(1 - (miss**2).sum() / (len(part) * y[part].var()))
        return np.mean(out), np.std(out)

    for kind, alpha, ratio in (("lasso", 0.1, 1.0), ("elastic", 0.1, 0.5), ("lasso", 100.0, 1.0)):
        r = got[kind, alpha, ratio]
        assert (r.mean_r2, r.std_r2) == pytest.approx(score(alpha, ratio), abs=1e-6)
    for kind, n in (("lasso", 6), ("elastic", 25)):
        mine = sorted((r for r in got.values() if r.model_type == kind), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, n + 1))
        assert all(a.mean_r2 > b.mean_r2 - 1e-9 for a, b in zip(mine, mine[1:]))
    assert got["lasso", 10.0, 1.0]["rank"] < got["lasso", 100.0, 1.0]["rank"]  # all coefficients are 0: a tie
