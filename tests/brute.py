"""Brute-force pandas / NumPy versions of the per-tag baseline, used as test oracles.

They follow the definitions directly: dense one-hot design per tag, ``numpy.linalg.lstsq``
on the centred training system, and R² from its definition. Only for small inputs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

OFFSET_S = 8 * 3600


def points(readings: pd.DataFrame) -> pd.DataFrame:
    r = readings[readings["value"].notna() & ~np.isnan(readings["value"].astype(float))]
    return r.groupby(["tag_id", "epoch_s"], as_index=False)["value"].mean()


def calendar(df: pd.DataFrame) -> pd.DataFrame:
    t = pd.to_datetime(df["epoch_s"] + OFFSET_S, unit="s")
    out = df.copy()
    out["month"] = t.dt.month
    out["day"] = t.dt.day
    out["hour"] = t.dt.hour
    out["minute"] = t.dt.minute
    out["weekday"] = t.dt.weekday
    out["workday"] = (out["weekday"] < 5).astype(int)
    out["Time"] = t.dt.strftime("%H:%M:%S")
    return out


def split(pts: pd.DataFrame, seed: int = 42, keys=("tag_id",)) -> pd.DataFrame:
    out = []
    for _, g in pts.groupby(list(keys)):
        g = g.copy()
        g["_h"] = [hashlib.md5(f"{seed}:{t}:{e}".encode()).hexdigest() for t, e in zip(g["tag_id"], g["epoch_s"])]
        g = g.sort_values(["_h", "epoch_s"])
        n = len(g)
        g["rank"] = np.arange(1, n + 1)
        g["is_train"] = g["rank"] > (3 * n + 9) // 10
        out.append(g.drop(columns="_h"))
    return pd.concat(out, ignore_index=True)


def _r2(y, f):
    if len(y) < 2:
        return None
    sse = float(((y - f) ** 2).sum())
    if y.min() == y.max():
        return 1.0 if sse == 0 else 0.0
    return 1.0 - sse / float(((y - y.mean()) ** 2).sum())


def fit(readings: pd.DataFrame):
    """Returns (models, predictions) for every tag with at least two points."""
    return fit_points(points(readings), ["tag_id"])


def fit_points(pts: pd.DataFrame, keys):
    """Dense least squares per series of unique (keys, epoch_s, value) points."""
    keys = list(keys)
    pts = calendar(split(pts, keys=keys))
    models, preds = [], []
    for key, g in pts.groupby(keys):
        if len(g) < 2:
            continue
        cols = [g["workday"].to_numpy(float)]
        for f in ("month", "day", "hour", "minute", "weekday"):
            for lvl in sorted(g[f].unique()):
                cols.append((g[f] == lvl).to_numpy(float))
        X = np.column_stack(cols)
        y = g["value"].to_numpy(float)
        tr = g["is_train"].to_numpy()
        Xt, yt = X[tr], y[tr]
        mu, ym = Xt.mean(axis=0), yt.mean()
        if yt.min() == yt.max():
            beta = np.zeros(X.shape[1])
            intercept = float(yt[0])
        else:
            beta = np.linalg.lstsq(Xt - mu, yt - ym, rcond=1e-10)[0]
            intercept = float(ym - mu @ beta)
        fitted = intercept + X @ beta
        row = dict(zip(keys, key if isinstance(key, tuple) else (key,)))
        row.update({"n_train": int(tr.sum()), "n_test": int((~tr).sum()),
                    "intercept": intercept, "r2_train": _r2(yt, fitted[tr]),
                    "r2_test": _r2(y[~tr], fitted[~tr])})
        models.append(row)
        p = g[[*keys, "epoch_s", "value", "is_train", "Time", "weekday"]].copy()
        p["fitted"] = fitted
        preds.append(p)
    return pd.DataFrame(models), pd.concat(preds, ignore_index=True)


def channel(name: str) -> str:
    import re
    s = re.sub(r"[\x21\x23-\x7E！]", "", name)
    s = s.replace("（", " ").replace("）", " ").replace("，", " ")
    return s.strip()


def _value(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(v) if isinstance(v, str) and v.strip() else None
    except ValueError:
        return None


def history_with_payloads(base: str, lo: int, hi: int) -> pd.DataFrame:
    """Usable landed rows in [lo, hi), plus, for (tag, time) keys without one, the value of the
    latest fetch that has a value, whatever range its response was requested for."""
    import json
    r = pd.read_parquet(f"{base}/readings.parquet")
    r = r[r["value"].notna() & ~np.isnan(r["value"].astype(float)) & (r["epoch_s"] >= lo) & (r["epoch_s"] < hi)]
    p = pd.read_parquet(f"{base}/payloads.parquet")
    best = {}
    for row in p.itertuples(index=False):
        try:
            arr = json.loads(row.body) if row.body is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            if not isinstance(e, dict) or e.get("TagId") is None or e.get("Time") is None:
                continue
            v = _value(e.get("Value"))
            t = int(e["Time"])
            if v is None or not (lo <= t < hi):
                continue
            key, rank = (int(e["TagId"]), t), (pd.Timestamp(row.fetched_at), int(row.request_id), pos)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, v)
    landed = set(zip(r["tag_id"], r["epoch_s"]))
    extra = [(k[0], k[1], v) for k, (_, v) in best.items() if k not in landed]
    extra = pd.DataFrame(extra, columns=["tag_id", "epoch_s", "value"])
    return pd.concat([r[["tag_id", "epoch_s", "value"]], extra], ignore_index=True)


def job_points(base: str, readings: pd.DataFrame | None = None, slot_s: int | None = None) -> pd.DataFrame:
    """Aligned, masked, gated points per (job, device, tag), straight from the definitions."""
    rd = lambda t: pd.read_parquet(f"{base}/{t}.parquet")
    jobs, hier, dt, tags = rd("jobs"), rd("hierarchy"), rd("device_tags"), rd("tags")
    r = rd("readings") if readings is None else readings
    jobs = jobs.drop_duplicates()
    jobs = jobs.merge(hier[["id", "customer_id"]].rename(columns={"id": "building_id"}), on="building_id")
    day0 = pd.Timestamp("1970-01-01")
    jobs["start_s"] = [(pd.Timestamp(d) - day0).days * 86400 - OFFSET_S for d in jobs["create_time"]]
    jobs["end_s"] = [(pd.Timestamp(d) - day0).days * 86400 - OFFSET_S for d in jobs["trigger_time"]]
    jobs = jobs[jobs["start_s"] < jobs["end_s"]]
    typed = set(tags.loc[tags["type"] == 2, "id"])
    cat = dt[dt["name"].notna() & dt["tag_id"].isin(typed)].drop_duplicates()
    cat = cat.assign(channel=[channel(n) for n in cat["name"]])
    jt = jobs.merge(cat, on="customer_id")
    r = r[r["value"].notna() & ~np.isnan(r["value"].astype(float))]
    x = jt.merge(r, on="tag_id")
    x = x[(x["epoch_s"] >= x["start_s"]) & (x["epoch_s"] < x["end_s"])]
    if slot_s:
        x = x.assign(epoch_s=(2 * x["epoch_s"] + slot_s) // (2 * slot_s) * slot_s)
    jk = ["building_id", "create_time", "trigger_time", "device_id"]
    out = []
    for key, g in x.groupby(jk):
        cells = g.groupby(["epoch_s", "channel"])["value"].mean().unstack("channel").fillna(0.0)
        if len(cells) * g["tag_id"].nunique() <= 100:
            continue
        if "负载率" in cells.columns:
            low = cells["负载率"] < 15
            for c in ("三相电流不平衡", "系统电流谐波", "电流谐波"):
                if c in cells.columns:
                    cells.loc[low, c] = np.nan
        for tag, ch in g[["tag_id", "channel"]].drop_duplicates().itertuples(index=False):
            s = cells[ch].dropna()
            out.append(pd.DataFrame({**dict(zip(jk, key)), "tag_id": tag, "epoch_s": s.index, "value": s.to_numpy()}))
    return pd.concat(out, ignore_index=True)


def curve(preds: pd.DataFrame, models: pd.DataFrame, weekly: bool, keys=("tag_id",)) -> pd.DataFrame:
    keys = list(keys)
    reg = models[models["r2_train"].notna() & (models["r2_train"].astype(float) > 0.5)]
    p = preds.merge(reg[keys], on=keys)
    slots = [*keys, "weekday", "Time"] if weekly else [*keys, "Time"]
    prof = p.groupby(slots, as_index=False).agg(Value=("value", "mean"), FittedValue=("fitted", "mean"))
    prof["ResidualValue"] = (prof["Value"] - prof["FittedValue"]).abs()
    out = []
    for _, g in prof.groupby(keys):
        g = g.copy()
        g["Threhold1"] = np.percentile(g["ResidualValue"], 75)
        g["Threhold2"] = np.percentile(g["ResidualValue"], 90)
        g["RiskIndex"] = ((g["ResidualValue"] >= g["Threhold1"]).astype(int)
                          + (g["ResidualValue"] >= g["Threhold2"]).astype(int))
        out.append(g)
    res = pd.concat(out, ignore_index=True).merge(
        reg[[*keys, "r2_train"]].rename(columns={"r2_train": "FittedGoodness"}), on=keys)
    return res.rename(columns={"tag_id": "TagId", "weekday": "WeekDay"})
