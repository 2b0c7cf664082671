"""A literal per-sample calculation of the rolling statistics, used as the test oracle."""

from __future__ import annotations

import math

import numpy as np


def dense_rates(epochs, hz):
    e = np.array(sorted(set(int(x) for x in epochs if x is not None and x >= 1)), dtype=np.int64)
    t = e / float(hz)
    dt = np.full(len(e), np.nan)
    dt[1:] = t[1:] - t[:-1]
    bpm = 60.0 / dt
    area = np.full(len(e), np.nan)
    area[2:] = dt[2:] * (bpm[2:] + bpm[1:-1]) / 2.0
    return e, t, dt, bpm, area


def _sd(values):
    v = [x for x in values if x is not None and not math.isnan(x)]
    if len(v) < 2:
        return None
    m = sum(v) / len(v)
    return math.sqrt(sum((x - m) ** 2 for x in v) / (len(v) - 1))


def _mean(values):
    v = [x for x in values if x is not None and not math.isnan(x)]
    return sum(v) / len(v) if v else None


def dense_rolling(epochs, hz, window, early_area=False, plausible=None):
    """Statistics at every sample 1..last event; returns dict sample -> tuple of stats.

    Rates outside the ``plausible`` range are masked first; the last one inside is carried on.
    """
    e, t, dt, bpm, area = dense_rates(epochs, hz)
    if plausible is not None:
        bpm = np.where((bpm >= plausible[0]) & (bpm <= plausible[1]), bpm, np.nan)
        area[2:] = dt[2:] * (bpm[2:] + bpm[1:-1]) / 2.0
    last = int(e[-1])
    pos = {int(x): i for i, x in enumerate(e)}
    fill = [None] * (last + 1)
    cur = None
    for s in range(1, last + 1):
        if s in pos:
            v = bpm[pos[s]]
            if not math.isnan(v):
                cur = v
        fill[s] = cur
    W = window
    auc = [None] * (last + 1)
    for s in range(1, last + 1):
        idx = [pos[u] for u in range(max(1, s - W + 1), s + 1) if u in pos]
        if not idx:
            val = 0.0
        else:
            total = sum(area[i] for i in idx if not math.isnan(area[i]))
            span = t[max(idx)] - t[min(idx)]
            val = None if span == 0 else total / span
        auc[s] = val if early_area or s >= W else None
    out = {}
    for s in range(1, last + 1):
        if s < W:
            out[s] = (None,) * 8
            continue
        idx = [pos[u] for u in range(s - W + 1, s + 1) if u in pos]
        rates = [bpm[i] for i in idx if not math.isnan(bpm[i])]
        fills = [fill[u] for u in range(s - W + 1, s + 1) if fill[u] is not None]
        aucs = [auc[u] for u in range(s - W + 1, s + 1)]
        auc_sd = None if any(a is None for a in aucs) else _sd(aucs)
        out[s] = (
            len(rates), _mean(rates), _sd(rates), len(fills), _mean(fills), _sd(fills), auc[s], auc_sd,
        )
    return out
