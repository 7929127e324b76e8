"""ARIMA with outside regressors: fitted once by least squares, then run forward with fixed coefficients."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np

#: 5% point of the KPSS statistic for a series around a constant level.
KPSS_LIMIT = 0.463


@dataclass(frozen=True)
class Arima:
    """Orders and coefficients: constant, own lags, earlier errors, regressors (none if they had to go)."""

    p: int
    d: int
    q: int
    aicc: float
    coefficients: np.ndarray
    with_regressors: bool


def wanders(y: np.ndarray) -> bool:
    """Whether the KPSS test rejects that ``y`` stays around one level, so that its steps should be modelled."""
    n, e = len(y), y - y.mean()
    lags = int(4 * (n / 100) ** 0.25)
    spread = (e @ e + 2 * sum((1 - j / (lags + 1)) * (e[j:] @ e[:-j]) for j in range(1, lags + 1))) / n
    return bool(spread > 1e-12 and (np.cumsum(e) ** 2).sum() / (n * n * spread) > KPSS_LIMIT)


def _lagged(v: np.ndarray, order: int, start: int) -> list[np.ndarray]:
    return [v[start - j : len(v) - j] for j in range(1, order + 1)]


def fit(y: np.ndarray, x: np.ndarray, max_p: int = 3, max_q: int = 2) -> Arima | None:
    """The order with the least AICc, or None if ``y`` is too short for any.

    Differencing is settled first and all orders are scored on the same rows, so their
    AICc values can be compared.  Earlier errors are estimated by a long autoregression.
    Regressors that the rows cannot tell apart, or that never vary, are left out.
    """
    d = int(len(y) > 2 and wanders(y))
    z, x = np.diff(y, n=d), x[d:]
    long = min(max_p + max_q, len(z) // 4)
    start = max(long + max_q, max_p)
    n = len(z) - start
    if n < 4:
        return None
    errors = np.zeros(len(z))
    design = np.column_stack([np.ones(len(z) - long), *_lagged(z, long, long)])
    errors[long:] = z[long:] - design @ np.linalg.lstsq(design, z[long:], rcond=None)[0]

    level = np.ones(n)
    with_regressors = np.linalg.matrix_rank(np.column_stack([level, x[start:]])) == x.shape[1] + 1
    best = None
    for p, q in itertools.product(range(max_p + 1), range(max_q + 1)):
        design = np.column_stack([level, *_lagged(z, p, start), *_lagged(errors, q, start), *([x[start:]] if with_regressors else [])])
        k = design.shape[1] + 1
        if n <= k + 1 or np.linalg.matrix_rank(design) < k - 1:
            continue
        found = np.linalg.lstsq(design, z[start:], rcond=None)[0]
        if q and np.abs(np.roots([1.0, *found[1 + p : 1 + p + q]])).max() >= 1:
            continue  # errors would grow without end when the model is run forward
        left = z[start:] - design @ found
        aicc = n * np.log(max(left @ left / n, 1e-12)) + 2 * k * n / (n - k - 1)
        if best is None or aicc < best.aicc:
            best = Arima(p, d, q, float(aicc), found, with_regressors)
    return best


def one_step(model: Arima, y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Forecast of every ``y`` from the values before it and its own regressors; NaN where too few came before."""
    p, d, q = model.p, model.d, model.q
    z = np.diff(y, n=d)
    constant, own, past, outside = np.split(model.coefficients, [1, 1 + p, 1 + p + q])
    base = constant + (x[d:] @ outside if model.with_regressors else np.zeros(len(z)))
    forecast, errors = np.full(len(z), np.nan), np.zeros(len(z) + q)
    for t in range(p, len(z)):
        forecast[t] = base[t] + own @ z[t - p : t][::-1] + past @ errors[t : t + q][::-1]
        errors[t + q] = z[t] - forecast[t]
    return np.concatenate([np.full(d, np.nan), forecast + y[:-1] if d else forecast])
