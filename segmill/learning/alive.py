"""The BG/NBD "buy till you die" model (Fader, Hardie and Lee, Marketing Science 24(2), 2005).

A customer's active days occur at a gamma-distributed rate (``r``, ``alpha``). After each, the customer may drop
out permanently with a beta-distributed probability (``a``, ``b``). An account's history consists of ``x`` (repeat
active days), ``t_x`` (days from the first active day to the last) and ``age`` (days since the first).

The likelihood is maximised by Newton's method. One Spark aggregation over the distinct histories computes
its value, gradient and Hessian, so the fit converges in about ten passes.
"""

import math
from dataclasses import asdict, astuple, dataclass
from datetime import date, datetime, time
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmill.functions.times import instant
from segmill.operators.cohorts import get_active_accounts
from segmill.operators.ledger import prepare_ledger
from segmill.sources.schemas import prepare_accounts
from segmill.sources.scratch import materialize

_R, _ALPHA, _A, _B = range(4)
_PARAM_INDEX_PAIRS = list(combinations_with_replacement(range(4), 2))
_MAX_STEP = 2.0
_MIN_CURVATURE = 1e-9


class NotConvergedError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


@dataclass(frozen=True)
class AliveModel:
    r: float
    alpha: float
    a: float
    b: float

    def log_odds_gone(self) -> Column:
        """Return the log odds of dropout for an account with ``x > 0``. Log space avoids overflow."""
        x = F.col("x")
        return F.ln(self.a / (self.b + (x - 1))) + (self.r + x) * self.log_silence()

    def log_silence(self) -> Column:
        return F.ln((self.alpha + F.col("age")) / (self.alpha + F.col("t_x")))

    def p_alive(self) -> Column:
        return F.when(F.col("x") == 0, 1.0).otherwise(
            1 / (1 + F.exp(self.log_odds_gone()))
        )


@dataclass
class _Likelihood:
    """A log-likelihood with its gradient and Hessian (``curvature``) with respect to the four parameters."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    def add_logs(
        self, weights: np.ndarray, terms: np.ndarray, param_indices: list[int]
    ) -> None:
        """Add ``sum(weights * ln(terms))``, where each term is a constant plus the parameters at ``param_indices``."""
        self.value += weights @ np.log(terms)
        self.gradient[param_indices] += weights @ (1 / terms)
        self.curvature[np.ix_(param_indices, param_indices)] -= weights @ (1 / terms**2)


def build_activity_histories(
    accounts: DataFrame, transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Compute ``x``, ``t_x`` and ``age`` for each active account with transactions in ``[start, end)``."""
    tdate, day = F.col("tdate"), F.col("day")
    start_ts, end_ts = (
        instant(datetime.combine(bound, time.min)) for bound in (start, end)
    )
    ledger = prepare_ledger(transactions).filter((tdate >= start_ts) & (tdate < end_ts))
    histories = (
        ledger.select("aid", tdate.cast("date").alias("day"))
        .distinct()
        .groupBy("aid")
        .agg(
            (F.count("*") - 1).alias("x"),
            F.datediff(F.max(day), F.min(day)).cast("long").alias("t_x"),
            F.datediff(F.lit(end), F.min(day)).cast("long").alias("age"),
        )
    )
    return histories.join(
        get_active_accounts(prepare_accounts(accounts)).select("aid"), "aid"
    )


def predict_alive_probabilities(
    accounts: DataFrame, transactions: DataFrame, start: date, end: date
) -> DataFrame:
    """Return each history with the globally fitted parameters and ``p_alive``, the probability it has not churned."""
    histories = materialize(
        build_activity_histories(accounts, transactions, start, end)
    )
    model = fit_alive_model(histories)
    param_cols = {name: F.lit(value) for name, value in asdict(model).items()}
    return histories.withColumns({**param_cols, "p_alive": model.p_alive()})


def fit_alive_model(
    histories: DataFrame, tolerance: float = 1e-6, max_passes: int = 60
) -> AliveModel:
    """Fit by maximum likelihood, stopping when a step's predicted improvement is below ``tolerance`` per account.

    Raises:
        NotConvergedError: The fit did not converge within ``max_passes`` over the histories.
    """
    history_counts = materialize(
        histories.groupBy("x", "t_x", "age").agg(F.count("*").alias("accounts"))
    )
    # Safe to collect: both marginals have at most one row per day of the observation period.
    by_x = np.array(history_counts.groupBy("x").agg(F.sum("accounts")).collect())
    by_age = history_counts.groupBy("age").agg(
        F.sum("accounts"), F.sum(F.col("accounts") * F.col("x"))
    )
    by_age = np.array(sorted(by_age.collect()), dtype=float)
    if not len(by_x):
        return AliveModel(1.0, 1.0, 1.0, 1.0)
    num_accounts = by_x[:, 1].sum()

    def evaluate(params: np.ndarray) -> _Likelihood:
        model = AliveModel(*params.tolist())
        likelihood = _compute_dropout_terms(history_counts, model)
        _add_marginal_terms(likelihood, model, by_x, by_age)
        return likelihood

    days_per_visit = (by_age[:, 0] @ by_age[:, 1]) / max(by_age[:, 2].sum(), 1)
    params = np.array([1.0, days_per_visit, 1.0, 1.0])
    best = evaluate(params)
    step = _newton_step(params, best)
    passes = 0
    while not step @ (best.gradient * params) < tolerance * num_accounts:
        if (passes := passes + 1) > max_passes:
            raise NotConvergedError(
                f"the fit is still moving after {max_passes} passes, at {params.tolist()}"
            )
        candidate = evaluate(params * np.exp(step))
        if candidate.value > best.value:
            params, best = params * np.exp(step), candidate
            step = _newton_step(params, best)
        else:
            step = step / 2
    return AliveModel(*params.tolist())


def _newton_step(params: np.ndarray, likelihood: _Likelihood) -> np.ndarray:
    """Compute a Newton step in log space to keep the parameters positive. It ascends even near a saddle point."""
    gradient = likelihood.gradient * params
    eigenvalues, eigenvectors = np.linalg.eigh(
        likelihood.curvature * np.outer(params, params) + np.diag(gradient)
    )
    step = eigenvectors @ (
        eigenvectors.T @ gradient / np.maximum(np.abs(eigenvalues), _MIN_CURVATURE)
    )
    return step / max(1.0, np.abs(step).max() / _MAX_STEP)


def _compute_dropout_terms(history_counts: DataFrame, model: AliveModel) -> _Likelihood:
    """Compute the sum of ln(1 + dropout odds), the part of the log-likelihood that requires full histories."""
    x = F.col("x")
    log_odds = F.col("log_odds")
    p_dropout = F.col("gone")
    inv_age = 1 / (model.alpha + F.col("age"))
    inv_t_x = 1 / (model.alpha + F.col("t_x"))
    inv_b = 1 / (model.b + (x - 1))
    grad = [
        model.log_silence(),
        (model.r + x) * (inv_age - inv_t_x),
        F.lit(1 / model.a),
        -inv_b,
    ]
    second_derivs = {
        (_R, _ALPHA): inv_age - inv_t_x,
        (_ALPHA, _ALPHA): (model.r + x) * (inv_t_x * inv_t_x - inv_age * inv_age),
        (_A, _A): -1 / model.a**2,
        (_B, _B): inv_b * inv_b,
    }
    terms = [
        F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds))),
        *(p_dropout * deriv for deriv in grad),
        *(
            p_dropout
            * ((1 - p_dropout) * grad[i] * grad[j] + second_derivs.get((i, j), 0))
            for i, j in _PARAM_INDEX_PAIRS
        ),
    ]
    repeat_df = history_counts.filter(x > 0).withColumn(
        "log_odds", model.log_odds_gone()
    )
    sums = repeat_df.withColumn("gone", 1 / (1 + F.exp(-log_odds))).agg(
        *(F.sum(F.col("accounts") * t) for t in terms)
    )
    value, *derivatives = (term_sum or 0.0 for term_sum in sums.first())
    hessian = np.zeros((4, 4))
    for (i, j), second_deriv in zip(_PARAM_INDEX_PAIRS, derivatives[4:]):
        hessian[i, j] = hessian[j, i] = second_deriv
    return _Likelihood(value, np.array(derivatives[:4]), hessian)


def _add_marginal_terms(
    likelihood: _Likelihood, model: AliveModel, by_x: np.ndarray, by_age: np.ndarray
) -> None:
    """Add the log-likelihood terms that depend only on ``x`` or on totals per ``age``."""
    r, alpha, a, b = astuple(model)

    # A ratio of gamma functions expands to a product whose k-th factor applies to every account with x > k.
    x_counts = np.bincount(by_x[:, 0], by_x[:, 1])
    k = np.arange(len(x_counts))
    tail_counts = x_counts.sum() - x_counts.cumsum()
    likelihood.add_logs(tail_counts, r + k, [_R])
    likelihood.add_logs(tail_counts, b + k, [_B])
    likelihood.add_logs(-tail_counts, a + b + k, [_A, _B])

    # Add the sum of r ln(alpha) - (r + x) ln(alpha + age).
    age, account_counts, repeat_counts = by_age.T
    likelihood.add_logs(
        np.array([r * account_counts.sum()]), np.array([alpha]), [_ALPHA]
    )
    likelihood.add_logs(-(r * account_counts + repeat_counts), alpha + age, [_ALPHA])
    likelihood.gradient[_R] += account_counts @ (math.log(alpha) - np.log(alpha + age))
    likelihood.curvature[[_R, _ALPHA], [_ALPHA, _R]] += account_counts @ (
        1 / alpha - 1 / (alpha + age)
    )
