"""Estimates student ability and question difficulty on one scale with a regularised Rasch model.

The probability of a correct answer is ``1 / (1 + exp(difficulty - ability))``. The fit minimises
the negative log-likelihood plus an L2 penalty of half the sum of squared parameters.

There is one parameter per student and per question, too many for one machine, so they are stored
in a DataFrame. Each pass sends the parameters to the answers, which are not reshuffled, and sums
the gradient; only a few scalar aggregates are collected to the driver. The optimiser is memoryless
BFGS (Shanno, 1978) preconditioned by the Hessian's diagonal, and converges in ten to twenty passes.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, exp, lit, when

from examlake.models.tiling import PARAMETER_KEY, Tiling, tiled
from examlake.operators.joins import skew_join
from examlake.reports import blocks
from examlake.sources.scratch import IterationStore
from examlake.sources.tables import Tables

_PARAMETER_COLUMNS = [*PARAMETER_KEY, "is_student"]
# A relative loss increase below this is floating-point noise from a different summation order.
_LOSS_TOLERANCE = 1e-10


def _grade_selections(picks: DataFrame, choice: DataFrame) -> DataFrame:
    """Grade the selections in ``picks``, excluding questions that have no correct choice."""
    gradable_questions = blocks.answer_key(choice).select("question_id")
    return blocks.grade_answers(
        skew_join(picks, gradable_questions, ["question_id"], "left_semi"), choice
    )


def _loss_terms(
    ability: np.ndarray, difficulty: np.ndarray, mark: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each answer's contribution to the loss and to its student's gradient and curvature."""
    logit = ability - difficulty
    loss_if_wrong = np.logaddexp(0, logit)
    probability = np.exp(logit - loss_if_wrong)
    return (
        loss_if_wrong - mark * logit,
        probability - mark,
        probability * (1 - probability),
    )


def _evaluate_at_origin(answers: Tiling) -> DataFrame:
    """Return the initial optimiser state, evaluated with every parameter at 0."""
    zeros = dict.fromkeys(("value", "last_value", "last_gradient"), lit(0.0))
    initial_params = answers.roster.select(*_PARAMETER_COLUMNS).withColumns(zeros)
    return answers.sums(initial_params, _loss_terms, with_nameless=True)


def _evaluate(answers: Tiling, params: DataFrame) -> DataFrame:
    """Add each parameter's regularised gradient, curvature and loss contribution to ``params``."""
    value = col("value")
    penalties = {"gradient": value, "curvature": lit(1.0), "loss": value * value / 2}
    return answers.sums(params, _loss_terms).withColumns(
        {name: col(name) + penalty for name, penalty in penalties.items()}
    )


def _question_newton_step() -> Column:
    """Return the Newton step for question parameters, and 0 for student parameters."""
    return when(col("is_student"), 0.0).otherwise(-col("gradient") / col("curvature"))


def _totals() -> list[Column]:
    """Return the scalar aggregates used to check convergence and compute the next step.

    ``s`` is the previous step, ``y`` the resulting change in gradient, ``g`` the gradient and
    ``h`` the curvature.
    """
    g, h = col("gradient"), col("curvature")
    s = col("value") - col("last_value")
    y = g - col("last_gradient")
    return [
        coalesce(F.max(F.abs(g)), lit(0.0)).alias("steepest"),
        F.max(when(col("is_student"), F.abs(g))).alias("steepest student"),
        F.sum("loss").alias("loss"),
        F.sum(s * g).alias("s.g"),
        F.sum(s * y).alias("s.y"),
        F.sum(y * g / h).alias("y.g/h"),
        F.sum(y * y / h).alias("y.y/h"),
        avg(g / h).alias("mean g/h"),
        avg(y / h).alias("mean y/h"),
        avg(_question_newton_step()).alias("mean question move"),
    ]


def _move(totals: dict[str, float], enough: float) -> Column:
    """Return each parameter's next step, given the gradient tolerance ``enough``.

    Steps are centred on 0: shifting all parameters equally changes no probability, so the penalty
    keeps their sum at 0.
    """
    if totals["steepest student"] <= enough:
        # Questions with many answers have large gradients even near the optimum and converge last.
        return _question_newton_step() - totals["mean question move"]
    alpha, beta, scale = 0.0, 0.0, 1.0
    if totals["s.y"] > 0:
        alpha = totals["s.g"] / totals["s.y"]
        beta = totals["y.g/h"] / totals["y.y/h"] - alpha
        scale = totals["s.y"] / totals["y.y/h"]
    g = col("gradient")
    newton = (g - alpha * (g - col("last_gradient"))) / col("curvature")
    mean_newton = totals["mean g/h"] - alpha * totals["mean y/h"]
    return scale * (mean_newton - newton) + (beta - alpha) * (
        col("value") - col("last_value")
    )


def _apply_step(state: DataFrame, step: Column) -> DataFrame:
    """Apply ``step`` to the parameters, recording their previous values and gradients."""
    return state.select(
        *_PARAMETER_COLUMNS,
        (col("value") + step).alias("value"),
        col("value").alias("last_value"),
        col("gradient").alias("last_gradient"),
    )


def _halve_step(state: DataFrame) -> DataFrame:
    """Backtrack to the midpoint of a step that increased the loss."""
    midpoint = (col("value") + col("last_value")) / 2
    return state.select(
        *_PARAMETER_COLUMNS, midpoint.alias("value"), "last_value", "last_gradient"
    )


def _to_odds(state: DataFrame, parameter_index: DataFrame) -> DataFrame:
    kind = when(col("is_student"), "student").otherwise("question").alias("kind")
    joined = parameter_index.join(state, _PARAMETER_COLUMNS)
    return joined.select(
        kind, "row_id", "answers", "right_answers", exp("value").alias("odds")
    )


def calibrate_ability_difficulty(
    tables: Tables, tolerance: float = 0.02, max_passes: int = 500
) -> DataFrame:
    """Return ``odds`` for each student and question: the exponential of ability or difficulty.

    All odds are within a relative ``tolerance`` of the optimum. The Hessian is the identity plus a
    graph Laplacian, so the largest absolute gradient bounds every parameter's distance from the
    optimum. The fit iterates until that bound meets the tolerance.
    """
    store = IterationStore(tables.spark)
    gradient_tolerance = math.log1p(tolerance)
    with tiled(
        tables.answer, lambda selections: _grade_selections(selections, tables.choice)
    ) as answers:
        candidate, best_loss = _evaluate_at_origin(answers), math.inf
        for _ in range(max_passes):
            observation = Observation()
            state = store.advance(candidate.observe(observation, *_totals()))
            totals = observation.get
            if totals["steepest"] <= gradient_tolerance:
                return store.advance(_to_odds(state, answers.roster))
            if totals["loss"] <= best_loss * (1 + _LOSS_TOLERANCE):
                params, best_loss = (
                    _apply_step(state, _move(totals, gradient_tolerance)),
                    totals["loss"],
                )
            else:
                params = _halve_step(state)
            candidate = _evaluate(answers, params)
    raise RuntimeError(f"the calibration did not converge in {max_passes} passes")
