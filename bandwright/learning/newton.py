"""Elastic-net multinomial logistic regression by distributed proximal Newton (Lee, Sun and Saunders, 2014).

The loss, gradient and Hessian are sums over cells. Each iteration runs one Spark job that computes partial sums over
bounded-size blocks for all unconverged fits. A fit's totals, a few hundred numbers, then determine its next step via
feature-sign search (Lee, Battle, Raina and Ng, 2007). A fit takes about six iterations, versus a hundred for L-BFGS.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bandwright.limits import BROADCAST_BYTES
from bandwright.operators.lookups import MaterializedTable

MAX_ITERATIONS = 100

# A fit has converged once the predicted decrease in its objective falls below this threshold.
TOLERANCE = 1e-11

# Convergence is quadratic for steps this small, so such a step is applied without another pass over the data.
_LAST_STEP = 1e-4

# Sentinel intercept for a class with no training rows. Its probability and all its sums are exactly 0.
NO_INTERCEPT = -1e9

# Replicate a fit once per block of its set. Including the block in the join key avoids skew from large sets.
EACH_BLOCK = "explode(sequence(0, n_blocks - 1)) AS block"

# The loss is invariant to a shift common to all classes, so its Hessian is singular without this ridge term.
_RIDGE = 1e-9

# Maximum rows a task processes at once. Each row has a Hessian, and a step holds about a dozen copies in memory.
_SLICE_ROWS = 256


def minimise(
    fits: DataFrame, blocks: DataFrame, partial_sums_bytes: int
) -> tuple[DataFrame, int]:
    """Optimise all `fits`, and return them with the number that did not converge.

    Each fit has a `set` and `candidate`, the set's `n_train` and `n_blocks`, `elastic_net`, `reg`, the feature code
    `scales`, and `coefficients` (the intercept and weights of each class). The result adds `objectives` and
    `is_converged`. Each row of `blocks` has a `set`, a `block` index, and `cells`, where a cell is an array of class,
    training row count, test row count and feature codes.

    If `partial_sums_bytes`, the total size of the per-block sums, is small, they are collected to the driver instead of
    shuffled. Both paths add them in block order, so the result is bitwise identical regardless of partitioning.
    """
    fits = fits.selectExpr(
        "*",
        "array_repeat(0D, size(coefficients)) AS step",
        "0D AS promised",
        "CAST(array() AS array<double>) AS objectives",
        "n_train = 0 AS is_converged",
    )
    spark = fits.sparkSession
    schema = fits.schema.toNullable()
    sums_schema = fits.schema.toNullable().add("block", "long").add("sums", "binary")

    if partial_sums_bytes <= BROADCAST_BYTES.of(spark) and (
        state := fits.toArrow().cast(to_arrow_schema(schema))
    ):
        for _ in range(MAX_ITERATIONS):
            if not (pending := state.filter(pc.invert(state["is_converged"]))):
                break
            joined = blocks.join(
                F.broadcast(spark.createDataFrame(pending.combine_chunks(), schema)),
                "set",
            )
            partial_sums = joined.mapInArrow(_sum_block_batches, sums_schema).toArrow()
            state = pa.concat_tables(
                [state.filter(state["is_converged"]), _newton_step(partial_sums)]
            )
        n_unconverged = state.filter(pc.invert(state["is_converged"])).num_rows
        return (
            F.broadcast(spark.createDataFrame(state.combine_chunks(), schema)),
            n_unconverged,
        )

    state = MaterializedTable(fits, n_pending=F.count_if(~F.col("is_converged")))
    for _ in range(MAX_ITERATIONS):
        if not state.measures["n_pending"]:
            break
        fits_per_block = state.rows.where("NOT is_converged").selectExpr(
            "*", EACH_BLOCK
        )
        partial_sums = blocks.join(fits_per_block, ["set", "block"]).mapInArrow(
            _sum_block_batches, sums_schema
        )
        sorted_sums = partial_sums.repartition("set", "candidate").sortWithinPartitions(
            "set", "candidate", "block"
        )
        updated = sorted_sums.mapInArrow(_newton_step_batches, schema).union(
            state.rows.where("is_converged")
        )
        state = MaterializedTable(
            updated.repartition("set", "candidate"),
            n_pending=F.count_if(~F.col("is_converged")),
        )
    return state.rows, state.measures["n_pending"]


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)


def _sum_block_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each row's `cells` with their partial `sums`, evaluated at the trial point ``coefficients + step``."""
    for batch in _slice_batches(batches):
        scales, trial_points = _lists_to_matrix(batch["scales"]), _lists_to_matrix(
            batch["coefficients"]
        ) + _lists_to_matrix(batch["step"])
        partial_sums = [
            _compute_loss_and_derivatives(
                _lists_to_matrix(cells.values), scale, trial_point
            ).tobytes()
            for cells, scale, trial_point in zip(batch["cells"], scales, trial_points)
        ]
        fits = batch.drop_columns(["block", "cells"])
        yield fits.append_column("block", batch["block"]).append_column(
            "sums", pa.array(partial_sums, pa.binary())
        )


def _compute_loss_and_derivatives(
    cells: np.ndarray, scales: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the log loss, gradient and Hessian over the cells' training rows as one flat array."""
    design = np.column_stack([np.ones(len(cells)), cells[:, 3:] * scales])
    counts = cells[:, 1:2]
    width = design.shape[1]
    logits = design @ coefficients.reshape(-1, width).T
    logits -= logits.max(axis=1, keepdims=True)
    log_p = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
    p = np.exp(log_p)
    observed = counts * (cells[:, :1] == np.arange(logits.shape[1]))

    # The Hessian block for classes a and b is the sum of p[a] * ((a == b) - p[b]) * outer(x, x).
    design_by_class = (p[:, :, None] * design[:, None]).reshape(len(cells), -1)
    weighted = (design_by_class * counts).T
    hessian = -(weighted @ design_by_class)
    for start in range(0, len(hessian), width):
        hessian[start : start + width, start : start + width] += (
            weighted[start : start + width] @ design
        )
    return np.hstack(
        [
            -(observed * log_p).sum(),
            ((p * counts - observed).T @ design).ravel(),
            hessian.ravel(),
        ]
    )


def _newton_step_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `_newton_step` to sorted partial sums. A fit may span batches, so the last total is carried over."""
    carryover = []
    for batch in _slice_batches(batches):
        totals = _sum_by_fit(pa.concat_tables([*carryover, pa.table(batch)]))
        carryover = [totals[-1:]]
        if len(totals) > 1:
            yield from _newton_step(totals[:-1]).to_batches()
    for last_total in carryover:
        yield from _newton_step(last_total).to_batches()


def _sum_by_fit(partial_sums: pa.Table) -> pa.Table:
    """Aggregate the per-block partial sums into one row per fit."""
    partial_sums = partial_sums.sort_by(
        [(name, "ascending") for name in ("set", "candidate", "block")]
    )
    sets = partial_sums["set"].to_numpy()
    candidates = partial_sums["candidate"].to_numpy()
    is_first = np.append(
        True, (sets[1:] != sets[:-1]) | (candidates[1:] != candidates[:-1])
    )
    block_sums = _unpack_sums(partial_sums["sums"])
    totals = np.zeros((is_first.sum(), block_sums.shape[1]))
    for fit_idx, block_sum in zip(np.cumsum(is_first) - 1, block_sums):
        totals[fit_idx] += block_sum
    return (
        partial_sums.drop_columns("sums")
        .filter(is_first)
        .append_column("sums", [[total.tobytes() for total in totals]])
    )


def _newton_step(partial_sums: pa.Table) -> pa.Table:
    """Accept each fit's step if it meets the Armijo condition and compute the next one. Otherwise halve the step."""
    fits = _sum_by_fit(partial_sums)
    theta = _lists_to_matrix(fits["coefficients"])
    step = _lists_to_matrix(fits["step"])
    histories = fits["objectives"].to_pylist()
    reg, l1_ratio, predicted_change, n_train = (
        fits[name].to_numpy() for name in ("reg", "elastic_net", "promised", "n_train")
    )
    n_params = theta.shape[1]
    trial_point = theta + step
    is_weight = np.arange(n_params) % (len(fits["scales"][0]) + 1) > 0
    l1 = np.outer(reg * l1_ratio, is_weight)
    l2 = np.outer(reg * (1 - l1_ratio), is_weight)
    loss, gradient, hessian = np.hsplit(
        _unpack_sums(fits["sums"]) / n_train[:, None], [1, 1 + n_params]
    )

    objective = (
        loss[:, 0]
        + np.vecdot(np.abs(trial_point), l1)
        + np.vecdot(trial_point**2, l2) / 2
    )
    accepted = (
        objective
        <= np.array([history[-1] if history else np.inf for history in histories])
        + 0.1 * predicted_change
    )
    theta = np.where(accepted[:, None], trial_point, theta)
    step = step / 2
    predicted_change = predicted_change / 2
    for fit_idx in np.flatnonzero(accepted):
        histories[fit_idx].append(objective[fit_idx])

    reg_hessian = hessian.reshape(-1, n_params, n_params) + (l2 + _RIDGE)[
        :, None
    ] * np.eye(n_params)
    reg_gradient = (gradient + l2 * trial_point)[accepted]
    l1 = l1[accepted]
    start = trial_point[accepted]
    solution = _minimise_quadratic(reg_hessian[accepted], reg_gradient, l1, start)
    step[accepted] = solution - start
    predicted_change[accepted] = np.vecdot(reg_gradient, solution - start) + np.vecdot(
        np.abs(solution) - np.abs(start), l1
    )

    is_final_step = accepted & (np.abs(step).max(axis=1) < _LAST_STEP)
    updates = {
        "coefficients": list(theta + step * is_final_step[:, None]),
        "step": list(step),
        "promised": predicted_change,
        "objectives": histories,
        "is_converged": is_final_step | (predicted_change > -TOLERANCE),
    }
    fits = fits.drop_columns(["block", "sums"])
    return pa.table(
        {name: updates.get(name, fits[name]) for name in fits.column_names},
        schema=fits.schema,
    )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _unpack_sums(sums: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sums.to_pylist())).reshape(len(sums), -1)


def _minimise_quadratic(
    hessian: np.ndarray, gradient: np.ndarray, l1: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic model around `start` plus ``l1 @ |z|`` for each fit in the batch.

    With the signs of z fixed, this reduces to a linear system. A coefficient leaves the active set when it
    reaches zero, and enters when the magnitude of its gradient exceeds its L1 penalty.
    """
    result, pending, n_params = start.copy(), np.arange(len(start)), start.shape[1]
    z, sign, grad_z = start, np.sign(start), gradient
    for _ in range(20 * n_params):
        active = (sign != 0) | (l1 == 0)
        active_hessian = np.where(
            active[:, :, None] & active[:, None], hessian, np.eye(n_params)
        )
        direction = np.linalg.solve(
            active_hessian, -(active * (grad_z + l1 * sign))[..., None]
        )[..., 0]
        crosses_zero = (l1 > 0) & ((z + direction) * sign < 0)
        max_steps = np.divide(-z, direction, out=np.ones_like(z), where=crosses_zero)
        step_size = max_steps.min(axis=1, keepdims=True)
        grad_z = grad_z + step_size * np.matvec(hessian, direction)
        leaving = crosses_zero & (max_steps == step_size)
        entering = (
            ~leaving.any(axis=1, keepdims=True)
            & ~active
            & (np.abs(grad_z) > l1 + TOLERANCE)
        )
        result[pending] = z = np.where(leaving, 0, z + step_size * direction)
        sign = np.where(entering, -np.sign(grad_z), np.where(leaving, 0, sign))
        changed = (leaving | entering).any(axis=1)
        if not changed.any():
            break
        pending, hessian, l1, z, sign, grad_z = (
            array[changed] for array in (pending, hessian, l1, z, sign, grad_z)
        )
    return result
