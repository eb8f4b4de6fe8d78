"""Training loop that updates many models together, with one Spark aggregation over the customers per step."""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from patronlens.execution import (
    materialize,
    scratch_folder,
    get_parallelism,
    create_local_df,
    write_table,
)
from patronlens.operators.joins import lookup_join, measure_bytes

CANDIDATE_SCHEMA = "candidate int, loss array<double>, done boolean"

_SHRINK_FACTOR = 8
_STATE_BYTES_PER_TASK = 32 * 1024


@dataclass(frozen=True)
class IterativeAlgorithm:
    """An iterative fitting algorithm that evaluates several candidates per model.

    A candidate's state is a row that includes `CANDIDATE_SCHEMA`. When all are done, the lowest `loss` is selected.

    key: the state column that identifies a model within a group.
    inputs: the state columns that `measure` needs joined to every customer row.
    measure: aggregates the joined rows by the given keys into a few rows per model.
    advance: takes a state and its aggregated rows, and returns the next state.
    """

    key: str
    inputs: tuple[str, ...]
    measure: Callable[[DataFrame, list[str]], DataFrame]
    advance: Callable[[dict, list[dict]], dict]


def fit_iteratively(
    rows: DataFrame,
    states: DataFrame,
    algorithm: IterativeAlgorithm,
    by: Sequence[str] = (),
) -> DataFrame:
    """Update `states` until all are done and return the best candidate per model. `rows` should be materialized."""
    if not by:
        return _iterate_on_driver(rows, states, algorithm)
    with scratch_folder(rows.sparkSession, "states") as scratch_dir:
        return _iterate_per_group(rows, states, algorithm, list(by), scratch_dir)


def join_models(
    rows: DataFrame, models: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to every model in its group. Expects only a few models per group."""
    if by:
        return lookup_join(rows, models, by)
    return _join_literal_models(
        rows, [model.asDict() for model in models.collect()], models.schema
    )


def _join_literal_models(
    rows: DataFrame, models: list[dict], schema: StructType
) -> DataFrame:
    models_json = json.dumps(
        [{name: model[name] for name in schema.names} for model in models]
    )
    return rows.select(
        "*", F.inline(F.from_json(F.lit(models_json), ArrayType(schema)))
    )


def _update_states(
    states: list[dict], totals: list[dict], key: str, update_fn: Callable
) -> list[dict]:
    totals_by_candidate = defaultdict(list)
    for row in totals:
        totals_by_candidate[row[key], row["candidate"]].append(row)
    return [
        update_fn(state, totals_by_candidate[state[key], state["candidate"]])
        for state in states
    ]


def _iterate_on_driver(
    rows: DataFrame, states: DataFrame, algorithm: IterativeAlgorithm
) -> DataFrame:
    """Fit one population, keeping its candidates (a few dozen at most) on the driver and inlining them as literals."""
    keys = [algorithm.key, "candidate"]
    input_schema = states.select(*keys, *algorithm.inputs).schema
    current, finished = [state.asDict() for state in states.collect()], []
    while True:
        finished += [state for state in current if state["done"]]
        pending = [state for state in current if not state["done"]]
        if not pending:
            by_loss_desc = sorted(
                finished,
                key=lambda state: (state["loss"], state["candidate"]),
                reverse=True,
            )
            best_states = {state[algorithm.key]: state for state in by_loss_desc}
            return create_local_df(
                rows.sparkSession, best_states.values(), states.schema
            )
        totals = algorithm.measure(
            _join_literal_models(rows, pending, input_schema), keys
        ).collect()
        current = _update_states(
            pending, [row.asDict() for row in totals], algorithm.key, algorithm.advance
        )


def _iterate_per_group(
    rows: DataFrame,
    states: DataFrame,
    algorithm: IterativeAlgorithm,
    by: list[str],
    scratch_dir: str,
) -> DataFrame:
    """Fit each group, updating states on the executors because the number of groups is unbounded.

    Each step's states are written to `scratch_dir`, so Spark takes their size from the files. A checkpoint would
    propagate the plan's size estimate instead, which is squared at every step until that number exhausts the heap.
    """
    key = algorithm.key
    update_fn = algorithm.advance
    schema = states.schema
    arrow_schema = to_arrow_schema(schema)

    def update_group(group_states: pa.Table, totals: pa.Table) -> pa.Table:
        updated = _update_states(
            group_states.to_pylist(), totals.to_pylist(), key, update_fn
        )
        return pa.Table.from_pylist(updated, arrow_schema)

    current = write_table(states, scratch_dir, "step-0")
    baseline_bytes = 0
    for step in count(1):
        pending = current.where(~F.col("done"))
        inputs = pending.select(*by, key, "candidate", *algorithm.inputs)
        pending_bytes = measure_bytes(inputs)
        if not pending_bytes:
            finished = (
                rows.sparkSession.read.schema(schema)
                .parquet(scratch_dir, recursiveFileLookup=True)
                .where("done")
            )
            best_state = F.min_by(
                F.struct(*schema.names), F.struct("loss", "candidate")
            ).alias("winner")
            return materialize(
                finished.groupBy(*by, key).agg(best_state).select("winner.*")
            )
        baseline_bytes = baseline_bytes or pending_bytes
        if pending_bytes * _SHRINK_FACTOR < baseline_bytes:
            # Prune the customers of finished groups so that a few stragglers do not force a full scan at every step.
            rows = materialize(
                lookup_join(rows, pending.select(by), by, "semi", pending_bytes)
            )
            baseline_bytes = pending_bytes
        totals = algorithm.measure(
            lookup_join(rows, inputs, by, size=pending_bytes), [*by, key, "candidate"]
        )

        num_partitions = min(
            1 + pending_bytes // _STATE_BYTES_PER_TASK,
            get_parallelism(rows.sparkSession),
        )
        # Both sides derive from `pending`; re-aliasing their columns with toDF avoids ambiguous references.
        left, right = (
            df.toDF(*df.columns).repartition(num_partitions, *by)
            for df in (pending, totals)
        )
        updated = (
            left.groupBy(by)
            .cogroup(right.groupBy(by))
            .applyInArrow(update_group, schema)
        )
        current = write_table(updated, scratch_dir, f"step-{step}")
