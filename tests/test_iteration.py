"""Test that the query planning cost of a per-group fit does not grow with the number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.fitting import iteration
from tests.support import make_df, collect_tuples


def count_steps(
    spark, target_steps: dict[int, int], on_step=lambda joined_df: None
) -> list[tuple]:
    """Run a fit in which each shop finishes after its `target_steps`, and return (shop, steps) tuples."""

    def aggregate(joined_df: DataFrame, keys: list[str]) -> DataFrame:
        on_step(joined_df)
        return joined_df.groupBy(keys).agg(F.max("wanted").alias("wanted"))

    def update_state(state: dict, totals: list[dict]) -> dict:
        return state | {
            "steps": state["steps"] + 1,
            "done": state["steps"] + 1 == totals[0]["wanted"],
        }

    schema = f"shop long, fit int, steps int, {iteration.CANDIDATE_SCHEMA}"
    states = make_df(
        spark,
        schema,
        [(shop, 0, 0, 0, [0.0], not steps) for shop, steps in target_steps.items()],
    )
    df = make_df(spark, "shop long, wanted int", target_steps.items())
    algorithm = iteration.IterativeAlgorithm("fit", ("steps",), aggregate, update_state)
    return collect_tuples(
        iteration.fit_iteratively(df, states, algorithm, ["shop"]), "shop", "steps"
    )


def test_size_estimates_do_not_compound_across_iterations(spark):
    size_bit_lengths = []

    def record_size_estimate(joined_df: DataFrame) -> None:
        size_bit_lengths.append(
            int(
                joined_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
            ).bit_length()
        )

    assert count_steps(spark, {1: 2, 2: 6}, record_size_estimate) == [(1, 2), (2, 6)]
    assert (
        len(size_bit_lengths) == 6 and max(size_bit_lengths) < 2 * size_bit_lengths[0]
    )


def test_best_candidates_from_all_iterations_are_read_in_one_scan(spark, monkeypatch):
    scan_counts = []
    original_materialize = iteration.materialize

    def materialize_spy(df: DataFrame) -> DataFrame:
        scan_counts.append(
            df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        )
        return original_materialize(df)

    monkeypatch.setattr(iteration, "materialize", materialize_spy)
    assert count_steps(spark, {1: 0, 2: 1, 3: 4}) == [(1, 0), (2, 1), (3, 4)]
    assert scan_counts[-1] == 1
