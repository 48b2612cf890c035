"""Select a chain of non-overlapping labels, so that no two share a candle.

Selection is greedy, so each label depends on the previous one. However, the only state a block needs from
earlier blocks is its entry offset: the number of rows the open label still covers, at most the longest horizon.
One backward pass over a block computes its chain state, or *walk* (outcome counts and rows still covered), for
every possible offset. Blocks are processed in parallel, and the matching states are then combined in order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.blocks import BLOCK_COLUMN
from wickline.operators.series import BY_TIME
from wickline.schema import SERIES_KEY

_TARGET_BY_COUNT_COLUMN = {"n_take_profit": 1, "n_stop_loss": -1, "n_timeout": 0}


def count_non_overlapping_outcomes(
    outcomes_df: DataFrame, max_rows_held: int
) -> DataFrame:
    """Return the outcome counts and last exit time of each series' chain of non-overlapping labels.

    The chain starts at the first row with a resolved outcome and continues with the first such row after the
    previous label's exit. ``outcomes_df`` must have ``target``, ``rows_held`` and ``exit_time``.
    """
    outcome_flags = [
        F.isnotnull("rows_held") & (F.col("target") == target)
        for target in _TARGET_BY_COUNT_COLUMN.values()
    ]
    row_state = _chain_state(
        F.zeroifnull("rows_held"), outcome_flags, F.col("exit_time")
    )
    row_states_desc = F.sort_array(
        F.collect_list(F.struct("open_time", row_state.alias("walk"))), asc=False
    )["walk"]
    states_by_offset = F.aggregate(
        row_states_desc,
        F.transform(F.sequence(F.lit(0), F.lit(max_rows_held)), _empty_chain_state),
        lambda acc, state: F.concat(
            F.array(_extend_chain(state, acc)), F.slice(acc, 1, max_rows_held)
        ),
    )
    sorted_block_states = F.sort_array(
        F.collect_list(F.struct(BLOCK_COLUMN, "by_entry"))
    )["by_entry"]
    return (
        BY_TIME.in_blocks(outcomes_df)
        .groupBy(*SERIES_KEY, BLOCK_COLUMN)
        .agg(states_by_offset.alias("by_entry"))
        .groupBy(*SERIES_KEY)
        .agg(
            F.aggregate(
                sorted_block_states, _empty_chain_state(F.lit(0)), _extend_chain
            ).alias("walk")
        )
        .select(*SERIES_KEY, "walk.*")
        .filter(F.col("last_exit_time").isNotNull())
        .drop("covered")
    )


def _chain_state(
    covered: Column, counts: list[Column], last_exit_time: Column
) -> Column:
    count_fields = (
        count.cast("long").alias(name)
        for name, count in zip(_TARGET_BY_COUNT_COLUMN, counts, strict=True)
    )
    return F.struct(
        covered.alias("covered"), *count_fields, last_exit_time.alias("last_exit_time")
    )


def _empty_chain_state(covered: Column) -> Column:
    return _chain_state(
        covered,
        [F.lit(0)] * len(_TARGET_BY_COUNT_COLUMN),
        F.lit(None).cast("timestamp_ntz"),
    )


def _extend_chain(walk: Column, by_entry: Column) -> Column:
    """Merge ``walk`` with the state in ``by_entry`` for the offset at which its last label ends."""
    next_state = by_entry[walk["covered"]]
    counts = [walk[name] + next_state[name] for name in _TARGET_BY_COUNT_COLUMN]
    return _chain_state(
        next_state["covered"],
        counts,
        F.coalesce(next_state["last_exit_time"], walk["last_exit_time"]),
    )
