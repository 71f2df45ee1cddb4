"""Greedy selection over ordered groups, where each selected item sets the minimum position of the next.

Packing messages into sends and suppressing alerts during a cooldown both follow this pattern. Window functions
cannot express it, but it can still be parallelized by splitting long groups into blocks. A chain can only enter
a block at one of its first few items, so each block is reduced to one entry-to-exit transition per candidate.
The transitions form a much smaller instance of the same problem, which is solved recursively to find each
block's entry point.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweir.functions.numbers import floor_div, coalesce_zero
from logweir.operators.joins import join_null_safe
from logweir.schemas import BOOLEAN, LONG, build_schema
from logweir.sources.scratch import materialize

# Pickle the two applyInArrow functions below by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS_PER_BLOCK = 128


def greedy_chain(
    items: DataFrame,
    keys: Sequence[str],
    position: Column,
    min_next_position: Column,
    max_step: int,
) -> DataFrame:
    """Select each group's first item, then repeatedly the first at or after the last selection's `min_next_position`.

    Positions must be unique within a group and satisfy `position < min_next_position <= position + max_step`.
    Adds the `picked` flag and `picks`, the running count of selected items including the current row.
    """
    step_columns = {
        "_position": position,
        "_reach": min_next_position,
        "_weight": F.lit(1),
    }
    items = materialize(
        items.withColumns(
            {name: column.cast("long") for name, column in step_columns.items()}
        )
    )
    max_span = (
        items.groupBy(*keys)
        .agg((F.max("_position") - F.min("_position")).alias("length"))
        .agg(coalesce_zero(F.max("length")))
        .first()[0]
    )
    return _resolve_chain(
        items, keys, max_step, max_step * STEPS_PER_BLOCK, max_span
    ).drop(*step_columns)


def _resolve_chain(
    items: DataFrame,
    keys: Sequence[str],
    max_step: int,
    block_width: int,
    max_span: int,
) -> DataFrame:
    block_keys = [*keys, "_block"]
    if max_span < block_width:
        blocks = items.withColumns(
            {"_block": F.lit(0), "_entered": F.lit(True), "_earlier": F.lit(0)}
        )
    else:
        block_number = floor_div("_position", block_width)
        blocks = items.withColumn("_block", block_number)
        steps = blocks.select(*block_keys, "_position", "_reach", "_weight")
        transitions = steps.groupBy(*block_keys).applyInArrow(
            lambda table: _compute_block_transitions(table, max_step), steps.schema
        )
        selected_weight = F.when(F.col("picked"), F.col("_weight")).otherwise(0)
        entry_points = (
            _resolve_chain(
                materialize(transitions.drop("_block")),
                keys,
                max_step,
                block_width * STEPS_PER_BLOCK,
                max_span,
            )
            .groupBy(*keys, block_number.alias("_block"))
            .agg(
                F.min(F.when(F.col("picked"), F.col("_position"))).alias("_entry"),
                F.min(F.col("picks") - selected_weight).alias("_earlier"),
            )
        )
        has_entered = F.coalesce(F.col("_position") >= F.col("_entry"), F.lit(False))
        blocks = (
            join_null_safe(blocks, entry_points, block_keys)
            .withColumn("_entered", has_entered)
            .drop("_entry")
        )

    schema = build_schema(blocks.schema, picked=BOOLEAN, picks=LONG)
    return (
        blocks.groupBy(*block_keys)
        .applyInArrow(_mark_selected_items, schema)
        .drop("_block", "_entered", "_earlier")
    )


def _find_successors(block: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the block sorted by position and, for each item, the index of the item that would be selected next."""
    block = block.sort_by("_position")
    return block, np.searchsorted(
        block["_position"].to_numpy(), block["_reach"].to_numpy()
    )


def _compute_block_transitions(block: pa.Table, max_step: int) -> pa.Table:
    """Return each candidate entry point with its chain's final `_reach` and selection count within the block."""
    block, successors = _find_successors(block)
    position, min_next_position, weight = (
        block[name].to_numpy() for name in ("_position", "_reach", "_weight")
    )
    entry_points = block.slice(0, np.searchsorted(position, position[0] + max_step) + 1)
    last = np.arange(len(entry_points))
    counts = weight[last]
    while (has_next := successors[last] < len(block)).any():
        last = np.where(has_next, successors[last], last)
        counts += np.where(has_next, weight[last], 0)
    transitions = entry_points.drop_columns(["_reach", "_weight"])
    return transitions.append_column(
        "_reach", pa.array(min_next_position[last])
    ).append_column("_weight", pa.array(counts))


def _mark_selected_items(block: pa.Table) -> pa.Table:
    """Add `picked` and `picks` to a block whose entry point is known."""
    block, successors = _find_successors(block)
    is_selected = np.zeros(len(block), dtype=bool)
    index = np.count_nonzero(~block["_entered"].to_numpy())
    while index < len(block):
        is_selected[index] = True
        index = successors[index]
    running_count = block["_earlier"].to_numpy() + np.cumsum(
        is_selected * block["_weight"].to_numpy()
    )
    return block.append_column("picked", pa.array(is_selected)).append_column(
        "picks", pa.array(running_count)
    )
