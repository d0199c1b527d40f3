"""A fallback forecast from load alone, using exponential smoothing with daily seasonality.

The state is a level and 24 seasonal offsets, one per hour of the day, updated by each observation
in turn. The update is linear, so all updates in a time segment compose into one transition matrix.
Segment matrices are computed in parallel, then applied in time order to get each series' final
state.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.arrays import to_lists, to_matrix
from gridframe.functions.clock import HOUR, hour_of_day, slot_start, time_slot
from gridframe.schemas import SERIES_KEYS

# Just under a year, so a segment's transition matrix is far smaller than its input rows.
_SEGMENT_DURATION = 8192 * HOUR
# The state is the 24 offsets, then the level. Matrices have an extra column for the constant term.
_LEVEL_INDEX = 24
_STATE_SIZE = _LEVEL_INDEX + 1


def smoothed_forecast(
    history: DataFrame,
    steps: int = 24,
    level_rate: float = 0.1,
    season_rate: float = 0.3,
    min_rows: int = 48,
) -> DataFrame:
    """Forecast load for the `steps` hours after each series' last observation.

    The level is initialized to the first load and the offsets to 0. Each observation adds
    `level_rate * error` to the level and `season_rate * error` to its hour's offset. Missing hours
    leave the state unchanged.
    """

    @F.arrow_udf("array<double>")
    def transition_matrix_udf(loads: pa.Array) -> pa.Array:
        return to_lists(_segment_transition_matrices(loads, level_rate, season_rate))

    final_state_udf = F.arrow_udf(_final_states, "array<double>")
    segments = (
        history.filter("coast IS NOT NULL")
        .withColumn("hour", hour_of_day("date"))
        .groupBy(*SERIES_KEYS, time_slot("date", _SEGMENT_DURATION))
        .agg(F.expr("sort_array(collect_list(struct(date, hour, coast))) AS loads"))
        .withColumn("matrix", transition_matrix_udf("loads"))
        .selectExpr(
            *SERIES_KEYS,
            "matrix",
            "size(loads) AS n_rows",
            "loads[0].coast AS first_coast",
            "element_at(loads, -1).date AS last_date",
        )
    )
    states = (
        segments.groupBy(*SERIES_KEYS)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(last_date, first_coast, matrix))) AS stretches"
            ),
            F.expr("max(last_date) AS last_date"),
            F.expr("sum(n_rows) AS n_rows"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .select(*SERIES_KEYS, "last_date", final_state_udf("stretches").alias("state"))
    )
    predicted = F.get("state", _LEVEL_INDEX) + F.get("state", hour_of_day("date"))
    return (
        states.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(steps))))
        .withColumn(
            "date", slot_start(time_slot("last_date", HOUR) + F.col("step"), HOUR)
        )
        .select(*SERIES_KEYS, "step", "date", predicted.alias("predicted_coast"))
    )


def _segment_transition_matrices(
    loads: pa.ListArray, level_rate: float, season_rate: float
) -> np.ndarray:
    """Compute each segment's transition matrix row by row, vectorized across segments."""
    lengths = loads.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    rows = loads.flatten()
    hours = rows.field("hour").to_numpy()
    load_values = rows.field("coast").to_numpy()
    matrices = np.tile(np.eye(_STATE_SIZE, _STATE_SIZE + 1), (len(loads), 1, 1))
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        row_indices = starts[active] + step
        error = -matrices[active, _LEVEL_INDEX] - matrices[active, hours[row_indices]]
        error[:, _STATE_SIZE] += load_values[row_indices]
        matrices[active, _LEVEL_INDEX] += level_rate * error
        matrices[active, hours[row_indices]] += season_rate * error
    return matrices.reshape(len(loads), _STATE_SIZE * (_STATE_SIZE + 1))


def _final_states(stretches: pa.Array) -> pa.Array:
    """Compute final states by applying the segment matrices in order, vectorized across series."""
    lengths = stretches.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    segments = stretches.flatten()
    matrices = to_matrix(segments.field("matrix"), _STATE_SIZE + 1).reshape(
        -1, _STATE_SIZE, _STATE_SIZE + 1
    )
    states = np.zeros((len(stretches), _STATE_SIZE + 1))
    states[:, _LEVEL_INDEX] = segments.field("first_coast").to_numpy()[starts]
    states[:, _STATE_SIZE] = 1
    for step in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > step)
        transitions = matrices[starts[active] + step]
        states[active, :_STATE_SIZE] = np.einsum(
            "nij,nj->ni", transitions, states[active]
        )
    return to_lists(states)
