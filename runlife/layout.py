"""The 26-column telemetry layout and the column families built from it.

One reading per engine and cycle: the engine key, the cycle number, three
operating settings and twenty-one sensors, in this positional order.
"""

from __future__ import annotations

UNIT = "unit_id"
CYCLE = "cycle"
FLEET = "fleet"
SPLIT = "split"
RECORDED_AT = "recorded_at"
INGESTED_AT = "ingested_at"

N_SETTINGS = 3
N_SENSORS = 21

SETTINGS = [f"setting_{i}" for i in range(1, N_SETTINGS + 1)]
SENSORS = [f"sensor_{i}" for i in range(1, N_SENSORS + 1)]
FEATURES = SETTINGS + SENSORS
LAYOUT = [UNIT, CYCLE] + FEATURES

# Position of each layout column, counting from 1 (unit_id 1 ... sensor_21 26).
POSITION = {name: i + 1 for i, name in enumerate(LAYOUT)}

# Columns of a stored reading besides the layout.
READING_COLUMNS = [UNIT, CYCLE, FLEET, SPLIT] + FEATURES + [RECORDED_AT, INGESTED_AT]

TRAIN = "train"
TEST = "test"

# Life stages: label, order and the right-closed upper edge of life progress.
STAGES = [("Early-life", 1, 0.2), ("Mid-life", 2, 0.8), ("Late-life", 3, 1.0)]

# Default sensors of the per-engine panel of trend charts.
PANEL_FEATURES = ["sensor_1", "sensor_5", "sensor_4", "sensor_9", "sensor_15", "sensor_8"]


def dtype_of(name: str) -> str:
    """Spark SQL type name of a layout column."""
    return "bigint" if name in (UNIT, CYCLE) else "double"
