"""Column naming for a telemetry feed.

Operators take column names as parameters; ``FleetSpec`` bundles them so a
whole cleaning chain can be pointed at another feed. ``TURBINE`` is the preset
for hourly wind-turbine readings and yields the published column names.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FleetSpec:
    entity: str = "turbine_id"
    time: str = "timestamp"
    arrival: str = "received_at"
    source: str = "source_file"
    speed: str = "wind_speed"
    power: str = "power_output"
    direction: str = "wind_direction"
    day: str = "event_date"
    step_seconds: int = 3600

    @property
    def keys(self) -> list[str]:
        return [self.entity, self.time]

    @property
    def measures(self) -> list[str]:
        return [self.speed, self.power, self.direction]

    @property
    def iqr_measures(self) -> list[str]:
        """Measures validated against per-entity IQR fences."""
        return [self.speed, self.power]

    @property
    def dedupe_order(self) -> list[str]:
        """Columns that pick the surviving copy of a key, in priority order."""
        return [self.arrival, self.source, self.speed, self.direction, self.power]


TURBINE = FleetSpec()

# Valid wind direction in degrees: [0, 360), 360 itself is invalid.
DIRECTION_RANGE = (0, 360)
# Default IQR fence multiplier and anomaly threshold in fleet standard deviations.
IQR_MULTIPLIER = 1.5
ANOMALY_THRESHOLD = 2.0
