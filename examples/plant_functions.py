"""Example user module with two custom nodes. `plant.json` loads it, so it must be on the Python path."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column

from gaugeflow.plans.nodes import Registry
from gaugeflow.plans.standard_nodes import make_step_factory
from gaugeflow.udfs import detectors, hosts


def add_fahrenheit(point: Column) -> Column:
    return point.withField("fahrenheit", point["temperature"] * 1.8 + 32)


@dataclass(frozen=True)
class StuckSensor(detectors.Detector):
    """Emit the point at which a sensor has reported an identical temperature `repeats` times in a row."""

    repeats: int = 10

    def inspect(
        self, points: pa.RecordBatch, state: list | None
    ) -> tuple[pa.RecordBatch, list]:
        previous, run_length = state or (None, 0)
        is_stuck = []
        for temperature in points["temperature"].to_pylist():
            previous, run_length = temperature, (
                run_length + 1
                if temperature is not None and temperature == previous
                else 1
            )
            is_stuck.append(run_length == self.repeats)
        return points.filter(is_stuck), [previous, run_length]


def register(registry: Registry) -> None:
    registry.register("fahrenheit", lambda: hosts.per_point(add_fahrenheit))
    registry.register("stuck_sensor", make_step_factory(StuckSensor, detectors.hosted))
