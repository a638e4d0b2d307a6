"""Table metadata that records the exact measurement name, which the sanitized directory name may not preserve."""

from dataclasses import asdict

from gaugeflow.files import Location
from gaugeflow.sources.scan import Selection

_MEASUREMENT_METADATA_FILE = "_measurement.json"


def write_measurement_metadata(
    table_dir: Location, selection: Selection | None
) -> None:
    if selection is not None and not (table_dir / _MEASUREMENT_METADATA_FILE).exists():
        (table_dir / _MEASUREMENT_METADATA_FILE).write_json(asdict(selection))


def read_measurement_metadata(table_dir: Location) -> Selection | None:
    return (
        Selection(**(table_dir / _MEASUREMENT_METADATA_FILE).read_json())
        if (table_dir / _MEASUREMENT_METADATA_FILE).exists()
        else None
    )
