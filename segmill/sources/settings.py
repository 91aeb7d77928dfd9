"""Persistence and validation of the settings used to build saved state."""

import json

from pyspark.sql import SparkSession

from segmill.config import SettingsError
from segmill.sources.files import SharedPath


def pin_settings(spark: SparkSession, folder: str, **settings: object) -> None:
    """Save the settings in a new state folder, and raise ``SettingsError`` if they differ on a later run."""
    settings_file = SharedPath(spark, f"{folder}/_settings.json")
    if not settings_file.exists():
        settings_file.write_text(json.dumps(settings))
    saved = json.loads(settings_file.read_text())
    requested = json.loads(json.dumps(settings))
    if changed := [
        f"{name}={saved.get(name)}"
        for name in requested
        if saved.get(name) != requested[name]
    ]:
        raise SettingsError(
            f"the state in {folder} was made with {', '.join(changed)}; others need a new folder"
        )
