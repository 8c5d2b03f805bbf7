"""Prevent a resumed job from reusing output built from different inputs or settings."""

import json
from collections.abc import Mapping

from hemicycle.sources.folders import Folder
from hemicycle.sources.tables import InputError

PROVENANCE_FILENAME = "_made_from.json"


def claim_output(output: Folder, inputs: Mapping[str, str], **settings: object) -> None:
    """Record the provenance of ``output``, or validate it against an earlier run's record.

    Inputs are identified by content fingerprint, so they can be moved or copied between runs.
    """
    current = {
        name: Folder(output.spark, path).fingerprint() for name, path in inputs.items()
    }
    current |= settings
    stored = write_json_if_absent(output / PROVENANCE_FILENAME, current)
    changed = sorted(
        name for name in current | stored if current.get(name) != stored.get(name)
    )
    if changed:
        raise InputError(
            f"{output.path} was made with other inputs or settings: {', '.join(changed)}."
            " Give a new output folder."
        )


def write_json_if_absent(file: Folder, record: dict) -> dict:
    """Write ``record`` to ``file`` unless it exists, and return the file's parsed contents."""
    file.publish(
        lambda path: Folder(file.spark, path).write_text(json.dumps(record, indent=2))
    )
    return json.loads(file.read_text())
