"""Storage for fitted model parameters. Each version is a small, immutable JSON file that is published atomically."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from dataclasses import asdict
from typing import Any

from rekindle.errors import ConfigError, MissingInputError, VersionExistsError
from rekindle.months import Month
from rekindle.scorecard.bounds import Bounds
from rekindle.scorecard.cuts import Thresholds
from rekindle.scorecard.definition import Dimension, Feature, Scaling, Scorecard
from rekindle.scorecard.model import Model
from rekindle.sources.location import Location


def validate_version(version: str) -> str:
    """Validate that `version` is safe to use as a file or directory name, preventing path traversal."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", version):
        raise ConfigError(
            f"version {version!r} may hold only letters, digits, dots, dashes and underscores"
        )
    return version


class ModelStore:
    """Versioned model storage. To switch models or roll back, load a different version."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _file(self, version: str) -> Location:
        return self.folder / f"{validate_version(version)}.json"

    def versions(self) -> list[str]:
        return [
            name.removesuffix(".json")
            for name in self.folder.children()
            if name.endswith(".json")
        ]

    def require_unused(self, version: str) -> None:
        if self._file(version).exists():
            raise VersionExistsError(
                f"model version {version} already exists; train under a new name"
            )

    def publish(self, model: Model) -> None:
        self.require_unused(model.version)
        payload = asdict(model) | {"trained_period": str(model.trained_period)}
        self._file(model.version).publish_text(json.dumps(payload, indent=2))

    def load(self, version: str) -> Model:
        payload = _read_json(self._file(version))
        return Model(
            version=payload["version"],
            trained_period=Month.parse(payload["trained_period"]),
            scorecard=_parse_scorecard(payload["scorecard"]),
            bounds=_parse_bounds(payload["bounds"]),
            band_cuts=Thresholds(**payload["band_cuts"]),
            priority_cuts=Thresholds(**payload["priority_cuts"]),
        )


def save_bounds(bounds: Mapping[str, Bounds], file: Location) -> None:
    """Save bounds to a standalone JSON file, independent of any model version."""
    file.publish_text(
        json.dumps(
            {name: asdict(feature_bounds) for name, feature_bounds in bounds.items()},
            indent=2,
        )
    )


def load_bounds(file: Location) -> dict[str, Bounds]:
    return _parse_bounds(_read_json(file))


def _read_json(file: Location) -> dict[str, Any]:
    if not file.exists():
        raise MissingInputError(
            f"{file} does not exist: it was never trained, or its training did not finish"
        )
    return json.loads(file.read_text())


def _parse_bounds(payload: Mapping[str, Any]) -> dict[str, Bounds]:
    return {name: Bounds(**fields) for name, fields in payload.items()}


def _parse_scorecard(payload: Mapping[str, Any]) -> Scorecard:
    def parse_feature(fields: dict[str, Any]) -> Feature:
        return Feature(
            **fields
            | {"scaling": Scaling(fields["scaling"]), "labels": tuple(fields["labels"])}
        )

    dims = (
        Dimension(d["name"], d["weight"], tuple(map(parse_feature, d["features"])))
        for d in payload["dimensions"]
    )
    return Scorecard(tuple(dims), tuple(payload["priority_features"]))
