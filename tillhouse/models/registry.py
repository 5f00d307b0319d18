"""Registry of fitted models and their evaluation metrics."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.ml import PipelineModel

from tillhouse.sources.lake import Lake

log = logging.getLogger(__name__)


def save_model(lake: Lake, name: str, model: PipelineModel) -> None:
    """Save a model versioned by the run timestamp, keeping earlier versions."""
    path = lake.root / "models" / name / lake.run_name
    model.write().save(str(path))
    (path.parent / "latest.json").write_note(path.name)


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the most recently saved version of a model."""
    model_dir = lake.root / "models" / name
    version = (model_dir / "latest.json").read_note()
    if version is None:
        raise FileNotFoundError(f"No model is stored in {model_dir}")
    return PipelineModel.load(str(model_dir / version))


def report_metrics(lake: Lake, name: str, metrics: dict[str, Any]) -> None:
    """Log a model's metrics and write them to its directory."""
    log.info("Quality of %s: %s", name, metrics)
    (lake.root / "models" / name / "quality.json").write_note(metrics)


def read_metrics(lake: Lake, name: str) -> dict[str, Any] | None:
    """Return the most recently reported metrics for a model, if any."""
    return (lake.root / "models" / name / "quality.json").read_note()
