"""Evaluation metrics that compare a model with its baseline."""

import logging
from dataclasses import dataclass

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Measure:
    """A metric for a model and its baseline. Either value is ``None`` if there was no data to evaluate."""

    name: str
    model: float | None
    baseline: float | None

    def report(self) -> "Measure":
        """Log the metric and return ``self``."""
        log.info("%s: model %s, baseline %s", self.name, self.model, self.baseline)
        return self
