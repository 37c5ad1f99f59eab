"""Log each model's evaluation metric against a naive baseline."""

import logging

from earnmark.lake.layout import Lake

log = logging.getLogger(__name__)

SCORECARD = "ops/model_scores"
# Train/test cutoff: models train on earlier dates and are evaluated from this date onward.
TRAINING_END = "2024-07-01"

_SCORECARD_SCHEMA = (
    "model string, metric string, value double, baseline double, tested_on bigint"
)


def record_score(
    lake: Lake,
    model: str,
    metric: str,
    value: float | None,
    baseline: float | None,
    test_row_count: int,
) -> None:
    """Append a model's holdout metric to the scorecard; None means it could not be computed."""
    score = dict(
        model=model,
        metric=metric,
        value=value,
        baseline=baseline,
        tested_on=test_row_count,
    )
    lake.log(SCORECARD, [score], _SCORECARD_SCHEMA)
    log.info("scored: %s", score)
