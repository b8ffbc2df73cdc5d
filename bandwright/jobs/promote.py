"""Champion/challenger promotion: replace the active model only with one that does better on the same rows."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.model import Model
from bandwright.operators.counting import row_weight
from bandwright.operators.scoring import score
from bandwright.sources.models import ModelFolder

log = logging.getLogger(__name__)


class PromotionResult(NamedTuple):
    n_compared: int
    old_recall: float | None
    new_recall: float | None
    is_promoted: bool


def promote_if_better(
    models: ModelFolder, challenger: Model, labelled_df: DataFrame, label_col: str
) -> PromotionResult:
    """Promote `challenger` if it outperforms the active model on the labelled rows that both can score."""
    is_correct = F.col("predicted_label") == F.col(label_col)
    champion_scored = score(labelled_df, models.load()).withColumn(
        "old_hit", is_correct
    )
    comparison = score(champion_scored, challenger).withColumn("new_hit", is_correct)
    comparison_weight = F.when(
        F.expr("old_hit IS NOT NULL AND new_hit IS NOT NULL"), row_weight(labelled_df)
    )
    totals = (
        F.zeroifnull(F.sum(F.when(F.expr(condition), comparison_weight)))
        for condition in ("true", "old_hit", "new_hit")
    )
    n_compared, n_champion_correct, n_challenger_correct = comparison.agg(
        *totals
    ).first()

    recalls = [
        n_correct / n_compared if n_compared else None
        for n_correct in (n_champion_correct, n_challenger_correct)
    ]
    promotion = PromotionResult(
        n_compared, *recalls, is_promoted=n_challenger_correct > n_champion_correct
    )
    if promotion.is_promoted:
        models.save(challenger)
    log.info("%s: %s", models.path, promotion)
    return promotion
