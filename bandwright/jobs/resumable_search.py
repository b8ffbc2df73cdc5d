"""A grid search that checkpoints its results, so a restart skips completed fits."""

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwright.functions.sampling import assign_fold
from bandwright.learning.tuning import CrossValidation, GridScores
from bandwright.model import Penalty, Task
from bandwright.operators.counting import count_profiles
from bandwright.sources.folders import materialize_with_metrics
from bandwright.sources.models import ModelFolder
from bandwright.sources.stored import BatchTable

log = logging.getLogger(__name__)

_SCHEMA = (
    "search_id bigint, grid_pos int, fold int, elastic_net double, reg double, "
    "n_validation bigint, metrics map<string, double>"
)


class ResumableSearch:
    """Cross-validates `grid` on all usable rows and stores each fit's score in the table at `path`.

    Folds are derived from the `key` column, so they are stable across restarts. Scores are keyed by a fingerprint
    of the data and settings, so different searches can safely share a table.
    """

    def __init__(
        self,
        df: DataFrame,
        task: Task,
        key: str,
        grid: Sequence[Penalty],
        metric_name: str,
        folds: int,
        path: str,
    ) -> None:
        self._grid = grid
        self._metric = metric_name
        self._table = BatchTable(df.sparkSession, path, _SCHEMA)
        profiles = count_profiles(
            task.usable_rows(df), *task.columns, assign_fold(key, folds).alias("fold")
        )
        settings = F.lit(repr((task, tuple(grid), metric_name, folds)))
        fingerprint = F.zeroifnull(F.bit_xor(F.xxhash64(settings, *profiles.columns)))
        profiles, observed_metrics = materialize_with_metrics(
            profiles, fingerprint=fingerprint
        )
        self._id = observed_metrics["fingerprint"]
        self._validation = CrossValidation(profiles, task, folds)

    def scores(self) -> DataFrame:
        """Return the stored scores of this search's completed fits."""
        return (
            self._table.read().filter(F.col("search_id") == self._id).drop("search_id")
        )

    def run(
        self, max_candidates: int | None = None, candidates_per_job: int = 3
    ) -> list[int]:
        """Fit the candidates without stored scores, up to `max_candidates`, and return their grid indices.

        Each Spark job fits a batch of candidates on all folds and writes their scores.
        """
        completed = {
            score.grid_pos for score in self.scores().select("grid_pos").collect()
        }
        pending = [index for index in range(len(self._grid)) if index not in completed][
            :max_candidates
        ]
        for indices in batched(pending, candidates_per_job):
            scores = self._validation.fold_scores(
                [self._grid[i] for i in indices], [self._metric]
            )
            grid_pos = F.get(F.lit(list(indices)), "grid_pos")
            self._table.commit(
                scores.withColumns(
                    {"search_id": F.lit(self._id).cast("long"), "grid_pos": grid_pos}
                )
            )
            log.info("stored the scores of candidates %s", indices)
        return pending

    def finish(self, models: ModelFolder) -> int:
        """Fit the remaining candidates, refit the best on all rows, save it and return its grid index."""
        self.run()
        best_index = GridScores(self.scores().collect(), self._metric).best
        models.save(self._validation.refit(self._grid[best_index]).model)
        return best_index
