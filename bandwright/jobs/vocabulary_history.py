"""Incrementally update the monthly feature vocabularies without rescanning historical listings."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from bandwright.cars import FEATURE_COLUMNS
from bandwright.functions.dates import month_start
from bandwright.functions.sizes import row_bytes
from bandwright.operators.counting import count_profiles, count_values
from bandwright.operators.vocabulary import rank_by_frequency
from bandwright.sources.folders import materialize
from bandwright.sources.stored import DatePartitionedTable

log = logging.getLogger(__name__)

_SCHEMA = "month_start date, feature string, category string, n_cars bigint, code bigint, previous_code bigint"


class VocabularyHistory:
    """A table of monthly vocabulary snapshots with cumulative counts, current codes and previous codes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DatePartitionedTable(spark, path, _SCHEMA, "month_start")

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, cars: DataFrame, batch_id: str) -> None:
        """Merge a batch of cars and recompute the ranks from its earliest month onward.

        A batch may span any months, so late-arriving data is counted normally. Only the batch and the stored counts
        are read. The merge is idempotent: a `batch_id` that has already been merged is skipped.
        """
        if self._table.has_batch(batch_id):
            log.info("the delivery %r has been merged before", batch_id)
            return
        dated_cars = cars.filter("listed_at IS NOT NULL").withColumn(
            "month_start", month_start("listed_at")
        )
        monthly_counts = count_values(dated_cars, FEATURE_COLUMNS, by=["month_start"])
        new_counts = materialize(
            monthly_counts.withColumnRenamed("column_name", "feature")
        )
        if not (first_month := new_counts.agg(F.min("month_start")).first()[0]):
            return

        # Counts are cumulative, so the last snapshot before the first affected month covers all earlier months.
        base_month = max(
            (month for month in self._table.dates() if month < first_month),
            default=first_month,
        )
        delta = F.col("n_cars") - F.lag("n_cars", default=0).over(_category_window())
        stored_counts = (
            self.read()
            .filter(F.col("month_start") >= base_month)
            .withColumn("n_rows", delta)
            .select(*new_counts.columns)
        )
        counts = materialize(
            count_profiles(
                new_counts.union(stored_counts), "month_start", "feature", "category"
            )
        )
        bytes_by_month = dict(
            counts.groupBy("month_start").agg(F.sum(row_bytes(counts))).collect()
        )
        history = _build_cumulative_vocabularies(
            counts, sorted(bytes_by_month), sum(bytes_by_month.values())
        )
        self._table.commit(
            history.filter(F.col("month_start") >= first_month), label=batch_id
        )


def _category_window() -> WindowSpec:
    return Window.partitionBy("feature", "category").orderBy("month_start")


def _build_cumulative_vocabularies(
    counts: DataFrame, months: list[date], total_bytes: int
) -> DataFrame:
    """Convert monthly counts to ranked running totals. Each window partition has at most one row per month."""
    category_window = _category_window()
    running_totals = counts.filter("category IS NOT NULL").withColumns(
        {
            "n_rows": F.sum("n_rows").over(category_window),
            "next_change": F.lead("month_start").over(category_window),
            "months": F.lit(months),
        }
    )
    # Forward-fill each total through the following months in which its category does not occur.
    effective_months = "filter(months, m -> m >= month_start AND (next_change IS NULL OR m < next_change))"
    monthly_totals = running_totals.selectExpr(
        f"explode({effective_months}) AS month_start", "feature", "category", "n_rows"
    )
    ranked = rank_by_frequency(monthly_totals, ["month_start", "feature"], total_bytes)
    return ranked.withColumns(
        {
            "n_cars": F.col("n_rows"),
            "previous_code": F.lag("code").over(category_window),
        }
    )
