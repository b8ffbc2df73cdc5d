"""Deduplicate streamed requests across micro-batches, however late or often they are redelivered.

Duplicates can arrive arbitrarily late, so no watermark applies. Without one, Spark's built-in streaming
deduplication would keep a state entry per request indefinitely, and it shuffles all duplicates of a request to
one task. Instead, seen IDs are stored in a bitmap table, and each batch reads only the buckets containing its IDs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from bandwright.operators.id_sets import (
    WORD_BUCKET_EXPR,
    PACKED_SCHEMA,
    IdSet,
    unite_ids,
)
from bandwright.sources.stored import MergedTable
from bandwright.streaming.running import checkpointed_writer


def foreach_deduplicated_batch(
    requests: DataFrame, job_dir: str, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls `handler` with each micro-batch and its ID, dropping previously seen requests.

    Duplicates within a batch may remain; the request operators count them once. A batch replayed after a restart
    is deduplicated against earlier batches only, so `handler` receives the same rows and batch ID again.
    """
    seen_ids = MergedTable(
        requests.sparkSession,
        f"{job_dir}/seen",
        PACKED_SCHEMA,
        unite_ids,
        WORD_BUCKET_EXPR,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids = IdSet.of(batch_df)
        seen_ids.add(ids.words, batch_id)
        if batch_id > 0:
            batch_df = IdSet(
                unite_ids(ids.intersect(seen_ids.read(batch_id, ids.buckets)))
            ).remove_from(batch_df)
        handler(batch_df, batch_id)

    return checkpointed_writer(requests, job_dir).foreachBatch(process_batch)
