"""Replay stored tables through incremental and streaming jobs for backfills or testing."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64, zeroifnull

from tillcast.functions.dates import epoch_micros, from_epoch_micros
from tillcast.session import run_concurrently
from tillcast.streaming.runtime import Inbox, StreamingJob

DEFAULT_BATCH_COUNT = 3


def split_by_arrival_time(
    feed: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split a stored feed into batches that cover equal intervals of arrival time."""
    arrived_at = col("arrived_at")
    bound_exprs = [
        zeroifnull(epoch_micros(agg_fn(arrived_at))) for agg_fn in (F.min, F.max)
    ]
    min_micros, max_micros = feed.select(bound_exprs).first()
    boundaries = [
        min_micros + (max_micros + 1 - min_micros) * index // num_batches
        for index in range(num_batches + 1)
    ]
    timestamps = [from_epoch_micros(lit(boundary)) for boundary in boundaries]
    return [
        feed.filter((arrived_at >= start) & (arrived_at < end))
        for start, end in pairwise(timestamps)
    ]


def split_by_row_hash(
    df: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> list[DataFrame]:
    """Split a table without arrival timestamps into batches by row hash."""
    batch_index = pmod(xxhash64(*df.columns), num_batches)
    return [df.filter(batch_index == index) for index in range(num_batches)]


def replay_batches(
    job: StreamingJob, *source_batches: tuple[Inbox, Sequence[DataFrame]]
) -> None:
    """Write the next batch to each source and run the job, until all batches are processed.

    The job stops after each round and resumes from its checkpoints for the next.
    """
    sources, batch_lists = zip(*source_batches, strict=True)
    for batches in zip(*batch_lists, strict=True):
        run_concurrently(
            job.spark,
            [
                partial(source.deliver, batch_df)
                for source, batch_df in zip(sources, batches)
            ],
        )
        job.run()
