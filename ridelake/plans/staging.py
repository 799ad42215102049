"""Copy the operational tables to staging so that downstream jobs do not query the source."""

from functools import partial

from ridelake.session import run_in_parallel
from ridelake.sources.operational import Source
from ridelake.sources.schemas import OPERATIONAL_SCHEMAS
from ridelake.sources.staging import StagedSource, stage_rides, staged_table


def stage_source(
    source: Source, target: str, num_buckets: int | None = None
) -> StagedSource:
    """Overwrite the eight staging tables in ``target`` and return them as a source.

    All source tables are opened first, so a schema validation failure leaves staging unchanged.
    ``num_buckets`` is the number of tasks used to join staged rides to their subscriptions.
    """
    spark = source.spark
    run_in_parallel(
        spark, *(partial(source.__getitem__, name) for name in OPERATIONAL_SCHEMAS)
    )
    unbucketed_tables = [
        name for name in OPERATIONAL_SCHEMAS if name not in ("rides", "subscriptions")
    ]
    run_in_parallel(
        spark,
        partial(stage_rides, source, target, num_buckets),
        *(
            partial(staged_table(spark, target, name).replace, source[name])
            for name in unbucketed_tables
        ),
    )
    return StagedSource(spark, target)
