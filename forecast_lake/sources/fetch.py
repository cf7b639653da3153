"""Send requests from the executors and land the answers."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecast_lake import schemas
from forecast_lake.operators.joins import hint_sort_merge_join
from forecast_lake.operators.numbering import get_next_id, add_sequential_ids
from forecast_lake.operators.sizes import shuffle_partitions
from forecast_lake.sinks.tables import AppendTable
from forecast_lake.sources.pacing import FULL_RATE, RateState, MinRateAccumulatorParam
from forecast_lake.sources.services import Service
from forecast_lake.workspace import scratch_tables


def fetch_responses(requests: DataFrame, service: Service) -> DataFrame:
    """Send each row's ``url`` and add ``fetched_at``, ``status``, ``body`` and ``error``.

    A failed request is a row with a null status. Every action on the result sends again, so jobs
    use :func:`land_responses`.
    """
    return _send(requests, service, FULL_RATE)[0]


def _send(
    requests: DataFrame, service: Service, pace: RateState
) -> tuple[DataFrame, Accumulator]:
    """The answers of senders that start at ``pace``, and where they leave the pace that they end with."""
    kept = requests.drop("recorded").schema
    reached = requests.sparkSession.sparkContext.accumulator(
        FULL_RATE, MinRateAccumulatorParam()
    )
    # Recorded bodies were spread evenly when they met their requests, and are too bulky to move again.
    shared = (
        requests.coalesce if "recorded" in requests.columns else requests.repartition
    )(service.senders)
    send = partial(service.send_all, kept=kept.names, pace=pace, hand_on=reached.add)
    return shared.mapInArrow(send, schemas.concat(kept, schemas.HTTP_RESPONSE)), reached


def land_responses(
    requests: DataFrame,
    service: Service,
    table: AppendTable,
    keys: Sequence[str],
    recordings: DataFrame | None = None,
    commit_seconds: float = 300,
    id_column: str | None = None,
    again_from: int | None = None,
) -> DataFrame:
    """Send the requests that ``table`` has no answer to yet, and return the whole table.

    Answers are committed in waves of about ``commit_seconds``, which is all that a stop or a lost
    executor can cost. A wave starts as slowly as the last one ended, and sits out any pause that is left.
    ``recordings`` supplies the ``recorded`` column, per key, for a replay.

    Each answer gets in ``id_column`` an id of its own that is greater than all landed before, provided
    that one job lands at a time. With ``again_from``, only answers from that id on count as landed.
    """
    keys, landed = list(keys), table.read()
    first = get_next_id(landed, id_column) if id_column and table.log.has(0) else 0
    if again_from is not None:
        landed = landed.filter(F.col(id_column) >= again_from)
    id_column = id_column or "request_no"
    pending = add_sequential_ids(
        requests.join(landed, keys, "left_anti"), id_column, first
    )
    per_wave = math.ceil(service.requests_per_second * commit_seconds)
    waves = math.ceil(pending.count() / per_wave)
    pending = pending.withColumn(
        "wave", F.expr(f"({id_column} - {first}) DIV {per_wave}")
    )
    if recordings is not None:
        spread = pending.repartition(shuffle_partitions(pending), *keys)
        pending = spread.join(hint_sort_merge_join(recordings), keys, "left")
    with scratch_tables(requests.sparkSession) as keep:
        if waves > 1:
            pending = keep(
                pending.hint("rebalance", "wave") if recordings is None else pending,
                "requests",
                "wave",
            )
        pace = FULL_RATE
        for wave in range(waves):
            answers, reached = _send(
                pending.filter(F.col("wave") == wave), service, pace
            )
            table.append(answers)
            pace = reached.value
    return table.read()
