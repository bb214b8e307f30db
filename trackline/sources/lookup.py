"""Executor-side enrichment from the weather service, in batches of positions.

The caller supplies a fetcher: any picklable object with
``fetch(positions, start_date, end_date, variables, timezone) -> list[dict]``, returning
one response per position (keys as in RESPONSE_SCHEMA) or raising. A batch that raises
becomes error rows, one per position, so a later run offers those positions again.
Spark has no cluster-wide rate limit: the number of partitions bounds concurrent calls.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from trackline.schemas import WEATHER_MEASURES

# Executor-side code of this package is shipped with each task (pickled by value), so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules["trackline"])

RESPONSE_SCHEMA = (
    "batch_no bigint, latitude double, longitude double, start_date date, end_date date, "
    "status string, error_text string, timezone string, utc_offset_s bigint, start_s bigint, end_s bigint, "
    "step_s bigint, " + ", ".join(f"{m} array<double>" for m in WEATHER_MEASURES)
)

_ARROW = pa.schema(
    [
        ("batch_no", pa.int64()),
        ("latitude", pa.float64()),
        ("longitude", pa.float64()),
        ("start_date", pa.date32()),
        ("end_date", pa.date32()),
        ("status", pa.string()),
        ("error_text", pa.string()),
        ("timezone", pa.string()),
        ("utc_offset_s", pa.int64()),
        ("start_s", pa.int64()),
        ("end_s", pa.int64()),
        ("step_s", pa.int64()),
        *[(m, pa.list_(pa.float64())) for m in WEATHER_MEASURES],
    ]
)


def batched_lookup(requests: DataFrame, fetcher, partitions: int | None = None) -> DataFrame:
    """One response or error row per request, fetched ``batch_no`` by ``batch_no``.

    ``requests`` has batch_no, latitude, longitude, start_date, end_date, timezone and
    variables. Rows of one batch go to one task and one fetcher call. An exception in place
    of a position's response makes an error row of that position alone.
    """
    spread = requests.repartition(partitions, "batch_no") if partitions else requests.repartition("batch_no")
    ordered = spread.sortWithinPartitions("batch_no", "latitude", "longitude")

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [r for b in batches for r in b.to_pylist()]
        by_batch: dict[int, list[dict]] = {}
        for r in rows:
            by_batch.setdefault(r["batch_no"], []).append(r)
        for batch_no, members in sorted(by_batch.items()):
            first = members[0]
            positions = [(m["latitude"], m["longitude"]) for m in members]
            out = []
            try:
                responses = fetcher.fetch(positions, first["start_date"], first["end_date"], first["variables"], first["timezone"])
                for m, resp in zip(members, responses):
                    if isinstance(resp, Exception):
                        out.append({**_base(batch_no, m), "status": "error", "error_text": str(resp)})
                    else:
                        out.append({**_base(batch_no, m), "status": "ok", "error_text": None, **resp})
                if len(responses) != len(members):
                    raise ValueError(f"{len(responses)} responses for {len(members)} positions")
            except Exception as exc:
                out = [{**_base(batch_no, m), "status": "error", "error_text": str(exc)} for m in members]
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)

    return ordered.mapInArrow(fetch_batches, RESPONSE_SCHEMA)


def _base(batch_no: int, m: dict) -> dict:
    return {
        "batch_no": batch_no,
        "latitude": m["latitude"],
        "longitude": m["longitude"],
        "start_date": m["start_date"],
        "end_date": m["end_date"],
        "timezone": m["timezone"],
    }
