"""Sink that sends batches of JSON records from the executors to a REST table service."""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_RESPONSE = 0
_MAX_ERROR_LENGTH = 1000
_BATCH_RESULT_SCHEMA = pa.schema(
    [
        ("batch_no", pa.int64()),
        ("n_rows", pa.int32()),
        ("n_requests", pa.int32()),
        ("status", pa.int32()),
        ("error", pa.string()),
        ("failed_ids", pa.list_(pa.string())),
    ]
)


class Response(NamedTuple):
    """The result of one request: its HTTP status, or `NO_RESPONSE`, and any error message."""

    status: int
    error: str | None = None

    @property
    def accepted(self) -> bool:
        """Whether the service accepted all records in the request."""
        return HTTPStatus.OK <= self.status < HTTPStatus.MULTIPLE_CHOICES

    @property
    def transient(self) -> bool:
        """Whether the request may succeed on retry."""
        return (
            self.status
            in (NO_RESPONSE, HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
            or self.status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )


Sender = Callable[[bytes], Response]


@dataclass(frozen=True)
class RestTable:
    """Upserts by id into the table at `url`, following PostgREST's conventions.

    Upserts are idempotent, so neither a retried request nor a re-executed Spark task can
    duplicate rows.
    """

    url: str
    api_key: str = field(repr=False)
    timeout_seconds: float = 60
    attempts: int = 3
    backoff_seconds: float = 1

    def __post_init__(self) -> None:
        if urllib.parse.urlsplit(self.url).scheme not in ("http", "https"):
            raise ValueError(f"not an HTTP address: {self.url}")

    def __call__(self, body: bytes) -> Response:
        """POST a JSON array, retrying transient failures with exponential backoff."""
        response = self._post(body)
        for retry in range(self.attempts - 1):
            if not response.transient:
                break
            time.sleep(self.backoff_seconds * 2**retry)
            response = self._post(body)
        return response

    def _post(self, body: bytes) -> Response:
        request = urllib.request.Request(
            f"{self.url}?on_conflict=id", body, method="POST"
        )
        request.add_header("Content-Type", "application/json")
        request.add_header("Prefer", "resolution=merge-duplicates,return=minimal")
        request.add_unredirected_header("apikey", self.api_key)
        request.add_unredirected_header("Authorization", f"Bearer {self.api_key}")
        try:
            with urllib.request.urlopen(
                request, timeout=self.timeout_seconds
            ) as response:
                if response.url != request.full_url:
                    # Redirects are followed without the body, so even a success loaded no records.
                    return Response(HTTPStatus.FOUND, f"redirected to {response.url}")
                return Response(response.status)
        except urllib.error.HTTPError as http_error:
            error = http_error.read(_MAX_ERROR_LENGTH).decode(errors="replace")
            return Response(
                http_error.code, f"{error}..." if http_error.read(1) else error
            )
        except (OSError, http.client.HTTPException) as exc:
            return Response(NO_RESPONSE, repr(exc))


def _send_batch(
    batch: dict[str, Any], send: Sender, retry_rows: bool
) -> dict[str, Any]:
    def post(records: list[dict[str, str]]) -> Response:
        return send(f"[{','.join(record['payload'] for record in records)}]".encode())

    records = batch["records"]
    response = post(records)
    failed_records = [] if response.accepted else records
    n_requests = 1
    if retry_rows and len(failed_records) > 1:
        n_requests += len(failed_records)
        failed_records = [
            record for record in failed_records if not post([record]).accepted
        ]
    return {
        "batch_no": batch["batch_no"],
        "n_rows": len(records),
        "n_requests": n_requests,
        "status": int(response.status),
        "error": response.error,
        "failed_ids": [record["id"] for record in failed_records],
    }


def send_batches(batches: DataFrame, send: Sender, retry_rows: bool) -> DataFrame:
    """Send each batch (`batch_no`, `records` with `id` and `payload`) and return its result row.

    A failed request never aborts the others. With `retry_rows`, its records are retried
    individually to isolate bad ones. Requests are sent every time the returned DataFrame is
    evaluated, so write it once and read the results back.
    """

    def send_partition(
        arrow_batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for arrow_batch in arrow_batches:
            results = [
                _send_batch(batch, send, retry_rows)
                for batch in arrow_batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _BATCH_RESULT_SCHEMA)

    return batches.mapInArrow(send_partition, from_arrow_schema(_BATCH_RESULT_SCHEMA))
