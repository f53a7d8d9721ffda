"""Poll the carrier's tracking API from the executors under a job-wide rate limit."""

import base64
import http.client
import json
import logging
import math
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcel_ledger import AS_OF
from parcel_ledger.functions.parsing import CARRIER_PREFIX, is_date_between
from parcel_ledger.sources.folders import ensure_checkpoint_dir, glob_paths, scratch_dir

log = logging.getLogger(__name__)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_SCHEMA = (
    "tracking_number string, request_timestamp timestamp_ntz, response_status_code int, response_json string, "
    "exception_type string, processing_time_seconds double"
)

UNAUTHORIZED = 401
REJECTION_STATUS_CODES = (UNAUTHORIZED, 403, 429)

# Responses are written at roughly this interval, which limits the work lost if the job is interrupted.
LANDING_INTERVAL = timedelta(minutes=10)


class AuthenticationError(RuntimeError):
    """Raised when none of the credentials can obtain an access token."""


@dataclass(frozen=True)
class Credentials:
    client_id: str
    secret: str = field(repr=False)


class ServiceResponse(NamedTuple):
    status_code: int | None
    body: str | None
    exception_type: str | None = None


class Transport(Protocol):
    """Interface to the token and tracking endpoints. Network failures are raised as OSError."""

    def request_token(self, credentials: Credentials) -> ServiceResponse: ...

    def track(self, tracking_number: str, token: str) -> ServiceResponse: ...


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport that authenticates with OAuth 2 client credentials and GETs `tracking_url` + tracking number."""

    token_url: str
    tracking_url: str
    timeout_seconds: float = 30.0

    def request_token(self, credentials: Credentials) -> ServiceResponse:
        basic_auth = base64.b64encode(
            f"{credentials.client_id}:{credentials.secret}".encode()
        ).decode()
        return self._send(
            urllib.request.Request(self.token_url, b"grant_type=client_credentials"),
            f"Basic {basic_auth}",
        )

    def track(self, tracking_number: str, token: str) -> ServiceResponse:
        url = self.tracking_url + urllib.parse.quote(tracking_number, safe="")
        headers = {"transId": uuid.uuid4().hex, "transactionSrc": "parcel-ledger"}
        return self._send(
            urllib.request.Request(url, headers=headers), f"Bearer {token}"
        )

    def _send(
        self, request: urllib.request.Request, authorization: str
    ) -> ServiceResponse:
        request.add_unredirected_header("Authorization", authorization)
        try:
            response = urllib.request.urlopen(request, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return ServiceResponse(
                response.status, response.read().decode(errors="replace")
            )


@dataclass(frozen=True)
class TrackingService:
    """Tracking API settings. `calls_per_second` is the job-wide rate limit, split across `lanes` parallel tasks."""

    transport: Transport
    credentials: Sequence[Credentials]
    calls_per_second: float = 2.0
    lanes: int = 2
    attempts: int = 3
    backoff_seconds: float = 5.0
    token_seconds: float = 55 * 60

    def __post_init__(self) -> None:
        if not self.credentials:
            raise ValueError(
                "The tracking service needs at least one pair of credentials"
            )


class RateLimitedClient:
    """Per-task API client that handles rate limiting, token refresh and credential rotation."""

    def __init__(self, service: TrackingService, clock=time) -> None:
        self._service = service
        self._clock = clock
        self._credentials = list(service.credentials)
        self._token: str | None = None
        self._token_expiry = 0.0
        self._next_call = 0.0

    def calls_for(self, tracking_number: str) -> Iterator[dict[str, object]]:
        """Yield a record for each API call, retrying until a final response arrives or the attempts are exhausted."""
        for attempt in range(self._service.attempts):
            self._clock.sleep(attempt * self._service.backoff_seconds)
            record = self._call(tracking_number)
            yield record
            status = record["response_status_code"]
            if status in REJECTION_STATUS_CODES:
                # A 401 on the first attempt usually just means the token expired; otherwise rotate credentials.
                self._drop_token(
                    switch_credentials=status != UNAUTHORIZED or attempt > 0
                )
            elif status is not None and status < 500:
                return

    def _call(self, tracking_number: str) -> dict[str, object]:
        token = self._valid_token()
        self._clock.sleep(max(0.0, self._next_call - self._clock.monotonic()))
        start_time = self._clock.monotonic()
        sent_at = datetime.now(UTC).replace(tzinfo=None)
        self._next_call = (
            start_time + self._service.lanes / self._service.calls_per_second
        )
        response = _safe_request(self._service.transport.track, tracking_number, token)
        return {
            "tracking_number": tracking_number,
            "request_timestamp": sent_at,
            "response_status_code": response.status_code,
            "response_json": response.body,
            "exception_type": response.exception_type,
            "processing_time_seconds": self._clock.monotonic() - start_time,
        }

    def _valid_token(self) -> str:
        if self._token and self._clock.monotonic() < self._token_expiry:
            return self._token
        for attempt in range(self._service.attempts):
            self._clock.sleep(attempt * self._service.backoff_seconds)
            for _ in range(len(self._credentials)):
                response = _safe_request(
                    self._service.transport.request_token, self._credentials[0]
                )
                if response.status_code == 200:
                    self._token = json.loads(response.body)["access_token"]
                    self._token_expiry = (
                        self._clock.monotonic() + self._service.token_seconds
                    )
                    return self._token
                self._drop_token(switch_credentials=True)
        raise AuthenticationError(
            f"No token was granted; last answer: {response.status_code or response.exception_type}"
        )

    def _drop_token(self, switch_credentials: bool) -> None:
        self._token = None
        if switch_credentials:
            self._credentials.append(self._credentials.pop(0))


def _safe_request(request_fn, *args) -> ServiceResponse:
    try:
        return request_fn(*args)
    except (OSError, http.client.HTTPException) as exc:
        return ServiceResponse(None, None, f"request.{type(exc).__name__}")


def poll_tracking_service(
    spark: SparkSession,
    source_dir: str,
    service: TrackingService,
    responses_path: str | None = None,
    as_of: date = AS_OF,
    start_days: int = 89,
    end_days: int = 88,
    lines_path: str | None = None,
) -> DataFrame:
    """Poll the API for each tracking number billed in the date window and append the calls to a responses table.

    Pass the source's `tracking_responses.parquet` folder as `responses_path` to make the calls visible
    to other jobs. Tracking numbers with a final response from an earlier poll for the same date are
    skipped, so an interrupted poll can be resumed. `lines_path` overrides the source's invoice lines
    table. Returns the latest call per tracking number for that date.
    """
    ensure_checkpoint_dir(spark)
    responses_path = responses_path or scratch_dir(spark)
    poll_name = f"tracking_poll_{as_of:%Y%m%d}.json"
    is_current_poll = F.col("source_file") == poll_name
    status = F.col("response_status_code")

    pending_df = (
        spark.read.parquet(lines_path or f"{source_dir}/invoice_lines.parquet")
        .where(F.col("tracking_number").startswith(CARRIER_PREFIX))
        .where(
            is_date_between(
                "transaction_date",
                as_of - timedelta(start_days),
                as_of - timedelta(end_days),
            )
        )
        .select("tracking_number")
        .distinct()
    )
    responses_schema = f"{CALL_SCHEMA}, source_file string"
    if any(glob_paths(spark, responses_path)):
        previous_calls_df = spark.read.schema(responses_schema).parquet(responses_path)
        completed_df = previous_calls_df.where(
            is_current_poll & (status < 500) & ~status.isin(*REJECTION_STATUS_CODES)
        )
        pending_df = pending_df.join(
            completed_df.select("tracking_number").distinct(),
            "tracking_number",
            "left_anti",
        )
    pending_df = pending_df.checkpoint()
    pending_count = pending_df.count()

    arrow_schema = to_arrow_schema(StructType.fromDDL(CALL_SCHEMA))

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(service)
        for batch in batches:
            records = [
                record
                for number in batch["tracking_number"].to_pylist()
                for record in client.calls_for(number)
            ]
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    num_chunks = max(
        1,
        math.ceil(
            pending_count
            / (service.calls_per_second * LANDING_INTERVAL.total_seconds())
        ),
    )
    for chunk_id in range(num_chunks):
        calls_df = (
            pending_df.where(
                F.pmod(F.xxhash64("tracking_number"), F.lit(num_chunks)) == chunk_id
            )
            .repartition(service.lanes, "tracking_number")
            .mapInArrow(fetch_partition, CALL_SCHEMA)
            .withColumn("source_file", F.lit(poll_name))
        )
        calls_df.write.mode("append").parquet(responses_path)
    log.info(
        "Tracking service polled: %s",
        {
            "asked": pending_count,
            "portions": num_chunks,
            "responses_path": responses_path,
        },
    )

    polled_df = (
        spark.read.schema(responses_schema)
        .parquet(responses_path)
        .where(is_current_poll)
    )
    latest_call = F.max_by(
        F.struct(*polled_df.drop("tracking_number").columns), "request_timestamp"
    )
    return (
        polled_df.groupBy("tracking_number")
        .agg(latest_call.alias("latest"))
        .select("tracking_number", "latest.*")
    )
