"""Tests for polling the tracking service, using fake carrier APIs. All credentials and tokens are dummy values."""

import io
import itertools
import json
import sys
import urllib.error
import urllib.request
from dataclasses import dataclass
from datetime import timedelta

import pytest
from pyspark import cloudpickle

from parcel_ledger.plans.label_only import label_only_filter
from parcel_ledger.plans.nightly import daily_void_run
from parcel_ledger.sources import tracking_service
from parcel_ledger.sources.tracking_service import (
    AuthenticationError,
    Credentials,
    HttpTransport,
    RateLimitedClient,
    ServiceResponse,
    TrackingService,
    poll_tracking_service,
)
from tests.inspection import column
from tests.tables import LABEL_ONLY_BODY

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDENTIALS = [Credentials("first", "made-up-1"), Credentials("second", "made-up-2")]


class FakeClock:
    now = 0.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


class ScriptedCarrier:
    def __init__(self, statuses=(), barred=()):
        self.statuses = itertools.chain(statuses, itertools.repeat(200))
        self.barred = barred
        self.clock = FakeClock()
        self.tokens = itertools.count(1)
        self.calls = []

    def lane(self, **service_options):
        return RateLimitedClient(
            TrackingService(self, CREDENTIALS, **service_options), self.clock
        )

    def request_token(self, credentials):
        if credentials.client_id in self.barred:
            return ServiceResponse(401, "")
        return ServiceResponse(
            200,
            json.dumps(
                {"access_token": f"{credentials.client_id}-{next(self.tokens)}"}
            ),
        )

    def track(self, tracking_number, token):
        self.calls.append((self.clock.now, token))
        status = next(self.statuses)
        if status is None:
            raise TimeoutError
        return ServiceResponse(status, "{}")


def collect_status_codes(client):
    return [call["response_status_code"] for call in client.calls_for("1Z")]


def test_client_respects_its_share_of_rate_limit_and_reuses_token():
    carrier = ScriptedCarrier()
    client = carrier.lane(calls_per_second=2, lanes=4)
    for _ in range(3):
        collect_status_codes(client)
    assert carrier.calls == [(0, "first-1"), (2, "first-1"), (4, "first-1")]


def test_token_is_refreshed_before_expiry():
    carrier = ScriptedCarrier()
    client = carrier.lane()
    for minutes in (0, 54, 2):
        carrier.clock.sleep(minutes * 60)
        collect_status_codes(client)
    assert [token for _, token in carrier.calls] == ["first-1", "first-1", "first-2"]


@pytest.mark.parametrize(
    ("statuses", "tokens"),
    [
        ([429, 200], ["first-1", "second-2"]),
        ([401, 401, 200], ["first-1", "first-2", "second-3"]),
        ([None, 503, 200], ["first-1"] * 3),
        ([429, 429, 429], ["first-1", "second-2", "first-3"]),
        ([404], ["first-1"]),
    ],
)
def test_rotates_credentials_on_rejection_and_retries_transient_errors(
    statuses, tokens
):
    carrier = ScriptedCarrier(statuses)
    assert collect_status_codes(carrier.lane()) == statuses
    assert [token for _, token in carrier.calls] == tokens


def test_skips_credentials_that_fail_authentication():
    carrier = ScriptedCarrier(barred=["first"])
    assert collect_status_codes(carrier.lane()) == [200] and carrier.calls == [
        (0, "second-1")
    ]
    with pytest.raises(AuthenticationError):
        collect_status_codes(ScriptedCarrier(barred=["first", "second"]).lane())


def test_repr_omits_secrets():
    assert "made-up" not in repr(TrackingService(ScriptedCarrier(), CREDENTIALS))


def test_http_transport_sends_auth_headers_and_returns_error_bodies(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.get_method(),
                request.full_url,
                request.get_header("Authorization"),
            )
        )
        raise urllib.error.HTTPError(
            request.full_url, 429, "", {}, io.BytesIO(b"slow down")
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    transport = HttpTransport(
        "https://carrier.example/token", "https://carrier.example/track/"
    )
    assert (
        transport.request_token(Credentials("a", "b"))
        == transport.track("1Z /..", "t")
        == ServiceResponse(429, "slow down")
    )
    assert sent_requests == [
        ("POST", "https://carrier.example/token", "Basic YTpi"),
        ("GET", "https://carrier.example/track/1Z%20%2F..", "Bearer t"),
    ]


@dataclass
class PartlyDownCarrier:
    down_for: tuple[str, ...] = ()

    def request_token(self, credentials):
        return ServiceResponse(200, '{"access_token": "made-up"}')

    def track(self, tracking_number, token):
        return (
            ServiceResponse(503, "")
            if tracking_number in self.down_for
            else ServiceResponse(200, LABEL_ONLY_BODY)
        )


def test_poll_writes_in_batches_and_repolls_only_failed_numbers(
    spark, source, report, monkeypatch
):
    monkeypatch.setattr(
        tracking_service, "LANDING_INTERVAL", timedelta(milliseconds=10)
    )
    tracking_numbers = [f"1Z{serial}" for serial in range(20)]
    source_dir = source(
        invoice_lines=[
            {"tracking_number": number}
            for number in [*tracking_numbers * 2, "other", None]
        ]
    )
    responses_path = f"{source_dir}/tracking_responses.parquet"

    def poll(*failing_numbers):
        service = TrackingService(
            PartlyDownCarrier(failing_numbers),
            CREDENTIALS,
            calls_per_second=1000,
            backoff_seconds=0,
        )
        poll_tracking_service(spark, source_dir, service, responses_path)
        metrics = report("Tracking service polled")
        return (
            metrics["asked"],
            metrics["portions"],
            spark.read.parquet(responses_path).count(),
        )

    assert [poll("1Z7"), poll(), poll()] == [(20, 2, 22), (1, 1, 23), (0, 1, 23)]
    assert (
        column(label_only_filter(spark, source_dir), "outcome") == ["label_only"] * 20
    )


def test_nightly_run_polls_only_its_unresolved_candidates(
    spark, source, target, report
):
    lines = [
        {"tracking_number": "1Z1"},
        {"tracking_number": "1Z2"},
        {"transaction_date": "2025-12-05"},
    ]
    source_dir = source(invoice_lines=lines, account_logins=[{}])

    def run_nightly(*failing_numbers):
        service = TrackingService(
            PartlyDownCarrier(failing_numbers),
            CREDENTIALS,
            calls_per_second=1000,
            backoff_seconds=0,
        )
        work_list_df = daily_void_run(spark, source_dir, target, service=service)
        return report("Tracking service polled")["asked"], column(
            work_list_df, "tracking_number"
        )

    assert [run_nightly("1Z2"), run_nightly()] == [(2, ["1Z1"]), (1, ["1Z1", "1Z2"])]
