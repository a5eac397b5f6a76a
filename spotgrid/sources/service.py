"""Fetch day-ahead price documents from the price service, or replay recorded responses."""

import http.client
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import UTC, datetime
from http import HTTPStatus
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    pmod,
    struct,
    to_timestamp_ntz,
    when,
)

from spotgrid.delivery_window import DeliveryWindow
from spotgrid.operators.documents import request_failed
from spotgrid.plans.lookup import Lookup
from spotgrid.schemas import ZONE

# The ENTSO-E transparency API: its endpoint, the document type for day-ahead prices and its time format.
SERVICE_URL = "https://web-api.tp.entsoe.eu/api"
DAY_AHEAD_PRICES = "A44"
TIME_FORMAT = "%Y%m%d%H%M"
# The API's query parameters, keyed by the request column that supplies each value.
TOKEN_PARAMETER = "securityToken"
QUERY_PARAMETERS = {
    "document_type": "documentType",
    "in_domain": "in_Domain",
    "out_domain": "out_Domain",
    "window_start": "periodStart",
    "window_end": "periodEnd",
}

TIMEOUT_SECONDS = 30.0
DAYS_PER_REQUEST = 31
# Backoff delays between retries after rate limiting or a server error.
RETRY_DELAYS_SECONDS = (0.5, 1.0, 2.0)
# A document's sequence number holds its index within the run in this many low bits, and the run ID above them.
_REQUEST_BITS = 28

# A replay does not check credentials, so any placeholder works.
REPLAY_TOKEN = "replay"

_RESPONSE_COLUMNS = ["doc_seq", "run_id", "fetched_at", "http_status", "xml_text"]


class Transport(Protocol):
    """Interface for sending price document requests."""

    def send(
        self, requests: DataFrame, token: str, timeout_seconds: float
    ) -> DataFrame:
        """Return one row per response: the request columns, then ``doc_seq``, ``run_id``, ``fetched_at``,
        ``http_status`` (null if no response arrived in time) and ``xml_text``."""


def fetch_documents(
    zones: DataFrame,
    window: DeliveryWindow,
    transport: Transport,
    token: str,
    days_per_request: int = DAYS_PER_REQUEST,
    timeout_seconds: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch every zone's prices for ``window``, which is split into requests that run in parallel.

    Each response includes the full window's bounds and a ``failed`` flag. Failed response bodies are dropped,
    since error pages may echo the request and its token. The result is lazy: materialize it before
    reusing it, or the requests are sent again.
    """
    requests = plan_requests(zones, window.split(days_per_request))
    responses = transport.send(requests, token, timeout_seconds)
    return responses.withColumn("failed", request_failed()).withColumns(
        {
            "window_start": lit(window.start.strftime(TIME_FORMAT)),
            "window_end": lit(window.end.strftime(TIME_FORMAT)),
            "xml_text": when(~col("failed"), col("xml_text")),
        }
    )


def plan_requests(zones: DataFrame, windows: list[DeliveryWindow]) -> DataFrame:
    """Build one request per zone and window. Price requests use the zone's EIC code for both domains."""
    bounds = [
        struct(
            lit(window.start.strftime(TIME_FORMAT)).alias("window_start"),
            lit(window.end.strftime(TIME_FORMAT)).alias("window_end"),
        )
        for window in windows
    ]
    return zones.select(
        ZONE,
        lit(DAY_AHEAD_PRICES).alias("document_type"),
        col("eic_code").alias("in_domain"),
        col("eic_code").alias("out_domain"),
        inline(array(*bounds)),
    )


@dataclass(frozen=True)
class ReplayTransport:
    """Responds to a request with every ``recorded`` document that has the same zone and an overlapping window."""

    recorded: DataFrame

    def send(
        self, requests: DataFrame, token: str, timeout_seconds: float
    ) -> DataFrame:
        min_start, max_end = requests.agg(
            F.min("window_start"), F.max("window_end")
        ).first()
        # All recordings are scanned, but those outside the requested range are filtered out before the join.
        candidates = self.recorded.where(_overlaps_window(lit(min_start), lit(max_end)))
        responses = (
            Lookup(requests)
            .join(candidates, [ZONE])
            .where(_overlaps_window("window_start", "window_end"))
        )
        return responses.select(*requests.columns, *_RESPONSE_COLUMNS)


def _overlaps_window(start: Column | str, end: Column | str) -> Column:
    start_time, end_time = (
        to_timestamp_ntz(bound, lit("yyyyMMddHHmm")) for bound in (start, end)
    )
    return (col("request_start") < end_time) & (col("request_end") > start_time)


def http_get(url: str, timeout_seconds: float) -> tuple[int, str | None]:
    """GET ``url`` and return the status and body. The timeout applies to each read and to the overall download."""
    deadline = time.monotonic() + timeout_seconds
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            body = bytearray()
            while chunk := response.read1():
                if time.monotonic() > deadline:
                    raise TimeoutError
                body += chunk
            charset = response.headers.get_content_charset("utf-8")
            return response.status, body.decode(charset, errors="replace")
    except urllib.error.HTTPError as error:
        return error.code, None


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from the executors, using at most ``connections`` concurrent connections.

    Each call is one run. Its ``run_id`` is the Unix time of the call in seconds, and its documents get
    higher sequence numbers than those of any earlier run. Requests are retried on status 429 or 5xx.
    A single deadline covers all of a request's attempts and backoff delays, even if ``get`` blocks.
    """

    url: str = SERVICE_URL
    connections: int = 8
    get: Callable[[str, float], tuple[int, str | None]] = http_get

    def send(
        self, requests: DataFrame, token: str, timeout_seconds: float
    ) -> DataFrame:
        if not token:
            raise ValueError("The price service needs an access token.")
        url, get = self.url, self.get

        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for request in batch.to_dict("records"):
                    yield pd.DataFrame(
                        [
                            request
                            | _send_request(get, url, request, token, timeout_seconds)
                        ]
                    )

        sequenced_df = self._number(requests, run_id=int(time.time()))
        schema = f"{sequenced_df.schema.toDDL()}, fetched_at TIMESTAMP_NTZ, http_status INT, xml_text STRING"
        return sequenced_df.mapInPandas(fetch_partition, schema)

    def _number(self, requests: DataFrame, run_id: int) -> DataFrame:
        """Hash-partition the requests across connections and assign sequence numbers that are stable on retry."""
        partition_id = pmod(F.hash(ZONE, "window_start"), lit(self.connections))
        row_number = F.row_number().over(
            Window.partitionBy("lane").orderBy(ZONE, "window_start")
        )
        doc_seq = (
            (run_id << 32) + row_number.cast("long") * self.connections + col("lane")
        )
        df = requests.withColumn("lane", partition_id).repartitionById(
            self.connections, "lane"
        )
        return df.select(
            *requests.columns,
            doc_seq.alias("doc_seq"),
            lit(run_id).cast("long").alias("run_id"),
        )


def _send_request(
    get: Callable, url: str, request: dict, token: str, timeout_seconds: float
) -> dict:
    query = {TOKEN_PARAMETER: token} | {
        name: request[column] for column, name in QUERY_PARAMETERS.items()
    }
    try:
        status, body = _get_with_retries(
            get, f"{url}?{urllib.parse.urlencode(query)}", timeout_seconds
        )
    except (OSError, http.client.HTTPException):
        status, body = None, None
    except Exception as error:
        # The original message may contain the URL, which would leak the token.
        raise RuntimeError(
            f"The request for {request[ZONE]} raised {type(error).__name__}"
        ) from None
    body = body and body.replace(token, "[token]")
    return {
        "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        "http_status": status,
        "xml_text": body,
    }


def _get_with_retries(
    get: Callable, url: str, timeout_seconds: float
) -> tuple[int, str | None]:
    deadline = time.monotonic() + timeout_seconds
    status, body = _get_with_timeout(get, url, timeout_seconds)
    for delay in RETRY_DELAYS_SECONDS:
        is_retryable = (
            status == HTTPStatus.TOO_MANY_REQUESTS
            or status >= HTTPStatus.INTERNAL_SERVER_ERROR
        )
        if not is_retryable or time.monotonic() + delay >= deadline:
            break
        time.sleep(delay)
        status, body = _get_with_timeout(get, url, max(deadline - time.monotonic(), 0))
    return status, body


def _get_with_timeout(
    get: Callable, url: str, timeout_seconds: float
) -> tuple[int, str | None]:
    """Call ``get`` with a hard timeout. A blocked socket cannot be interrupted, so its thread is left to time out."""
    future = Future()

    def run_request() -> None:
        try:
            future.set_result(get(url, timeout_seconds))
        except Exception as error:
            future.set_exception(error)

    threading.Thread(target=run_request, daemon=True).start()
    return future.result(timeout_seconds)
