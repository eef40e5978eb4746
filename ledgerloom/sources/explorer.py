"""Fetch each wallet's latest page from the block explorer API through a pluggable transport."""

import json
import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.times import utc_now
from ledgerloom.operators.decode import (
    NATIVE_ACTION,
    PAGE_SIZE,
    RATE_LIMIT_TEXT,
    TOKEN_ACTION,
)
from ledgerloom.operators.keyed import assign_row_ids, first_per_key, matching
from ledgerloom.schemas import EXPLORER_RESPONSES
from ledgerloom.sources.parquet import table_path
from ledgerloom.sources.scratch import materialize

log = logging.getLogger(__name__)

# Explorer query parameters for the latest page of a mainnet account.
PAGE_PARAMETERS = {
    "chainid": 1,
    "module": "account",
    "startblock": 0,
    "endblock": 99999999,
    "page": 1,
    "offset": PAGE_SIZE,
    "sort": "desc",
}
_REQUEST = ["wallet_address", "api_action"]

# Maps `build_page_requests` output to `explorer_responses` rows. A failed request has a null body.
Transport = Callable[[DataFrame], DataFrame]


def build_page_requests(addresses_df: DataFrame, actions: Sequence[str]) -> DataFrame:
    """Build one request per `address` and action, with its query `parameters` as a map."""
    params = {name: F.lit(str(value)) for name, value in PAGE_PARAMETERS.items()}
    params |= {"action": F.col("api_action"), "address": F.col("wallet_address")}
    return addresses_df.select(
        F.col("address").alias("wallet_address"),
        F.explode(F.lit(list(actions))).alias("api_action"),
    ).withColumn(
        "parameters", F.map_from_arrays(F.lit(list(params)), F.array(*params.values()))
    )


def explorer_fetch(
    addresses_df: DataFrame,
    transport: Transport,
    landing: str | None = None,
    actions: Sequence[str] = (NATIVE_ACTION, TOKEN_ACTION),
) -> DataFrame:
    """Send the requests and return the raw responses, appending them to `landing` if given.

    Responses are materialized first so that downstream steps and retries do not call the API again.
    """
    responses_df = materialize(
        EXPLORER_RESPONSES.conform(
            transport(build_page_requests(addresses_df, actions))
        )
    )
    if landing:
        filter_attempted_requests(responses_df).write.mode("append").parquet(
            table_path(landing, EXPLORER_RESPONSES)
        )
    return responses_df


def filter_attempted_requests(responses_df: DataFrame) -> DataFrame:
    """Drop replayed requests that have no recorded response."""
    return responses_df.where(F.col("response_id").isNotNull())


def replay_latest(recorded_df: DataFrame) -> Transport:
    """Return an unthrottled transport that joins each request to its latest recorded response."""

    def replay(requests_df: DataFrame) -> DataFrame:
        latest_first = F.desc("fetched_at"), F.desc("response_id")
        latest_df = first_per_key(
            _lowercase_wallet_address(recorded_df), _REQUEST, *latest_first
        )
        return requests_df.join(latest_df, _REQUEST, "left")

    return replay


def replay_all(recorded_df: DataFrame) -> Transport:
    """Return a transport that replays all recorded responses to each request, for backfills."""
    return lambda requests_df: matching(
        _lowercase_wallet_address(recorded_df), requests_df, _REQUEST
    )


def _lowercase_wallet_address(responses_df: DataFrame) -> DataFrame:
    return responses_df.withColumn("wallet_address", F.lower("wallet_address"))


@dataclass(frozen=True)
class RateLimitedTransport:
    """Throttled transport that calls `send(parameters)` per request across `connections` tasks.

    Throughput is limited by the API quota rather than the cluster, so each task sleeps for `pace`
    seconds after a request, or `rate_limit_pause` seconds after a rate-limited one.
    """

    send: Callable[[dict[str, str]], str]
    connections: int = 1
    pace: float = 0.25
    rate_limit_pause: float = 5.0

    def __call__(self, requests_df: DataFrame) -> DataFrame:
        # Runs that start in different seconds get disjoint response ID ranges.
        first_id = int(time.time()) << 31
        keyed_df = requests_df.withColumn("request", F.concat_ws(" ", *_REQUEST))
        with_ids_df = assign_row_ids(keyed_df, "request", first_id, "response_id")
        partitioned_df = with_ids_df.repartition(self.connections, "request")
        return partitioned_df.mapInPandas(self.answer_batches, EXPLORER_RESPONSES.ddl)

    def answer_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Yield responses one at a time so that a task holds at most one body in memory."""
        for batch in batches:
            for request in batch.to_dict("records"):
                body = self._try_send(request["parameters"])
                response = request | {"fetched_at": utc_now(), "body": body}
                yield pd.DataFrame([response], columns=list(EXPLORER_RESPONSES.columns))
                time.sleep(
                    self.rate_limit_pause if _is_rate_limited(body) else self.pace
                )

    def _try_send(self, parameters: dict[str, str]) -> str | None:
        try:
            return self.send(parameters)
        except Exception as error:
            log.warning(
                "Request for %s failed: %s", parameters["address"], type(error).__name__
            )
            return None


def _is_rate_limited(body: str | None) -> bool:
    try:
        envelope = json.loads(body)
        return (
            str(envelope.get("status")) != "1"
            and RATE_LIMIT_TEXT in envelope["result"].lower()
        )
    except (AttributeError, KeyError, TypeError, ValueError):
        return False


@dataclass(frozen=True)
class HttpSender:
    """A `send` callable for `RateLimitedTransport` that makes an HTTP GET request."""

    url: str
    api_key: str = field(repr=False)
    timeout: float = 30.0

    def __call__(self, parameters: dict[str, str]) -> str:
        query = urlencode(parameters | {"apikey": self.api_key})
        with urlopen(f"{self.url}?{query}", timeout=self.timeout) as response:
            return response.read().decode(errors="replace")
