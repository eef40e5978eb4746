"""Tests for block explorer requests. No test uses the network; API keys and responses are fake."""

import io
import json
from urllib.parse import parse_qsl, urlparse

import pandas as pd

from ledgerloom.schemas import EXPLORER_RESPONSES, RAW_WALLETS
from ledgerloom.sources import explorer
from ledgerloom.sources.parquet import scan
from tests.support import A, B, create_df, rows_of


def test_fetch_persists_a_response_per_request_even_if_some_fail(spark, tmp_path):
    def fake_send(params):
        if params["address"].endswith("b"):
            raise TimeoutError
        return json.dumps(params)

    wallets_df = create_df(spark, RAW_WALLETS, [{"address": A}, {"address": B}])
    transport = explorer.RateLimitedTransport(fake_send, connections=2, pace=0)
    responses_df = explorer.explorer_fetch(wallets_df, transport, str(tmp_path))

    bodies = {
        (row.wallet_address, row.api_action): row.body for row in responses_df.collect()
    }
    assert bodies[B, "txlist"] is bodies[B, "tokentx"] is None
    assert json.loads(bodies[A, "tokentx"]) == {
        "chainid": "1",
        "module": "account",
        "action": "tokentx",
        "address": A,
        "startblock": "0",
        "endblock": "99999999",
        "page": "1",
        "offset": "100",
        "sort": "desc",
    }
    assert len(set(rows_of(responses_df, "response_id"))) == 4
    assert rows_of(scan(spark, str(tmp_path), EXPLORER_RESPONSES)) == rows_of(
        responses_df
    )


def test_transport_throttles_requests_and_backs_off_after_rate_limit(monkeypatch):
    delays = []
    monkeypatch.setattr(explorer.time, "sleep", delays.append)
    bodies = [
        '{"status":"1","result":[]}',
        '{"status":"0","result":"Max RATE LIMIT reached"}',
        '{"status":"0","message":"rate limit","result":null}',
        "<html>",
    ]
    responses = iter(bodies)
    transport = explorer.RateLimitedTransport(
        lambda _: next(responses), pace=0.5, rate_limit_pause=9
    )
    requests_pdf = pd.DataFrame({"parameters": [{"address": A}] * len(bodies)})
    assert list(pd.concat(transport.answer_batches([requests_pdf]))["body"]) == bodies
    assert delays == [0.5, 9, 0.5, 0.5]


def test_http_sender_adds_api_key_and_omits_it_from_repr(monkeypatch):
    monkeypatch.setattr(
        explorer, "urlopen", lambda url, timeout: io.BytesIO(url.encode())
    )
    send = explorer.HttpSender("https://explorer.invalid/api", api_key="made up&key")
    request_url = urlparse(send({"address": A}))
    assert dict(parse_qsl(request_url.query)) == {"address": A, "apikey": "made up&key"}
    assert "made up" not in repr(send)
