"""Test per-key remote lookups against a web service. None of these tests open a socket."""

import http.client
import os
import sys
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from millrace.operators import skew
from millrace.operators.enrich import enrich
from millrace.plans.batch import run_batch
from millrace.plans.job import compile_job
from millrace.plans.screening import QUARANTINE_SCHEMA, SideOutputs
from millrace.sinks.folders import JsonFolder
from millrace.sources.remote import (
    Connection,
    Endpoint,
    HttpTransport,
    Request,
    Transport,
)
from tests.compare import assert_rows, get_physical_plan
from tests.topics import message, score, spec, topic

cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL = "http://directory.invalid/people?v=2"
ENDPOINT = Endpoint(URL, "name")


class CountingTransport(Transport):
    """Fake transport whose responses are unique and include the process's open connection count."""

    def __init__(self):
        self.open = Counter()

    def connect(self):
        self.open[os.getpid()] += 1
        return CountingConnection(self.open)


class CountingConnection(Connection):
    def __init__(self, open_counts):
        self._open = open_counts

    def send(self, request, call):
        if call["key"] == "unlucky":
            raise TimeoutError
        return f"{self._open[os.getpid()]} {uuid.uuid4()} {call['key']}".encode()

    def close(self):
        self._open[os.getpid()] -= 1


class BracketingService(Transport, Connection):
    def connect(self):
        return self

    def send(self, request, call):
        return f"<{call['key']}>".encode()


@pytest.fixture
def ask_twice(no_broadcast, tmp_path, folder):
    """Return a job runner that looks up by name, then ``key``. The invalid payload is synthetic."""

    def run_job(output_col: str, key: str):
        endpoint = {"url": URL, "key_parameter": "name"}
        lookups = [
            {"key": "name", "into": output_col, "endpoint": endpoint},
            {"key": [key], "into": "later", "endpoint": endpoint},
        ]
        job_spec = spec(
            remote_lookup=lookups, sink_schema={output_col: "string", "later": "string"}
        )
        job = compile_job(no_broadcast, job_spec, transport=BracketingService())
        messages = [
            *[message(1, score("ann", 7, 1))] * 2,
            message(2, score("", 9)),
            message(3, "cut"),
        ]
        sink = JsonFolder(folder / "output")
        run_batch(job, topic(tmp_path, messages), sink, folder)
        return sink.read(job.sink_schema)

    return run_job


@pytest.fixture
def wire(monkeypatch):
    """Mock ``HTTPConnection``. Each item in ``replies`` is a body, redirect target or exception."""

    class FakeHttpConnection:
        replies, log = [], []

        def __init__(self, host, timeout):
            self.log.append(f"open {host}")

        def request(self, method, target, body, headers):
            self.log.append(f"{method} {target}")

        def getresponse(self):
            if isinstance(response := self.replies.pop(0), Exception):
                raise response
            if isinstance(response, str):
                return SimpleNamespace(
                    status=302, headers={"Location": response}, read=lambda: b"go"
                )
            return SimpleNamespace(status=500, read=lambda: response)

        def close(self):
            self.log.append("close")

    monkeypatch.setattr(http.client, "HTTPConnection", FakeHttpConnection)
    return FakeHttpConnection


def test_get_encodes_parameters_in_query_string():
    endpoint = Endpoint(URL, "name", parameters={"n": 1}, headers={"X-Try": 2})
    assert endpoint.request("é &") == Request(
        "GET", f"{URL}&n=1&name=%C3%A9+%26", {"X-Try": "2"}
    )


@pytest.mark.parametrize(
    "body, content_type, content",
    [
        ("form", "application/x-www-form-urlencoded", "name=%C3%A9%22"),
        ("json", "application/json", '{"name": "é\\""}'),
    ],
)
def test_post_encodes_parameters_in_body(body, content_type, content):
    headers = {"Content-Type": f"{content_type}; charset=UTF-8"}
    request = Endpoint(URL, "name", "POST", body).request('é"')
    assert request == Request("POST", URL, headers, content.encode())


@pytest.mark.parametrize(
    "arguments",
    [("file:///etc/hosts", "k"), (URL, "k", "PUT"), (URL, "k", "GET", "json")],
)
def test_rejects_invalid_endpoints(arguments):
    with pytest.raises(ValueError):
        Endpoint(*arguments)


def test_reuses_connection_and_reconnects_after_reset(wire):
    wire.replies += [b"first", ConnectionResetError(), b"second"]
    connection = HttpTransport().connect()
    assert [connection.send(ENDPOINT.request("a"), {}) for _ in "12"] == [
        b"first",
        b"second",
    ]
    open_entry = "open directory.invalid"
    request_entry = "GET /people?v=2&name=a"
    assert wire.log == [
        open_entry,
        request_entry,
        request_entry,
        "close",
        open_entry,
        request_entry,
    ]


@pytest.mark.parametrize(
    "failure", [ConnectionRefusedError(), http.client.IncompleteRead(b"")]
)
def test_failure_on_new_connection_is_not_retried(wire, failure):
    wire.replies += [failure, b"never read"]
    with pytest.raises(OSError, match="no reply"):
        HttpTransport().connect().send(ENDPOINT.request("a"), {})


def test_follows_only_same_host_redirects_up_to_limit(wire):
    connection = HttpTransport().connect()
    wire.replies += ["/v3?name=a", "http://other.invalid/"]
    assert connection.send(ENDPOINT.request("a"), {}) == b"go"
    assert wire.log == [
        "open directory.invalid",
        "GET /people?v=2&name=a",
        "GET /v3?name=a",
    ]
    wire.replies += ["/again"] * 20
    with pytest.raises(OSError, match="without end"):
        connection.send(ENDPOINT.request("a"), {})


def test_supports_composite_keys_and_key_as_request_body():
    get_request = Endpoint(URL, ["a", "b"]).request("*~ x", "é")
    assert get_request.url == f"{URL}&a=*%7E+x&b=%C3%A9"
    post_request = Endpoint(URL, "a", "POST", "document").request("1", '{"é" : 1}')
    headers = {"Content-Type": "application/json; charset=UTF-8"}
    assert post_request == Request("POST", f"{URL}&a=1", headers, '{"é" : 1}'.encode())
    with pytest.raises(ValueError, match="doesn't fit"):
        ENDPOINT.request("a", "b")


def test_redirect_allows_https_upgrade_but_not_downgrade(wire, monkeypatch):
    class FakeHttpsConnection(wire):
        def __init__(self, host, timeout):
            super().__init__(f"secure {host}", timeout)

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeHttpsConnection)
    wire.replies += ["https://directory.invalid/p", "http://directory.invalid/q"]
    assert HttpTransport().connect().send(ENDPOINT.request("a"), {}) == b"go"
    assert wire.log[2:] == ["close", "open secure directory.invalid", "GET /p"]


def test_requests_each_key_once_with_at_most_five_connections(no_broadcast):
    names = (
        ["guest"] * 3000 + [f"é{n % 50}" for n in range(6000)] + ["", "unlucky", None]
    )
    names_df = no_broadcast.createDataFrame(zip(names), "name STRING")
    enriched_df = enrich(names_df, "name", ENDPOINT, CountingTransport())
    rows = enriched_df.collect()
    assert Counter(name for name, _ in rows) == Counter(names)
    assert len({*rows, *enriched_df.collect()}) == len(set(names))

    responses = dict(rows)
    assert responses.pop("unlucky") == responses.pop(None) == ""
    for name, response in responses.items():
        connection_count, _, key = response.split(" ")
        assert int(connection_count) <= 5 and key == name


def test_second_lookup_does_not_recompute_upstream_stages(
    ask_twice, folder, monkeypatch
):
    quarantine = SideOutputs(folder).quarantine
    original_hot_keys = skew.hot_keys
    calls = []

    def spy_hot_keys(sample, keys):
        calls.append(("Join" in get_physical_plan(sample), quarantine.batch_ids()))
        return original_hot_keys(sample, keys)

    monkeypatch.setattr(skew, "hot_keys", spy_hot_keys)
    assert_rows(ask_twice("reply", "score[0]"), [("<ann>", "<1>")] * 2 + [("<>", "")])
    assert calls == [(False, [0])] * 2
    assert_rows(quarantine.read(QUARANTINE_SCHEMA).select("message_id"), [(3,)])


@pytest.mark.parametrize(
    "into, key, expected",
    [
        ("reply", "`REPLY`", ["<<ann>>", "<<>>"]),
        ("name", "name", ["<<ann>>", "<<>>"]),
        ("reply", "contains(to_json(struct(*)), '<ann>')", ["<true>", "<false>"]),
    ],
)
def test_lookup_key_can_reference_previous_response(ask_twice, into, key, expected):
    assert_rows(
        ask_twice(into, key), [("<ann>", expected[0])] * 2 + [("<>", expected[1])]
    )
