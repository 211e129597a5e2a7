"""Remote web services: what to ask them, and replaceable ways of getting the question there."""

from __future__ import annotations

import http.client
import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from urllib.parse import urlencode, urljoin, urlsplit, urlunsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CONTENT_TYPES = {
    "form": "application/x-www-form-urlencoded; charset=UTF-8",
    "json": "application/json; charset=UTF-8",
    "document": "application/json; charset=UTF-8",
}
_REDIRECT_STATUSES = (301, 302, 303, 307, 308)
_PERMANENT_STATUSES = (301, 308)
_MAX_REDIRECTS = 10


@dataclass(frozen=True)
class Request:
    method: str
    url: str
    headers: Mapping[str, str]
    body: bytes | None = None


@dataclass(frozen=True)
class Response:
    status: int
    body: bytes = b""
    location: str | None = None


@dataclass(frozen=True)
class Endpoint:
    """How to ask a service about one key, which may have several parts.

    The parts are sent under the name or names in ``key_parameter``, after the fixed
    ``parameters``. They all go into the query string, unless the ``body`` of a POST is "form" or
    "json". If it is "document", the key's last part has no name: it is a JSON text, and is sent
    unchanged as the body. Texts are UTF-8.
    """

    url: str
    key_parameter: str | Sequence[str] = ()
    method: str = "GET"
    body: str | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)
    headers: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        address = urlsplit(self.url)
        if address.scheme not in ("http", "https") or not address.hostname:
            raise ValueError(f"{self.url!r} is not an http or https address")
        bodies = {"GET": [None], "POST": [None, *_CONTENT_TYPES]}
        if self.body not in bodies.get(self.method, []):
            raise ValueError(f"can't send {self.method} with body {self.body!r}")

    def request(self, *parts: str) -> Request:
        names = (
            [self.key_parameter]
            if isinstance(self.key_parameter, str)
            else self.key_parameter
        )
        named = parts[:-1] if self.body == "document" else parts
        if not parts or len(named) != len(names):
            raise ValueError(
                f"a key of {len(parts)} part(s) doesn't fit the parameters {names}"
            )
        parameters = {**self.parameters, **dict(zip(names, named))}
        headers = {name: str(value) for name, value in self.headers.items()}
        address = urlsplit(self.url)
        if self.body in (None, "document"):
            query = "&".join(filter(None, [address.query, _encode_form(parameters)]))
            address = address._replace(query=query)
        match self.body:
            case None:
                return Request(self.method, urlunsplit(address), headers)
            case "json":
                text = json.dumps(parameters, ensure_ascii=False)
            case "form":
                text = _encode_form(parameters)
            case _:
                text = parts[-1]
        headers = {"Content-Type": _CONTENT_TYPES[self.body], **headers}
        return Request(self.method, urlunsplit(address), headers, text.encode())


class Connection(ABC):
    """Carries one request at a time."""

    @abstractmethod
    def send(self, request: Request, call: Mapping[str, object]) -> bytes:
        """The body of the reply, whatever its status; raises ``OSError`` if there is no reply.

        ``call`` is the row that :meth:`Transport.prepare` made for the request's key.
        """

    def close(self) -> None:
        """Release whatever is held open."""


class RedirectingConnection(Connection):
    """Lets a GET follow redirects within its host, from http to https but never back.

    Its headers are thus never sent to anyone else. A permanent move to https is remembered.
    """

    _moved_to_https: str | None = None

    @abstractmethod
    def exchange(self, request: Request, call: Mapping[str, object]) -> Response:
        """The response to exactly this request; raises ``OSError`` if there is none."""

    def send(self, request: Request, call: Mapping[str, object]) -> bytes:
        for _ in range(_MAX_REDIRECTS):
            address = urlsplit(request.url)
            secure = urlunsplit(address._replace(scheme="https"))
            if address.netloc == self._moved_to_https:
                request = replace(request, url=secure)
            response = self.exchange(request, call)
            if not (url := _get_redirect_target(request, response)):
                return response.body
            if url == secure and response.status in _PERMANENT_STATUSES:
                self._moved_to_https = address.netloc
            request = replace(request, url=url)
        raise OSError(f"{request.url} redirects without end")


class Transport(ABC):
    """Opens connections inside tasks, so it must be picklable."""

    def prepare(self, keys: DataFrame) -> DataFrame:
        """Add what connections need to know to each distinct key's ``parts`` and first ``key``."""
        return keys

    @abstractmethod
    def connect(self) -> Connection:
        """A new connection."""


@dataclass(frozen=True)
class HttpTransport(Transport):
    """Real HTTP, over connections that are kept alive between requests and follow redirects."""

    timeout_seconds: float = 10.0

    def connect(self) -> Connection:
        return _HttpConnection(self.timeout_seconds)


@dataclass(frozen=True)
class RecordedTransport(Transport):
    """Answers from a Parquet table of recorded replies, for backfills and dry runs.

    The table has one row per ``key_column`` value, with ``status`` (null where the connection
    failed) and ``body``. It is joined to the keys, so it may be of any size.
    """

    path: str
    key_column: str

    def prepare(self, keys: DataFrame) -> DataFrame:
        table = keys.sparkSession.read.parquet(self.path)
        recorded = table.select(F.col(self.key_column).alias("key"), "status", "body")
        return keys.join(recorded, "key", "left")

    def connect(self) -> Connection:
        return _RecordedConnection()


class _HttpConnection(RedirectingConnection):
    def __init__(self, timeout_seconds: float):
        self._timeout_seconds = timeout_seconds
        self._open: http.client.HTTPConnection | None = None
        self._origin: tuple[str, str] | None = None

    def close(self) -> None:
        if self._open is not None:
            self._open.close()
            self._open = None

    def exchange(self, request: Request, call: Mapping[str, object]) -> Response:
        address = urlsplit(request.url)
        if address[:2] != self._origin:
            self.close()
        self._origin, reused = address[:2], self._open is not None
        target = urlunsplit(("", "", address.path or "/", address.query, ""))
        try:
            if not reused:
                secure = address.scheme == "https"
                kind = (
                    http.client.HTTPSConnection
                    if secure
                    else http.client.HTTPConnection
                )
                self._open = kind(address.netloc, timeout=self._timeout_seconds)
            self._open.request(
                request.method, target, request.body, dict(request.headers)
            )
            response = self._open.getresponse()
            moved = response.status in _REDIRECT_STATUSES
            location = response.headers.get("Location") if moved else None
            return Response(response.status, response.read(), location)
        except (OSError, UnicodeError, http.client.HTTPException) as error:
            self.close()
            # Servers hang up on idle connections at will; that deserves one try on a new one.
            if reused and isinstance(error, ConnectionError):
                return self.exchange(request, call)
            raise OSError(f"no reply from {request.url}") from error


def _get_redirect_target(request: Request, response: Response) -> str | None:
    """The address to ask instead, if ``response`` sends a GET to one that may be followed."""
    if request.method != "GET" or response.status not in _REDIRECT_STATUSES:
        return None
    try:
        old = urlsplit(request.url)
        new = urlsplit(urljoin(request.url, response.location))
    except ValueError:
        return None
    upgraded = (old.scheme, new.scheme, old.hostname) == ("http", "https", new.hostname)
    return (
        new.geturl() if response.location and (upgraded or old[:2] == new[:2]) else None
    )


def _encode_form(parameters: Mapping[str, object]) -> str:
    """As browsers encode forms, which keep ``*`` and escape ``~``."""
    return urlencode(parameters, safe="*").replace("~", "%7E")


class _RecordedConnection(Connection):
    def send(self, request: Request, call: Mapping[str, object]) -> bytes:
        if call["status"] is None:
            raise ConnectionError(f"no reply from {request.url}")
        return (call["body"] or "").encode()
