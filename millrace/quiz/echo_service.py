"""A stub of the quiz service's remote directory that echoes requests."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.skew import lookup
from millrace.sources.remote import (
    Connection,
    RedirectingConnection,
    Request,
    Response,
    Transport,
)


@dataclass(frozen=True)
class EchoTransport(Transport):
    """Dry-run transport that echoes the request body, or the query string if there is no body.

    HTTP requests are redirected to HTTPS. Connections fail for names with a null status in the
    recorded responses at ``path``.
    """

    path: str

    def prepare(self, keys_df: DataFrame) -> DataFrame:
        responses_df = keys_df.sparkSession.read.parquet(self.path)
        failures_df = responses_df.filter("status IS NULL").selectExpr(
            "name", "true AS unreachable"
        )
        name_col = F.expr(
            "IF(size(parts) > 1, key, from_json(key, 'name STRING').name)"
        )
        return lookup(keys_df.withColumn("name", name_col), failures_df, "name")

    def connect(self) -> Connection:
        return _EchoConnection()


class _EchoConnection(RedirectingConnection):
    def exchange(self, request: Request, call: Mapping[str, object]) -> Response:
        if call["unreachable"]:
            raise ConnectionError(f"no reply from {request.url}")
        parsed_url = urlsplit(request.url)
        if parsed_url.scheme == "http":
            return Response(301, location=parsed_url._replace(scheme="https").geturl())
        return Response(200, request.body or parsed_url.query.encode())
