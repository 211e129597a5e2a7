"""Reports that parse untrusted JSON, XML and URLs without failing on malformed input."""

from __future__ import annotations

import re
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_type

from millrace.operators.decode import decode
from millrace.operators.sizing import repartition_if_needed
from millrace.operators.urls import parse_http_url
from millrace.quiz.tables import table

# Reply schema. Any JSON value parses as STRING, so only the map and array types can mismatch.
_REPLY_FIELDS = """name STRING, city STRING, error STRING,
    school MAP<STRING, STRING>, badges ARRAY<STRING>"""

_CLIENT_REPORT_TYPE = pa.struct(
    {
        "readable": pa.bool_(),
        "app": pa.string(),
        "build": pa.int32(),
        "os": pa.string(),
        "error_codes": pa.list_(pa.string()),
        "first_error": pa.string(),
    }
)


def reply_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, city, error, school code and badges from each directory service reply."""
    replies = repartition_if_needed(
        table(spark, data_dir, "lookup_replies")
    ).selectExpr("name", "body AS payload")
    return decode(replies, StructType.fromDDL(_REPLY_FIELDS)).selectExpr(
        "name",
        "record.name AS reply_name",
        "record.city",
        "record.error",
        "record.school['code'] AS school_code",
        "get(record.badges, 0) AS first_badge",
        "array_size(record.badges) AS badges",
    )


def feedback_url_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path, ``ref`` query parameter and fragment from each form's page URL."""
    forms = repartition_if_needed(
        table(spark, data_dir, "feedback_forms").select("form_id", "page_url")
    )
    return forms.select("form_id", parse_http_url("page_url").alias("url")).selectExpr(
        "form_id",
        "url.host",
        "url.path",
        "get(regexp_extract_all(url.query, '(?:^|&)ref=([^&]*)'), 0) AS ref",
        "url.fragment",
    )


def client_xml_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the app, build, OS and errors from each form's XML report, if it can be parsed.

    Spark's xpath functions fail the job on malformed XML and reparse the document for each field,
    so a Python Arrow UDF parses each report once instead.
    """

    def parse_reports(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_client_report, documents.to_pylist()), _CLIENT_REPORT_TYPE
        )

    parse_udf = F.arrow_udf(parse_reports, from_arrow_type(_CLIENT_REPORT_TYPE))
    forms = repartition_if_needed(
        table(spark, data_dir, "feedback_forms").select("form_id", "client_xml")
    )
    return forms.select("form_id", parse_udf("client_xml").alias("report")).select(
        "form_id", "report.*"
    )


def _parse_client_report(document: str | None) -> dict:
    root = _try_parse_xml(document or "")
    if root is None or root.tag != "client":
        return {"readable": False}
    build = root.get("build", "")
    errors = root.findall("error")
    return {
        "readable": True,
        "app": root.get("app") or None,
        "build": int(build) if re.fullmatch("[0-9]{1,9}", build) else None,
        "os": _text(root.find("os")),
        "error_codes": [
            error.get("code") for error in errors if "code" in error.attrib
        ],
        "first_error": _text(root.find("error")),
    }


def _try_parse_xml(document: str) -> Element | None:
    """Return the root element, or None if invalid. Rejecting DOCTYPEs prevents entity attacks."""

    def reject_doctype(*_declaration: object) -> None:
        raise expat.ExpatError("document type declaration")

    parser = expat.ParserCreate()
    builder = TreeBuilder()
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.StartDoctypeDeclHandler = reject_doctype
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()) or None
