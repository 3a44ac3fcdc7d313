"""Feed responses: classification, record extraction and the latest response per URL.

A stored response is *counted* when its HTTP status is 200 and its body is a JSON
object with an array at ``data.content``.  Each element of that array is one
record with the keys of the staged table.  Values are read strictly by key name:

* code and count keys must hold JSON integers; quoted numbers, decimals and
  anything else give null;
* name and day keys must hold JSON strings; other values give null;
* missing keys give null, extra keys are ignored, Unicode escapes are decoded.

A body is parsed once, straight into typed records.  Integers need no further check, because the parser takes nothing
else for them; texts stay ``VARIANT`` values, which keep their JSON type, until they are read.  No Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.partitioning import spread
from tallyhouse.schema import RECAP_COLUMNS, RECAP_TEXT_COLUMNS

# Outcome of one fetch, in the order a health report lists them.
OUTCOMES = ("ok", "empty", "invalid_body", "http_error", "timeout")


# One record as parsed.
RECORD = "struct<" + ", ".join(f"{c}: {'variant' if c in RECAP_TEXT_COLUMNS else 'bigint'}" for c in RECAP_COLUMNS) + ">"


def envelope_content(body: Column, record_type: str) -> Column:
    """``data.content`` of a JSON object body as an array of ``record_type``; null when absent or not such an array.

    The body is read as the only element of an array: text behind the object, or a second object, makes it invalid.
    """
    envelopes = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<struct<data:struct<content:array<{record_type}>>>>")
    return F.when(F.size(envelopes) == 1, F.get(envelopes, F.lit(0))["data"]["content"])


def content_array(body: Column) -> Column:
    """``data.content`` as typed records; of a key that a record repeats, the last value counts.

    An array that also holds something other than objects is read again value by value, which makes those elements
    records without values; there, a record that repeats a key has none either.
    """
    return F.coalesce(envelope_content(body, RECORD), F.transform(envelope_content(body, "variant"), lambda v: F.struct(
        *[F.try_variant_get(v, f"$.{c}", "variant").alias(c) if c in RECAP_TEXT_COLUMNS else integer_value(v, c).alias(c) for c in RECAP_COLUMNS]
    )))


def content_values(body: Column) -> Column:
    """``data.content`` as an array of ``VARIANT`` values with all their keys, known or not."""
    return F.coalesce(envelope_content(body, "variant"), F.transform(envelope_content(body, "string"), F.try_parse_json))


def with_content(payloads: DataFrame, parse=content_array) -> DataFrame:
    """Add ``content``: the record array of a status-200 response, else null.

    The array is handed on by ``explode``: the optimizer copies plain expressions into every filter and column that
    uses them, and each copy would parse the body again.
    """
    content = F.when(F.col("http_status") == 200, parse(F.col("body")))
    return spread(payloads, "payload_id").select("*", F.explode(F.array(content)).alias("content"))


def outcome(http_status: Column, content: Column) -> Column:
    """Fetch outcome from the status and the parsed record array."""
    return (
        F.when(http_status.isNull(), F.lit("timeout"))
        .when(http_status != 200, F.lit("http_error"))
        .when(content.isNull(), F.lit("invalid_body"))
        .when(F.size(content) == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )


def classify(payloads: DataFrame) -> DataFrame:
    """Every response with its ``outcome`` and its ``content`` (null unless counted)."""
    parsed = with_content(payloads)
    return parsed.withColumn("outcome", outcome(F.col("http_status"), F.col("content")))


def counted(payloads: DataFrame, parse=content_array) -> DataFrame:
    """Counted responses (status 200 with a record array), with ``content``."""
    return with_content(payloads, parse).where(F.col("content").isNotNull())


def latest_ids(responses: DataFrame, earliest: bool = False) -> DataFrame:
    """Per ``request_url`` the payload_id of the latest response (ties: larger payload_id).

    With ``earliest`` it is the earliest one instead (ties: smaller payload_id).
    A grouped max over (fetched_at, payload_id) is partially aggregated on the
    map side, so a URL fetched very often costs no more than any other.
    """
    version = F.struct("fetched_at", "payload_id")
    pick = F.min(version) if earliest else F.max(version)
    return responses.groupBy("request_url").agg(pick.alias("_v")).select(F.col("_v.payload_id").alias("payload_id"))


def latest_counted(payloads: DataFrame, earliest: bool = False) -> DataFrame:
    """The counted response used for each URL: the latest (or earliest) by fetched_at, then payload_id."""
    c = counted(payloads)
    ids = latest_ids(c.select("request_url", "fetched_at", "payload_id"), earliest)
    return c.join(ids, "payload_id", "left_semi")


def integer_value(value: Column, key: str) -> Column:
    """One key of a ``VARIANT`` object, null unless it holds a JSON integer."""
    found = F.try_variant_get(value, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(found) == "BIGINT", F.try_variant_get(found, "$", "bigint"))


def record_columns(rec: Column) -> list[Column]:
    """The 20 staged columns of one parsed record, in staged-table order; a text that is not a JSON string is null."""

    def text(value: Column) -> Column:
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))

    return [(text(rec[c]) if c in RECAP_TEXT_COLUMNS else rec[c]).alias(c) for c in RECAP_COLUMNS]


def explode_records(responses: DataFrame, keep: tuple[str, ...] = ("payload_id",)) -> DataFrame:
    """One row per element of ``content``: the ``keep`` columns, record_index and the 20 staged columns."""
    exploded = responses.select(*keep, F.posexplode("content").alias("record_index", "_rec"))
    return exploded.select(
        *keep, F.col("record_index").cast("int").alias("record_index"), *record_columns(F.col("_rec"))
    )


def json_records(payloads: DataFrame) -> DataFrame:
    """Every record of every counted response, with its payload_id and 0-based position."""
    return explode_records(counted(payloads))


def staged_records(payloads: DataFrame) -> DataFrame:
    """The staged wide table implied by the responses: records of the latest counted response per URL."""
    return explode_records(latest_counted(payloads)).select(*RECAP_COLUMNS)


# Reference SQL (DuckDB) over the stored responses registered as ``recap_payloads``.
_COUNTED_SQL = """
SELECT payload_id, endpoint_id, request_url, fetched_at, json_extract(body, '$.data.content') AS content
FROM recap_payloads
WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  AND json_type(body, '$.data.content') = 'ARRAY'
"""

_ELEMENTS_SQL = f"""
SELECT c.payload_id, c.endpoint_id, c.request_url, c.fetched_at, CAST(g.i AS INTEGER) AS record_index,
       json_extract(c.content, '$[' || g.i || ']') AS rec
FROM ({_COUNTED_SQL}) c, LATERAL (SELECT unnest(range(CAST(json_array_length(c.content) AS BIGINT))) AS i) g
"""


def _sql_value(col: str) -> str:
    if col in RECAP_TEXT_COLUMNS:
        return f"CASE WHEN json_type(rec, '$.{col}') = 'VARCHAR' THEN json_extract_string(rec, '$.{col}') END AS \"{col}\""
    return (
        f"CASE WHEN json_type(rec, '$.{col}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract(rec, '$.{col}') AS BIGINT) END AS \"{col}\""
    )


RECORD_COLUMNS_SQL = ",\n       ".join(_sql_value(c) for c in RECAP_COLUMNS)

JSON_RECORDS_SQL = f"""
SELECT payload_id, record_index,
       {RECORD_COLUMNS_SQL}
FROM ({_ELEMENTS_SQL})
"""

LATEST_ELEMENTS_SQL = f"""
SELECT * FROM ({_ELEMENTS_SQL}) e
WHERE payload_id IN (
  SELECT arg_max(payload_id, (fetched_at, payload_id)) FROM ({_COUNTED_SQL}) GROUP BY request_url
)
"""

STAGED_RECORDS_SQL = f"""
SELECT {RECORD_COLUMNS_SQL}
FROM ({LATEST_ELEMENTS_SQL})
"""
