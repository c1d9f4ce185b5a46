"""Resolve "not modified" revisit records in a web archive to their original content (WARC 1.1, section 6.7.3).

A revisit record holds only the headers of a 304 response. Its content comes from the latest prior full response for
the same URL, provided their validators match. The as-of join that finds this response uses only keys and timestamps;
payloads are shuffled once, when they are joined to the matching revisits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    exists,
    explode,
    expr,
    get,
    greatest,
    instr,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from tankledger.llm.frames import with_preceding_aggregate
from tankledger.operators.joins import salted
from tankledger.sources.scratch import materialize_to_parquet

# Headers that a 304 response may update in a stored response (RFC 9110, section 15.4.5), plus Age and Last-Modified.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Tracking query parameters, which do not affect the page content.
TRACKING_PARAMETERS = "utm_[a-z]+|fbclid|gclid|msclkid"

# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode (RFC 3986, section 2.3).
_UNRESERVED_ESCAPE_PATTERN = "(?i)^%(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
_URL_PATTERN = (
    r"(?s)^\s*<?(?:(?i)https?://)?(?:[^/?#@]*@)?([^/?#>\s]*)([^?#>]*)\??([^#>]*)"
)


def header(headers: Column | str, name: str) -> Column:
    """Return the value of the first (`name`, `value`) header matching the lowercase name; null if missing or empty."""
    value = get(F.filter(headers, lambda field: lower(field["name"]) == name), 0)[
        "value"
    ]
    return nullif(value, lit(""))


def _extract_header_text(block: Column) -> Column:
    """Return the bytes before the first empty line as a string."""
    return substring_index(block.cast("string"), "\r\n\r\n", 1)


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse each binary WARC `record` into the columns that `resolve_revisits` expects.

    `record_id`, `record_type`, `target_uri`, `fetched_at`, `profile` and `truncated` come from the WARC header;
    `status`, `headers` and `payload` come from the enclosed HTTP message. Missing or malformed values are null. A
    record shorter than its declared length is marked as truncated.
    """

    def extract_field(name: str) -> Column:
        return get(
            regexp_extract_all(
                "warc_head", lit(rf"\n(?i){name}:[ \t]*([^\r\n]*[^\s])"), 1
            ),
            0,
        )

    record = col("record")
    content_length = extract_field("Content-Length").try_cast("int")
    header_lines = split(
        regexp_replace(make_valid_utf8("http_head"), r"\r\n[ \t]+", " "), "\r\n"
    )
    headers = transform(
        F.filter(header_lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: struct(
            substring_index(line, ":", 1).alias("name"),
            trim(substr(line, instr(line, ":") + 1)).alias("value"),
        ),
    )
    metadata = struct(
        extract_field("WARC-Record-ID").alias("record_id"),
        lower(extract_field("WARC-Type")).alias("record_type"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        extract_field("WARC-Date").try_cast("timestamp").alias("fetched_at"),
        extract_field("WARC-Profile").alias("profile"),
        (
            extract_field("WARC-Truncated").isNotNull()
            | (octet_length("block") < col("length"))
        ).alias("truncated"),
        regexp_extract("http_head", r"^HTTP/[0-9.]+ ([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
    )
    payload = substr("block", octet_length("http_head") + 5)
    return (
        raw_records.select(record, _extract_header_text(record).alias("warc_head"))
        .withColumn("length", content_length)
        .withColumn("block", substr(record, octet_length("warc_head") + 5, "length"))
        .withColumn("http_head", _extract_header_text(col("block")))
        # The generator blocks predicate pushdown. With a plain projection, each pushed filter would reparse the record.
        .select("block", "http_head", explode(array(metadata)).alias("described"))
        .select("described.*", headers.alias("headers"), payload.alias("payload"))
    )


def _normalize_percent_encoding(uri: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(token: Column) -> Column:
        escape = upper(substring(token, 1, 3))
        suffix = substr(token, lit(4))
        character = unhex(substring(token, 2, 2)).cast("string")
        decoded = when(
            token.rlike(_UNRESERVED_ESCAPE_PATTERN), concat(character, suffix)
        )
        return decoded.when(
            token.rlike(f"^{_PERCENT_ESCAPE_PATTERN}"), concat(escape, suffix)
        ).otherwise(token)

    tokens = transform(split(uri, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape)
    return when(uri.contains("%"), array_join(tokens, "")).otherwise(uri)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve the `.` and `..` segments of an absolute path without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return when(path.contains("/."), array_join(resolved_segments, "/")).otherwise(path)


def canonicalize_url(uri: Column | str) -> Column:
    """Return a canonical key shared by equivalent URLs, or null if there is no host.

    Strips the HTTP scheme, user info, `www.`, default port, fragment and tracking parameters, lowercases the host, and
    sorts the remaining parameters. Percent-encoding and dot segments are normalized (RFC 3986, section 6.2.2).
    """
    uri = _normalize_percent_encoding(col(uri) if isinstance(uri, str) else uri)
    host = regexp_replace(
        lower(regexp_extract(uri, _URL_PATTERN, 1)), r"^www\.|\.?(:80|:443)?$", ""
    )
    path = _remove_dot_segments(
        regexp_replace(rtrim(regexp_extract(uri, _URL_PATTERN, 2)), "^$", "/")
    )
    params = split(rtrim(regexp_extract(uri, _URL_PATTERN, 3)), "&")
    filtered_params = F.filter(
        params, lambda param: ~param.rlike(f"(?i)^(({TRACKING_PARAMETERS})(=|$)|$)")
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _find_latest_prior_captures(captures: DataFrame) -> DataFrame:
    """Return the maximum `original` among prior full responses for each `url` and `fetched_at` that has a revisit."""
    timeline = captures.dropna(subset=["url", "fetched_at"]).groupBy(
        "url", "fetched_at"
    )
    timeline = timeline.agg(
        F.max("original").alias("original"),
        expr("bool_or(original IS NULL) AS revisited"),
    )
    epoch_day = expr("unix_seconds(fetched_at) DIV 86400")
    prior = with_preceding_aggregate(
        timeline, F.max, "original", ["url"], epoch_day, ["fetched_at"]
    )
    return prior.filter("revisited").selectExpr(
        "url", "fetched_at", "greatest(in_section, before_section) AS original"
    )


def _revisit_outcome() -> Column:
    """Classify a revisit by weak ETag comparison if both records have an ETag, and by Last-Modified otherwise."""
    header_columns = ("headers", "stored_headers")
    etag, stored_etag = (
        regexp_replace(header(column, "etag"), "^W/", "") for column in header_columns
    )
    last_modified, stored_last_modified = (
        header(column, "last-modified") for column in header_columns
    )
    validators_match = coalesce(
        etag == stored_etag, last_modified == stored_last_modified
    )
    outcomes = create_map(
        lit(True), lit("resolved"), lit(False), lit("validator_mismatch")
    )
    validation_outcome = coalesce(outcomes[validators_match], lit("no_validator"))
    return when(col("original").isNull(), "no_earlier_response").otherwise(
        validation_outcome
    )


def _merge_headers() -> Column:
    """Return the stored headers that the revisit does not update, followed by the updated headers."""
    updates = F.filter(
        "headers", lambda field: lower(field["name"]).isin(*UPDATABLE_HEADERS)
    )

    def is_retained(stored_header: Column) -> Column:
        name = lower(stored_header["name"])
        return ~(
            name.isin(*UPDATABLE_HEADERS)
            & exists("headers", lambda field: lower(field["name"]) == name)
        )

    return concat(F.filter("stored_headers", is_retained), updates)


def resolve_revisits(records: DataFrame, revisits_per_task: int = 2_000) -> DataFrame:
    """Return one row per distinct not-modified revisit in `records`, which must have the `parse_records` schema.

    The output has `record_id`, the canonical `url`, `fetched_at` and `outcome`; `original_id` and `original_at` of the
    latest strictly earlier, non-truncated response with status 200; and, if the outcome is `resolved`, the merged
    `headers` and that response's `payload`. The other outcomes are `no_earlier_response` (also used for revisits with
    no URL or timestamp), `validator_mismatch` and `no_validator`. There is no fallback to an older response.

    Timestamp ties between responses are broken by highest ID, then highest content hash. Records are deduplicated,
    null headers count as having no validator, null payloads are passed through, and extra columns are ignored. If a
    response has more than `revisits_per_task` revisits, its join key is salted to spread them across tasks.
    """
    is_full = expr(
        "record_type <=> 'response' AND status <=> 200 AND truncated IS NOT TRUE"
    )
    is_revisit = expr(
        "record_type = 'revisit' AND coalesce(endswith(profile, '/server-not-modified'), status = 304)"
    )
    # The hash distinguishes responses with missing or duplicate IDs.
    response_key = struct(
        "fetched_at",
        "record_id",
        xxhash64("target_uri", "headers", "payload").alias("hash"),
    )
    captures = materialize_to_parquet(
        records.filter(is_full | is_revisit).select(
            "record_id",
            canonicalize_url("target_uri").alias("url"),
            "fetched_at",
            when(is_full, response_key).alias("original"),
            when(~is_full, col("headers")).alias("headers"),
        )
    )
    capture_key = ["url", "fetched_at"]
    revisits = captures.filter("original IS NULL").drop("original").distinct()
    revisits, prior, join_key = salted(
        revisits, _find_latest_prior_captures(captures), capture_key, ["record_id"]
    )
    revisits = materialize_to_parquet(
        revisits.join(prior, join_key, "left").drop("_salt")
    )

    # Cast to the exact type of the materialized keys so the join can reuse the partitioning from deduplication.
    original = response_key.cast(revisits.schema["original"].dataType).alias("original")
    stored = records.filter(is_full).select(
        original, col("headers").alias("stored_headers"), "payload"
    )
    matched = revisits.filter("original IS NOT NULL")
    matched, stored, join_key = salted(
        matched, stored, ["original"], ["record_id", "fetched_at"], revisits_per_task
    )
    joined = matched.join(
        stored.repartition(*join_key).dropDuplicates(join_key), join_key
    )
    all_revisits = joined.unionByName(
        revisits.filter("original IS NULL"), allowMissingColumns=True
    )
    is_resolved = col("outcome") == "resolved"
    return all_revisits.withColumn("outcome", _revisit_outcome()).select(
        "record_id",
        *capture_key,
        "outcome",
        col("original.record_id").alias("original_id"),
        col("original.fetched_at").alias("original_at"),
        when(is_resolved, _merge_headers()).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )
