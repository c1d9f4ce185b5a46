"""Decode raw API responses into typed rows.

A body is `{"status": "ok", "data": {"<id>": payload}}` or an error. Each member of `data` with an integer key is an
*entry*. A value that cannot be parsed as its declared type becomes null without affecting other values.

The decoders are narrow transformations, so a redelivered response is decoded again. This is harmless if the next
step selects the latest row per id; otherwise, apply `deduplicate_responses` first.
"""

import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, from_json, lit

from tankledger.functions.days import local_day_start, day_literal, shift_day
from tankledger.parallel import run_concurrently
from tankledger.schemas import COUNTERS, MODES
from tankledger.sources.scratch import checkpoint_with_metrics

CLAN_INFO = "clans/info/"
ACCOUNT_INFO = "account/info/"
CLAN_LOOKUP = "clans/accountinfo/"
TANK_STATS = "tanks/stats/"

FETCH_ORDER = ["fetched_at", "response_id"]
LOG_TEXT_LIMIT = 1_000

_COUNTER_TYPES = dict.fromkeys(COUNTERS, "bigint")
_MODE_TYPES = {
    "all": _COUNTER_TYPES,
    "rating": _COUNTER_TYPES | {"capture_points": "bigint", "mm_rating": "double"},
}
_STATISTICS_DDL = ", ".join(
    f"{mode}: struct<{', '.join(map(': '.join, _MODE_TYPES[mode].items()))}>"
    for mode in MODES
)
# Variants are needed to distinguish a missing roster from a null one, and a name from an object or array.
_PAYLOAD_TYPES = {
    CLAN_INFO: "struct<name: variant, tag: variant, members_count: int, leader_name: variant, members_ids: variant>",
    ACCOUNT_INFO: f"struct<nickname: variant, last_battle_time: bigint, statistics: struct<{_STATISTICS_DDL}>>",
    CLAN_LOOKUP: "struct<clan_id: bigint, clan: struct<name: variant, tag: variant>>",
    TANK_STATS: (
        "array<struct<tank_id: bigint, last_battle_time: bigint, mark_of_mastery: int, all: map<string, bigint>>>"
    ),
}
_ERROR_CONDITION = "status != 'ok' OR verdict NOT IN ('usable', 'empty')"


def deduplicate_responses(
    responses: DataFrame, bitmap_words: int = 500_000
) -> DataFrame:
    """Drop redelivered responses (exact duplicate rows) while avoiding a shuffle of the unique bodies.

    Duplicate ids are found from the id column and flagged in a bitmap of at most `bitmap_words` 64-bit words. Only
    flagged rows are deduplicated. A false positive from a hash collision is shuffled unnecessarily but not dropped.
    """
    word_index = f"pmod(shiftright(xxhash64(response_id), 6), {bitmap_words})"
    bit_mask = "shiftleft(1L, int(xxhash64(response_id) & 63))"
    duplicate_ids = responses.groupBy("response_id").count().filter("count > 1")
    bitmap = broadcast(
        duplicate_ids.groupBy(expr(f"{word_index} AS slot")).agg(
            expr(f"bit_or({bit_mask}) AS bits")
        )
    )
    is_flagged = expr(f"slot = {word_index} AND (bits & {bit_mask}) != 0")
    deduplicated = responses.join(bitmap, is_flagged, "left_semi").dropDuplicates(
        ["response_id", "endpoint", "fetched_at"]
    )
    return responses.join(bitmap, is_flagged, "left_anti").union(deduplicated)


def filter_by_endpoints(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Return the responses whose endpoint exactly matches one of `endpoints`."""
    return responses.filter(col("endpoint").isin(*endpoints))


def _parse_json_bodies(responses: DataFrame, schema: str) -> DataFrame:
    """Add `envelope`: the body parsed as the struct type `schema`, or null if it is not a JSON object.

    Nearly all bodies match the schema and use `from_json`, which is about twice as fast as variant parsing. It rejects
    the whole body on a single type mismatch, so those bodies are reparsed as variants. Their numeric fields are cast
    via string, because a direct variant cast would coerce `true` and 1.5 to 1.

    Both parsers ignore trailing text after the first value. To detect it, the body is wrapped in a single-element
    array followed by a marker. The marker is the body's hash, so the body cannot spoof it.
    """
    json_options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "misfit",
    }
    wrapped_body = expr(
        """concat('{"body":[', body, '],"marker":', xxhash64(body), '}')"""
    )
    string_schema = re.sub(r"\b(bigint|int|double)\b", "string", schema)
    fallback_sql = f"try_cast(try_variant_get(variant, '$.body[0]', '{string_schema}') AS {schema})"
    envelope_sql = f"""CASE
        WHEN typed.misfit IS NULL AND typed.marker = xxhash64(body) THEN if(size(typed.body) = 1, typed.body[0], NULL)
        WHEN try_variant_get(variant, '$.marker', 'bigint') = xxhash64(body)
            AND try_variant_get(variant, '$.body[1]') IS NULL THEN {fallback_sql} END"""
    parsed = from_json(
        wrapped_body,
        f"body array<{schema}>, marker bigint, misfit string",
        json_options,
    )
    return (
        responses.withColumn("typed", parsed).withColumn(
            "variant", expr("try_parse_json(typed.misfit)")
        )
        # The generator blocks predicate pushdown. With a plain projection, each pushed filter would reparse the body.
        .withColumn("envelope", expr(f"explode(array({envelope_sql}))"))
    )


def parse_envelopes(responses: DataFrame, payload_type: str | None = None) -> DataFrame:
    """Replace `body` with its parsed `status` (ok, api_error or malformed) and `error`.

    If `payload_type` is given, also return the payloads in `data`. If any of them does not match the type, `as_sent`
    holds the raw payloads.
    """
    fields = (
        "status: string, error: struct<code: string, field: string, message: string>"
    )
    columns = [
        "CASE WHEN envelope IS NULL THEN 'malformed' WHEN envelope.status = 'ok' THEN 'ok' ELSE 'api_error' END status",
        "envelope.error",
    ]
    if payload_type:
        fields += f", data: map<string, {payload_type}>"
        columns.append("if(envelope.status = 'ok', envelope.data, NULL) AS data")
        columns.append(
            "try_variant_get(variant, '$.body[0].data', 'map<string, variant>') AS as_sent"
        )
    return _parse_json_bodies(responses, f"struct<{fields}>").selectExpr(
        *FETCH_ORDER, "endpoint", "requested_ids", *columns
    )


def entry_id_sql(key_column: str) -> str:
    """Build SQL that casts a `data` key to an id, yielding null if the key is not an integer."""
    return rf"if({key_column} RLIKE r'\A-?[0-9]+\z', try_cast({key_column} AS bigint), NULL)"


def _variant_to_string_sql(variant: str) -> str:
    """Build SQL that casts a variant to a string, yielding null for objects and arrays."""
    return f"if(contains(schema_of_variant({variant}), '<'), NULL, string({variant}))"


def _parse_entries(responses: DataFrame, endpoint: str) -> DataFrame:
    """Like `validate_entries`, but parse `payload` with the endpoint's schema, yielding null on a mismatch."""
    null_payload_case = "WHEN payload IS NULL THEN if(array_contains(misfits, entry_name), 'not_a_document', 'empty')"
    invalid_roster = "payload.members_ids IS NOT NULL AND try_cast(payload.members_ids AS array<string>) IS NULL"
    validation_rules = {
        CLAN_INFO: f"{null_payload_case} WHEN {invalid_roster} THEN 'unusable_roster'",
        ACCOUNT_INFO: null_payload_case,
        CLAN_LOOKUP: "WHEN payload IS NULL THEN 'empty'",
        TANK_STATS: "WHEN payload IS NULL THEN 'not_a_list'",
    }
    unparsed_keys = "map_keys(map_filter(as_sent, (name, sent) -> data[name] IS NULL AND NOT is_variant_null(sent)))"
    return (
        parse_envelopes(
            filter_by_endpoints(responses, endpoint), _PAYLOAD_TYPES[endpoint]
        )
        .withColumns(
            {
                "misfits": expr(unparsed_keys),
                "requested_ids": expr("if(status = 'ok', NULL, requested_ids)"),
            }
        )
        .selectExpr("*", "explode_outer(data) AS (entry_name, payload)")
        .withColumn("entity_id", expr(entry_id_sql("entry_name")))
        .withColumn(
            "verdict",
            expr(
                f"CASE WHEN entity_id IS NULL THEN NULL {validation_rules[endpoint]} ELSE 'usable' END"
            ),
        )
        .drop("data", "as_sent", "misfits", "entry_name")
    )


class ResponseDecoder:
    """Decode responses into typed rows, optionally only those fetched on day `as_of` in time zone `zone`.

    `collected_date` is set to `as_of` if given, otherwise to the local day on which the response was fetched.
    """

    def __init__(
        self, responses: DataFrame, as_of: int | None = None, zone: str = "UTC"
    ):
        if as_of is not None:
            responses = responses.filter(
                f"fetched_at >= {as_of} AND fetched_at < {shift_day(as_of, 1, zone)}"
            )
        self.responses = responses
        self.as_of = as_of
        self.zone = zone
        self._kept: dict[str, tuple[DataFrame, int]] = {}

    def keep(self, *endpoints: str) -> int:
        """Eagerly parse and checkpoint these endpoints' entries for reuse, and return their total row count."""

        def checkpoint_entries(endpoint: str) -> None:
            self._kept[endpoint] = checkpoint_with_metrics(
                self.entries(endpoint), "count(*)"
            )

        run_concurrently(
            self.responses.sparkSession,
            *[
                partial(checkpoint_entries, name)
                for name in endpoints
                if name not in self._kept
            ],
        )
        return sum(self._kept[name][1] for name in endpoints)

    def entries(self, endpoint: str) -> DataFrame:
        """Return each entry with its typed `payload` and `verdict`, plus one row per response with no entries."""
        if endpoint in self._kept:
            return self._kept[endpoint][0]
        day = (
            local_day_start(col("fetched_at"), self.zone)
            if self.as_of is None
            else day_literal(self.as_of)
        )
        return _parse_entries(self.responses, endpoint).withColumn(
            "collected_date", day
        )

    def problems(self, endpoint: str) -> DataFrame:
        """Return an error log row with `response_id` per failed response or rejected entry, including redeliveries."""
        return _to_error_log_rows(self.entries(endpoint).filter(_ERROR_CONDITION))

    def _usable(self, endpoint: str, id_column: str, *columns: str) -> DataFrame:
        entries = self.entries(endpoint).filter("verdict = 'usable'")
        return entries.selectExpr(
            "response_id",
            f"entity_id AS {id_column}",
            "fetched_at",
            "collected_date",
            *columns,
        )

    def clans(self) -> DataFrame:
        """Return one row per clan document. A missing roster becomes empty; a non-array roster rejects the document."""
        roster_sql = (
            "try_cast(try_cast(payload.members_ids AS array<string>) AS array<bigint>)"
        )
        return self._usable(
            CLAN_INFO,
            "clan_id",
            f"{_variant_to_string_sql('payload.name')} AS name",
            f"{_variant_to_string_sql('payload.tag')} AS tag",
            "payload.members_count",
            f"{_variant_to_string_sql('payload.leader_name')} AS leader_name",
            f"if(payload.members_ids IS NULL, array(), {roster_sql}) AS members_ids",
        )

    def players(self) -> DataFrame:
        """Return one row per account document, with statistics for both modes. Missing values are null, never 0."""
        return self._usable(
            ACCOUNT_INFO,
            "player_id",
            f"{_variant_to_string_sql('payload.nickname')} AS nickname",
            "payload.last_battle_time",
            *[
                f"payload.statistics.{mode}.{name} stat_{mode}_{name}"
                for mode in MODES
                for name in _MODE_TYPES[mode]
            ],
        )

    def player_clans(self) -> DataFrame:
        """Return one row per clan lookup result. A null payload is valid and means the player has no clan."""
        entries = self.entries(CLAN_LOOKUP).filter("entity_id IS NOT NULL")
        return entries.selectExpr(
            "response_id",
            "entity_id AS player_id",
            "fetched_at",
            "payload.clan_id",
            f"{_variant_to_string_sql('payload.clan.name')} AS clan_name",
            f"{_variant_to_string_sql('payload.clan.tag')} AS clan_tag",
        )

    def tank_lists(self) -> DataFrame:
        """Return one row per player entry with a tank list, as a `tanks` array for `explode_played_tanks`."""
        return self._usable(TANK_STATS, "player_id", "payload AS tanks")

    def tanks(self) -> DataFrame:
        """Return one row per played tank in each tank list."""
        return explode_played_tanks(self.tank_lists())


def explode_played_tanks(tank_lists: DataFrame) -> DataFrame:
    """Explode `tanks` into one row per element with a tank id and nonzero battles; `position` is its array index.

    Missing counters default to 0 while explicit nulls stay null, so a tank with null battles counts as played.
    A `last_battle_time` of 0 becomes null.
    """
    counters = [
        f"coalesce(tank.all.{c}, if(map_contains_key(tank.all, '{c}'), NULL, 0)) AS {c}"
        for c in COUNTERS
    ]
    return (
        tank_lists.selectExpr("*", "posexplode(tanks) AS (position, tank)")
        .selectExpr(
            "response_id",
            "player_id",
            "position",
            "fetched_at",
            "tank.tank_id",
            "collected_date",
            "nullif(tank.last_battle_time, 0) AS last_battle_time",
            "tank.mark_of_mastery",
            *counters,
        )
        .filter("tank_id IS NOT NULL AND battles IS DISTINCT FROM 0")
    )


def decode_envelope(responses: DataFrame) -> DataFrame:
    """Return the outcome per response and id: ok or null_payload per entry, or the failure status per requested id."""
    success_outcomes = """transform(map_entries(data), entry ->
        struct(entry.key AS entry_name, if(is_variant_null(entry.value), 'null_payload', 'ok') AS outcome))"""
    failure_outcomes = "transform(array_distinct(requested_ids), id -> struct(string(id) AS entry_name, status AS outcome))"
    return (
        parse_envelopes(responses, "variant")
        .selectExpr(
            "*", f"inline(if(status = 'ok', {success_outcomes}, {failure_outcomes}))"
        )
        .withColumn("entity_id", expr(entry_id_sql("entry_name")))
        .filter("entity_id IS NOT NULL")
        .selectExpr(
            "response_id",
            "entity_id",
            "endpoint",
            "fetched_at",
            "outcome",
            "if(status = 'api_error', error.code, NULL) AS error_code",
            "if(status = 'api_error', coalesce(error.field, 'unknown'), NULL) AS error_field",
            "if(status = 'api_error', coalesce(error.message, 'unknown'), NULL) AS error_message",
        )
    )


def validate_entries(responses: DataFrame) -> DataFrame:
    """Assign each entry a `verdict`: usable, empty (a null that the endpoint allows) or a rejection reason.

    A response without entries yields one row with a null `entity_id`, so failures are detected in the same pass.
    """
    # A cast to any array (or struct) type returns null if and only if the value is not an array (or object).
    verdict_sql = f"""CASE
        WHEN entity_id IS NULL THEN NULL
        WHEN endpoint = '{TANK_STATS}' THEN if(try_cast(payload AS array<boolean>) IS NULL, 'not_a_list', 'usable')
        WHEN is_variant_null(payload) THEN 'empty'
        WHEN endpoint NOT IN ('{CLAN_INFO}', '{ACCOUNT_INFO}') THEN 'usable'
        WHEN try_cast(payload AS struct<name: string>) IS NULL THEN 'not_a_document'
        WHEN endpoint = '{CLAN_INFO}' AND try_variant_get(payload, '$.members_ids') IS NOT NULL
            AND try_variant_get(payload, '$.members_ids', 'array<boolean>') IS NULL THEN 'unusable_roster'
        ELSE 'usable' END"""
    return (
        parse_envelopes(responses, "variant")
        .selectExpr("*", "explode_outer(data) AS (entry_name, payload)")
        .withColumn("entity_id", expr(entry_id_sql("entry_name")))
        .withColumn("verdict", expr(verdict_sql))
        .drop("data", "entry_name")
    )


def get_rejected_entries(responses: DataFrame) -> DataFrame:
    """Return the entries that the decoders reject, with the rejection reason and raw payload."""
    return (
        validate_entries(responses)
        .filter("verdict NOT IN ('usable', 'empty')")
        .selectExpr(
            "response_id",
            "entity_id",
            "endpoint",
            "fetched_at",
            "verdict AS reason",
            "to_json(payload) AS payload",
        )
        .distinct()
    )


def get_failed_responses(responses: DataFrame) -> DataFrame:
    """Return one error log row per failed response, with its `response_id`."""
    null_entry_columns = {
        "entity_id": lit(None).cast("bigint"),
        "verdict": lit(None).cast("string"),
    }
    return _to_error_log_rows(
        parse_envelopes(responses)
        .filter("status != 'ok'")
        .withColumns(null_entry_columns)
    ).distinct()


def _to_error_log_rows(errors: DataFrame) -> DataFrame:
    # Map each error type to the error log's field, code and message.
    error_sql = """CASE status
        WHEN 'api_error' THEN array(
            coalesce(error.field, 'unknown'), coalesce(error.code, 'None'), coalesce(error.message, 'unknown'))
        WHEN 'malformed' THEN array('EXCEPTION', 'NETWORK_ERROR', 'malformed')
        ELSE array('payload', 'REJECTED', verdict) END"""
    ids_sql = "coalesce(string(entity_id), array_join(CAST(requested_ids AS array<string>), ','))"
    return errors.withColumn("problem", expr(error_sql)).selectExpr(
        "fetched_at AS logged_at",
        "endpoint",
        "problem[0] AS error_field",
        "problem[1] AS error_code",
        f"left(problem[2], {LOG_TEXT_LIMIT}) AS error_message",
        f"left({ids_sql}, {LOG_TEXT_LIMIT}) AS ids",
        "response_id",
    )
