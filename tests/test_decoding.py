"""Test the decoders against Python's JSON parser, using synthetic bodies corrupted at each position."""

import json

import pytest

from tankledger.schemas import RESPONSES
from tankledger.sources import responses
from tankledger.sources.tables import read_table
from tests.support import TODAY, make_df, response, values

BODY_TEMPLATE = (
    '{"status":"ok","meta":META,"data":{"1":{"nickname":"first"},"2":PAYLOAD,'
    '"3":{"nickname":"\\u0416 \\"last\\"","statistics":{"all":{"wins":9}}}}}'
)
DEFAULT_BODY_PARTS = {
    "META": "{}",
    "PAYLOAD": '{"last_battle_time":TIME,"statistics":STATISTICS,"nickname":"mine"}',
    "TIME": "5",
    "STATISTICS": '{"all":MODE}',
    "MODE": '{"wins":WINS,"hits":4}',
    "WINS": "3",
}
EDGE_CASE_VALUES = [
    *["null", "true", "-7", "0.5", "1e400", str(2**63 - 1), str(2**63), "1" + "0" * 50],
    *[
        '""',
        '"many"',
        '"\\u0000"',
        '"\\ud800"',
        "[]",
        "{}",
        '[{"wins":1}]',
        '{"marker":false}',
        "[" * 40 + "]" * 40,
    ],
    *[
        "",
        "01",
        "+1",
        "NaN",
        "'single'",
        '"raw\nbreak"',
        '"\\x"',
        "1,",
        "1 2",
        "/* note */1",
        "}",
        "]",
    ],
]


def make_body(**overrides):
    body = BODY_TEMPLATE
    for placeholder, text in (DEFAULT_BODY_PARTS | overrides).items():
        body = body.replace(placeholder, text)
    return body


def parse_strict_json(body):
    """Parse the body into a dict, or return None if it is not a strictly valid JSON object."""
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def extract_bigint(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value if type(value) is int and abs(value) < 2**63 else None


def test_type_errors_null_only_the_field_and_syntax_errors_reject_only_the_response(
    spark,
):
    valid = make_body()
    bodies = [valid[:end] for end in range(len(valid) + 1)] + [
        valid + suffix for suffix in (" ", "}", "]", ",", valid)
    ]
    bodies += [valid + ',"more":1', valid + ',"marker":true}']
    bodies += [
        make_body(**{name: value})
        for name in DEFAULT_BODY_PARTS
        for value in EDGE_CASE_VALUES
    ]
    defaults = dict(
        endpoint=responses.ACCOUNT_INFO, requested_ids=[1], fetched_at=TODAY
    )
    raw_df = make_df(
        spark,
        RESPONSES,
        [dict(defaults, response_id=n, body=body) for n, body in enumerate(bodies)],
    )
    documents = {
        response_id: parse_strict_json(body) for response_id, body in enumerate(bodies)
    }

    for payload_type in (None, "variant"):
        statuses = values(
            responses.parse_envelopes(raw_df, payload_type), "response_id", "status"
        )
        assert [(bodies[response_id], status) for response_id, status in statuses] == [
            (bodies[response_id], "ok" if document else "malformed")
            for response_id, document in documents.items()
        ]
    columns = [
        "response_id",
        "player_id",
        "nickname",
        "last_battle_time",
        "stat_all_wins",
        "stat_all_hits",
    ]
    paths = [
        ["last_battle_time"],
        ["statistics", "all", "wins"],
        ["statistics", "all", "hits"],
    ]
    assert values(responses.ResponseDecoder(raw_df).players(), *columns) == [
        (
            response_id,
            int(player_id),
            payload.get("nickname"),
            *[extract_bigint(payload, *path) for path in paths],
        )
        for response_id, document in documents.items()
        for player_id, payload in (document["data"] if document else {}).items()
        if isinstance(payload, dict)
    ]


def test_object_or_array_nickname_decodes_to_null(spark):
    names = {1: {"a": 1}, 2: ["b"], 3: '{"a":1}', 4: 5, 5: None, 6: "<"}
    rows = [
        response(
            1,
            responses.ACCOUNT_INFO,
            TODAY,
            {id_: {"nickname": name} for id_, name in names.items()},
        )
    ]
    decoded = values(
        responses.ResponseDecoder(make_df(spark, RESPONSES, rows)).players(),
        "player_id",
        "nickname",
    )
    assert decoded == [
        (1, None),
        (2, None),
        (3, '{"a":1}'),
        (4, "5"),
        (5, None),
        (6, "<"),
    ]


def test_malformed_body_cannot_spoof_end_marker(spark):
    valid_row = response(1, responses.ACCOUNT_INFO, TODAY, {1: {}})
    rows = [
        valid_row | {"body": valid_row["body"] + suffix}
        for suffix in ('],"marker":true}', '],"marker":0}')
    ]
    assert (
        values(responses.parse_envelopes(make_df(spark, RESPONSES, rows)), "status")
        == [("malformed",)] * 2
    )


@pytest.mark.parametrize("bitmap_words", [1, 500_000])
def test_deduplicates_responses_regardless_of_bitmap_collisions(spark, bitmap_words):
    rows = [
        response(id_, responses.ACCOUNT_INFO, TODAY, {id_: {}})
        for id_ in range(-100, 100)
    ]
    result = responses.deduplicate_responses(
        make_df(spark, RESPONSES, rows + rows[::5] + rows[:1] * 300), bitmap_words
    )
    assert values(result, "response_id", "body") == [
        (row["response_id"], row["body"]) for row in rows
    ]


def test_typed_and_untyped_parsing_give_same_validation_results(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, RESPONSES)
    columns = ["response_id", "status", "entity_id", "verdict"]
    for endpoint in (responses.CLAN_INFO, responses.ACCOUNT_INFO, responses.TANK_STATS):
        untyped_df = responses.validate_entries(
            responses.filter_by_endpoints(raw_df, endpoint)
        )
        assert values(
            responses.ResponseDecoder(raw_df).entries(endpoint), *columns
        ) == values(untyped_df, *columns)
