"""Generate small random tables dense in edge cases. All data, including the malformed bodies, is synthetic.

IDs, timestamps and counters come from narrow ranges, so ties, boundary values, counter resets and late or duplicate
responses are common.
"""

import json
import random
from datetime import date, timedelta

from tankledger.functions.days import SECONDS_PER_DAY
from tankledger.plans.defaults import TARGET_PLAYER
from tankledger.schemas import COUNTERS, MODE_COUNTERS
from tankledger.sources.responses import (
    ACCOUNT_INFO,
    CLAN_INFO,
    CLAN_LOOKUP,
    TANK_STATS,
)
from tests.support import day

PLAYER_IDS = [TARGET_PLAYER + n for n in range(60)]
TANK_IDS = list(range(1, 15))
CLAN_IDS = list(range(100, 140))
DAYS = [day(n) for n in (-130, -91, -90, -61, -60, -31, -30, -29, -3, -1, 0, 1)]
TEXTS = [
    "Ada",
    "ada",
    " Ada ",
    "",
    'say "hi", twice',
    "two\nlines",
    "back\\slash",
    "é",
    "é",
    "Жук 🛡",
    "￮",
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>closed</html>",
    "[1]",
    "null",
    '"ok"',
    '{"status":"ok"',
    '{"status":"ok","data":{}} and more',
    '{"status":"ok"}{"status":"ok"}',
    "{}",
    '{"status":"OK","data":{"100":{}}}',
    '{"status":"error","error":null}',
    '{"status":"error","error":"busy"}',
    '{"status":"error","error":{"code":"LIMIT","field":null}}',
    json.dumps(
        {
            "status": "error",
            "error": {"code": 504, "field": "id", "message": "🛡" * 1200},
        }
    ),
    '{"status":"ok"}',
    '{"status":"ok","data":null}',
    ' {"status":"ok","data":[1]}\n',
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_probability=0.1):
        return None if self.random() < null_probability else value

    def counter(self):
        return self.maybe(
            self.choice([0, -1, *[self.randint(1, 400) for _ in range(12)]]), 0.07
        )

    def counters(self, names):
        row = {name: self.counter() for name in names}
        if row.get("battles") and self.random() < 0.8:
            row["wins"] = row["battles"] // 2 + self.randint(-3, 3)
        return row

    def battle_time(self, base_time):
        jittered_time = base_time + self.choice(
            [0, 0, -1, 3600, -3 * SECONDS_PER_DAY, SECONDS_PER_DAY]
        )
        return self.maybe(
            self.choice(
                [
                    jittered_time,
                    jittered_time,
                    jittered_time,
                    jittered_time,
                    self.choice(DAYS),
                    0,
                    -5,
                ]
            )
        )

    def document(self, **fields):
        sampled_fields = {
            name: self.maybe(value, 0.05)
            for name, value in fields.items()
            if self.random() > 0.07
        }
        return sampled_fields | {"unknown": [1, {"x": None}]}

    def number(self, value):
        return self.choice([value] * 30 + ["many", True, {}, str(value)])

    def roster(self):
        return [
            self.maybe(self.choice(PLAYER_IDS) + self.choice([0, 0, 0, 7]))
            for _ in range(self.randint(0, 6))
        ]

    def payload(self, endpoint, fetched_at):
        if self.random() < 0.12:
            return self.choice([None, None, 7, "hidden", [], {}])
        time = self.choice(
            [
                0,
                day(-30),
                fetched_at - fetched_at % 3600,
                *[day(n) + 3600 for n in range(4)],
            ]
        )
        if endpoint == CLAN_INFO:
            roster = self.choice([self.roster() for _ in range(10)] + ["1,2", {}])
            names = {
                name: self.choice(TEXTS) for name in ("name", "tag", "leader_name")
            }
            return self.document(
                **names, members_count=self.choice([3, 5, 2**40]), members_ids=roster
            )
        if endpoint == CLAN_LOOKUP:
            clan = self.document(name=self.choice(TEXTS), tag=self.choice(TEXTS))
            return self.document(clan_id=self.number(self.choice(CLAN_IDS)), clan=clan)
        if endpoint == ACCOUNT_INFO:
            rating = self.document(
                **self.counters([*COUNTERS, "capture_points"]),
                mm_rating=self.choice([30, 41.7, 1e-7])
            )
            statistics = self.document(
                all=self.document(**self.counters(COUNTERS)), rating=rating
            )
            return self.document(
                nickname=self.choice(TEXTS),
                last_battle_time=self.number(time),
                statistics=statistics,
            )
        return [
            self.tank_element(time + self.choice([0, 0, SECONDS_PER_DAY]))
            for _ in range(self.randint(0, 9))
        ]

    def tank_element(self, time):
        if self.random() < 0.1:
            return self.choice([None, 7, "tank", []])
        counters = self.document(
            **{
                name: self.number(value)
                for name, value in self.counters(COUNTERS).items()
            }
        )
        return self.document(
            tank_id=self.choice(TANK_IDS[:6]),
            last_battle_time=time,
            mark_of_mastery=2,
            all=counters,
        )

    def response(self, response_id):
        endpoint = self.choice(
            [CLAN_INFO, ACCOUNT_INFO, CLAN_LOOKUP, TANK_STATS] * 6 + ["Account/info/"]
        )
        offset_seconds = self.choice(
            [0, 300, 600, 601, 1200, SECONDS_PER_DAY - 300, SECONDS_PER_DAY - 1]
        )
        fetched_at = day(self.choice([-1, 0, 0, 0, 1, 1, 2])) + offset_seconds
        ids = self.sample(
            CLAN_IDS if endpoint == CLAN_INFO else [*PLAYER_IDS, 7, 8],
            self.randint(1, 6),
        )
        data = {
            key: self.payload(endpoint, fetched_at)
            for key in [*ids, "None", "1.5"]
            if self.random() < 0.9
        }
        body = json.dumps(
            {"data": data, "status": "ok"}, ensure_ascii=self.random() < 0.5
        )
        return {
            "response_id": response_id,
            "endpoint": endpoint,
            "requested_ids": ids
            + self.choice([[], [], [None], ids[:1], list(range(10**9, 10**9 + 99))]),
            "fetched_at": fetched_at,
            "body": self.choice(MALFORMED_BODIES) if self.random() < 0.2 else body,
        }

    def days(self, fraction):
        return [
            collected_date
            for collected_date in DAYS
            if self.random() < (fraction if collected_date < day(0) else fraction / 4)
        ]

    def player_rows(self, player_id):
        clan_index = self.randrange(len(CLAN_IDS) - 2)
        return [
            {
                "player_id": player_id,
                "collected_date": collected_date,
                "nickname": self.choice(TEXTS),
                "clan_id": self.maybe(
                    self.choice(CLAN_IDS[clan_index : clan_index + 2]), 0.2
                ),
                "clan_tag": self.choice(TEXTS),
                "last_battle_time": self.battle_time(collected_date),
                "stat_rating_mm_rating": self.maybe(
                    self.choice([0.0, -0.0, -3.5, 41.7, 41.701, 90.0, float("nan")])
                ),
                **self.counters(MODE_COUNTERS),
                "stat_all_damage_dealt": self.maybe(
                    self.choice([self.counter(), 10**17 + self.randint(0, 9)])
                ),
            }
            for collected_date in {*self.days(0.5), *self.choice([[], [day(0)]])}
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    responses = [generator.response(response_id) for response_id in range(400)]
    responses += generator.sample(responses, 40)
    generator.shuffle(responses)
    return {
        "api_responses": responses,
        "players": [
            row
            for player_id in PLAYER_IDS[:-3]
            for row in generator.player_rows(player_id)
        ],
        "player_tanks_stats": [
            {
                "player_id": player_id,
                "tank_id": tank_id,
                "collected_date": collected_date,
                "last_battle_time": generator.battle_time(collected_date),
                "mark_of_mastery": generator.maybe(generator.randint(0, 4)),
                **generator.counters(COUNTERS),
            }
            for player_id in PLAYER_IDS[:50] + PLAYER_IDS[55:]
            for tank_id in {1, *generator.sample(TANK_IDS, generator.randint(4, 9))}
            for collected_date in generator.days(0.35)
        ],
        "tanks": [
            {"tank_id": tank_id, "tank_name": name, "tier": tier}
            for tank_id, name, tier in zip(
                TANK_IDS, reversed(TEXTS), [8, 8, 7, 10, 10, 7, 8, 10, 7, 11, 5, None]
            )
        ],
        "blacklist": [
            {
                "player_id": generator.maybe(generator.choice(PLAYER_IDS)),
                "tank_id": generator.maybe(generator.choice(TANK_IDS[:3])),
            }
            for _ in range(40)
        ]
        + [{"player_id": player_id, "tank_id": 9} for player_id in PLAYER_IDS],
        "clans": [
            {
                "clan_id": clan_id,
                "tag": generator.choice(TEXTS),
                "members_count": generator.maybe(generator.randint(0, 2)),
                "members_ids": generator.maybe(generator.roster()[:2]),
                "collected_date": generator.maybe(day(-1)),
            }
            for clan_id in [*CLAN_IDS[:30:3], 900, 901]
        ],
        "clan_members": [
            {
                "player_id": player_id,
                "clan_id": generator.maybe(generator.choice(CLAN_IDS), 0.3),
            }
            for player_id in [*PLAYER_IDS[5:], 9]
        ],
        "error_log": [
            {
                "logged_at": day(-1) + generator.choice([-1, 0, 5]),
                "endpoint": generator.choice([CLAN_INFO, "players"]),
                "error_field": "unknown",
                "error_code": generator.choice(["504", "504 "]),
                "error_message": generator.choice(TEXTS[:-1]),
                "ids": "1,2",
            }
            for _ in range(60)
        ],
        "date_reference": [
            {"date_int": day(n), "date_readable": date(2024, 4, 28) + timedelta(days=n)}
            for n in (-100, -90, -61, -60, -59, -30, -29, -1, 1, 2, 31)
        ],
    }
