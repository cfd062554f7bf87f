"""Small synthetic tables of edge cases for the tests.

Timestamps cluster around the time boundaries that the metrics use, down to the microsecond. One hot
user accounts for a third of the rows, any column may be null, and rows are duplicated and
unordered.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from daybeat.sources.schemas import DELIVERIES, FEED, MESSAGES, TableSchema

HOT_USER_ID = 7
MICROSECOND = timedelta(microseconds=1)
STRING_VALUES = {
    "action": ["view"] * 10 + ["like"] * 7 + ["Like", "view ", "", "message"],
    "source": ["ads", "organic", "Ads", "", "all"],
    "os": ["iOS", "Android", "android", ""],
    "country": ["Norland", "Südmark", "Юг"],
    "city": [
        "B\u00e9l",
        "Be\u0301l",
        " B\u00e9l ",
        'Port "A", North',
        "\U0001f3d9",
        "\uff21",
        "",
    ],
}
EDGE_CASE_TIMES = [
    datetime(2020, 1, 1, 12),
    datetime(2030, 1, 1, 12),
    # Falls in the daylight saving gap of the test session's time zone.
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 1, 45),
    datetime(2024, 4, 5),
    datetime(2024, 4, 16),
    datetime(2024, 4, 28, 12),
    datetime(2024, 5, 5, 12),
    datetime(2024, 5, 6),
    datetime(2024, 5, 7),
]
TIME_STEPS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 10, 30, 168 * 60)]


def generate_edge_case_tables(
    seed: int = 1, num_visits: int = 700
) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feed = _generate_log(rng, FEED, num_visits)
    messages = _generate_log(rng, MESSAGES, num_visits // 2)
    # Add a burst that crosses midnight and a session that lasts three days.
    feed += _evenly_spaced_views(
        HOT_USER_ID, datetime(2024, 4, 20, 23, 59, 30), timedelta(seconds=3), 25
    )
    feed += _evenly_spaced_views(
        8, datetime(2024, 4, 10, 23), timedelta(minutes=30), 150
    )
    rng.shuffle(feed)
    as_of_dates = [
        date(2024, 5, 6),
        date(2024, 5, 6),
        date(2024, 4, 24),
        date(2019, 1, 1),
        None,
    ]
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "event_deliveries": _generate_deliveries(rng, num_visits // 8),
        "report_requests": [
            {"request_id": i, "as_of": day} for i, day in enumerate(as_of_dates)
        ],
    }


def _generate_log(
    rng: random.Random, schema: TableSchema, num_visits: int, users: int = 90
) -> list[dict]:
    rows = []
    for _ in range(num_visits):
        user = HOT_USER_ID if rng.random() < 1 / 3 else rng.randrange(-2, users)
        first_day = max(user, 0) * 50 // users
        time = datetime(2024, 3, 20) + timedelta(
            days=rng.randint(first_day, 50), minutes=30 * rng.choice([0, 1, 20, 21, 47])
        )
        if rng.random() < 0.1 and user < 30:
            time = rng.choice(EDGE_CASE_TIMES)
        profile = _random_profile(
            rng if user == HOT_USER_ID or rng.random() < 0.15 else random.Random(user)
        )
        peer = rng.choice([HOT_USER_ID, user - 1, user, user + 1, user + 9])
        for _ in range(rng.randint(1, 6)):
            time += rng.choice(TIME_STEPS) + rng.choice([-1, 0, 0, 0, 1]) * MICROSECOND
            participants = (
                (peer, user) if rng.random() < 0.2 and peer < user + 2 else (user, peer)
            )
            row = {
                **profile,
                **dict(zip(["user_id", "receiver_id"], participants, strict=True)),
                "post_id": rng.choice(
                    [HOT_USER_ID, 2**40, time.toordinal() // 3 + rng.randrange(3)]
                ),
                "action": rng.choice(STRING_VALUES["action"]),
                "time": time,
            }
            row = {
                name: row.get(name) for name in schema.columns if rng.random() > 0.02
            }
            rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _random_profile(rng: random.Random) -> dict:
    string_fields = {name: rng.choice(values) for name, values in STRING_VALUES.items()}
    return {
        **string_fields,
        "gender": rng.randrange(2),
        "age": 30,
        "exp_group": rng.randrange(-1, 3),
    }


def _evenly_spaced_views(
    user: int, start: datetime, step: timedelta, count: int
) -> list[dict]:
    times = (start + step * index for index in range(count))
    return [
        {"user_id": user, "post_id": 1, "action": "view", "time": time}
        for time in times
    ]


def _generate_deliveries(rng: random.Random, num_visits: int) -> list[dict]:
    """Generate deliveries with duplicate keys, conflicting payloads and frequent timestamp ties."""
    events = _generate_log(rng, DELIVERIES, num_visits, users=120)
    delivery_ids = rng.sample(range(len(events)), len(events))
    return [
        {
            **event,
            "delivery_id": delivery_id,
            "event_key": rng.randrange(len(events)),
            "received_at": datetime(2024, 4, 25, 11)
            + timedelta(days=rng.randrange(12))
            - rng.randrange(2) * MICROSECOND,
            "app": rng.choice(
                ["feed"] * 6 + ["message"] * 4 + ["Feed", "stories", None]
            ),
        }
        for delivery_id, event in zip(delivery_ids, events, strict=True)
    ]
