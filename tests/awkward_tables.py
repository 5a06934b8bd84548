"""Generators for a small dataset with a high density of edge cases.

All names, addresses, numbers and malformed lines are synthetic. Amounts are multiples of 0.25, so
floating-point sums are exact regardless of aggregation order.
"""

from __future__ import annotations

import math
import random
from datetime import date, timedelta

from clickledger import schemas
from clickledger.functions.clock import utc
from tests.builders import FACT_HEADER, make_file_lines, make_time_uuid

BIG_ID = 2**53 + 1
JOB_IDS = [None, 0, 1, 2, 3, 4, 5, 6, 7, 8, 8, 8, 8, 8, 8, 99, BIG_ID, -4]
PUBLISHER_IDS = [None, 0, 1, 1, 1, 2, 3, 4, 77]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "ends\n",
    "carriage\rreturn",
    "both\r\nends",
    "#hash",
    "007",
    "null",
    "Ünï😀",
]

# Events cluster around hour, day, week and month boundaries, and around the default cursors.
_PEAK_TIMESTAMPS = [
    "2024-01-16 23:59:50",
    "2024-01-18 10:00:00",
    "2024-01-22 00:00:00",
    "2024-01-24 00:00:00",
    "2024-02-01 00:00:00",
    "2024-02-12 09:30:00",
    "2024-02-26 00:00:00",
    "2024-03-01 14:35:00",
    "2024-03-10 05:30:00",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "tracking": _generate_tracking(rng),
        "job": _generate_jobs(rng),
        "job_group": _generate_groups(),
        "company": _generate_companies(rng),
        "master_publisher": _generate_publishers(rng),
        "job_application": _generate_applications(rng),
        "chat_conversation": _generate_chats(rng),
        "user_client_assignee": _generate_assignees(rng),
        "warehouse_events": _generate_warehouse_rows(rng),
        "staged_result_csv": _generate_staged_lines(rng),
        "company_csv": _generate_company_lines(rng),
    }


def _generate_tracking(rng: random.Random) -> list[dict]:
    rows = []
    for node in range(1, 4_000):
        offset = rng.choice([0, 0, 0, 0, 1_800, 3_600, 10_800, 86_400, -86_400])
        event_time = utc(rng.choice(_PEAK_TIMESTAMPS)) + timedelta(
            seconds=offset + rng.randint(-25, 25)
        )
        lag = rng.choice(
            [0, 0, 0, 0, 0.5, 1, -180, 300, 3_600, 3_600.5, -3_600, -3_601, 400_000]
        )
        key = make_time_uuid(event_time, node, rng.choice([0, 1, 9_999_999]))
        invalid_keys = [
            None,
            "",
            f" {key}",
            f"{key}\n",
            key[:30],
            key[:14] + "4" + key[15:],
        ]
        invalid_keys += [key[:-1] + "g", key[:-1] + "-", "-" + key[1:], key[:-2] + "é"]
        edge_case_times = [None, utc("1970-01-01"), utc("2000-01-01")]
        row = {
            "create_time": rng.choice([key] * 70 + [key.upper()] * 10 + invalid_keys),
            "ts": rng.choice(
                [event_time + timedelta(seconds=lag)] * 30 + edge_case_times
            ),
            "custom_track": rng.choice(
                ["click"] * 14 + ["conversion"] * 4 + ["qualified", "unqualified"] * 2
            ),
            "bid": rng.choice(
                [None, math.nan, 0.0, -1.0, 0.25, 0.5, 0.5, 1.0, 1.0, 2.0, 50.0]
            ),
            "job_id": rng.choice(JOB_IDS),
            "publisher_id": rng.choice(PUBLISHER_IDS),
            "campaign_id": rng.choice([None, 0, 1, 1, 2]),
            "group_id": rng.choice([None, 0, 1, 1, 2, 3, 4, 5, 6, 9]),
        }
        if rng.random() < 0.08:
            row["custom_track"] = rng.choice(
                [*EDGE_CASE_STRINGS, "Click", "click ", "view"]
            )
        rows.append(row)
        if rng.random() < 0.1:
            retry = {"create_time": key.upper(), "ts": event_time + timedelta(days=20)}
            rows.append({**row, **rng.choice([{}, retry, {"bid": 0.75}])})
    inf_bid_row = {
        **rows[0],
        "custom_track": "click",
        "bid": math.inf,
        "job_id": 5,
        "publisher_id": 55,
    }
    rows.append(
        {
            **inf_bid_row,
            "create_time": make_time_uuid("2024-02-20", 1),
            "campaign_id": 55,
        }
    )
    # Give each outlier timestamp its own publisher and campaign to keep gap-filled series short.
    for outlier_id, event_time in enumerate(
        ["1582-10-15 05:00", "1969-12-31 23:59:59", "5000-01-01"], 60
    ):
        dimension_ids = {"publisher_id": outlier_id, "campaign_id": outlier_id}
        outlier = {"create_time": make_time_uuid(event_time, 1), **dimension_ids}
        rows.append({**inf_bid_row, **outlier, "bid": 1.0, "ts": utc("2024-02-02")})
    return rows


def _generate_jobs(rng: random.Random) -> list[dict]:
    company_by_job = {0: 2, 1: None, 2: 0, 99: 404, BIG_ID: 2}
    return [
        {
            "id": job_id,
            "campaign_id": rng.choice([None, 0, 1, 1, 2]),
            "group_id": rng.choice([None, 0, 1, 2, 3, 9]),
            "company_id": company_by_job.get(job_id, 1),
        }
        for job_id in [*range(12), 99, BIG_ID]
    ]


def _generate_groups() -> list[dict]:
    budgets = [300.0, 2_000.0, None, math.nan, 0.0, -5.0, math.inf, 10.0]
    return [
        {"id": group_id, "budget_group": budget}
        for group_id, budget in enumerate(budgets)
    ]


def _generate_companies(rng: random.Random) -> list[dict]:
    return [
        {
            "id": company_id,
            "name": rng.choice(["Acme", "Acme ", None]),
            "status": 1,
            "last_modified_date": rng.choice(
                [None, utc("2024-01-02"), utc("2024-01-09")]
            ),
            "flat_rate": [None, 49.0, math.nan][company_id % 3],
            "percentage_of_click": [2.5, 10.0, None][company_id % 3],
            "logo": text,
        }
        for company_id, text in enumerate(EDGE_CASE_STRINGS)
    ]


def _generate_publishers(rng: random.Random) -> list[dict]:
    time_zones = ["(UTC+05:45) East", "(UTC-03:30) West", "(UTC+5:30)", " (UTC+01:00)"]
    time_zones += ["(UTC-00:07)", None]
    bid_limits = [
        (0.5, 2.0),
        (2.0, 0.5),
        (None, 1.0),
        (math.nan, math.nan),
        (0.25, None),
    ]
    sharing_payloads = [
        '[{"id":1},{"id":1},{"id":2,"companyName":"stale"},{"id":404}]',
        f' [{{"id":1}}, {{"id":0}}, {{"id":-3}}, {{"id":{BIG_ID}}}, {{"id":{2**70}}}] ',
        '[{"id":"1"},{"id":1.5},{"id":1.0},{"id":null},{"ID":1},7,"x",null,[{"id":1}],{"id":2}]',
        '[{"id":1},{"id":2',
        '{"id":1}',
        '[{"id":1}] trailing',
        '[{"id":1}]]',
        "[{'id':1}]",
        "[]",
        "",
        None,
    ]
    return [
        {
            "id": publisher_id,
            "is_active": int(publisher_id != 3),
            "publisher_name": rng.choice(EDGE_CASE_STRINGS),
            "time_zone": time_zones[publisher_id % len(time_zones)],
            "min_bid": bid_limits[publisher_id % len(bid_limits)][0],
            "max_bid": bid_limits[publisher_id % len(bid_limits)][1],
            "cpc_increment": rng.choice([None, 0.0, 0.05, 1.0]),
            "data_sharing": payload,
        }
        for publisher_id, payload in enumerate(sharing_payloads)
    ]


def _generate_applications(rng: random.Random) -> list[dict]:
    rows = []
    for application_id in [
        -(2**63),
        -1,
        0,
        2**61,
        2**62,
        2**63 - 1,
        *range(5, 1_800, 3),
    ]:
        email = f"person{rng.randint(1, 250)}@mail.test"
        phone = f"555{rng.randint(0, 900):04d}"
        created_at = utc(rng.choice(_PEAK_TIMESTAMPS)) + timedelta(
            seconds=rng.choice([0, 0, 0.75, 1.5])
        )
        rows.append(
            {
                "id": application_id,
                "created_date": rng.choice(
                    [created_at] * 20 + [None, utc("1969-12-31 23:59:59.5")]
                ),
                "email": rng.choice(
                    [None, "", " ", email, f" {email.upper()} ", "a@agency.test"]
                ),
                "phone_number": rng.choice(
                    [None, "ask me", "12345", phone, f"({phone[:3]}) {phone[3:]}"]
                ),
                "user_id": rng.choice(
                    [None, None, None, rng.randint(1, 20), int(phone)]
                ),
                "job_id": rng.choice(JOB_IDS),
                "publisher_id": rng.choice(PUBLISHER_IDS),
                "score": rng.choice([None, math.nan, 0.0, 0.25, 0.5, 1.0]),
                "city": rng.choice(EDGE_CASE_STRINGS),
                **{
                    flag: rng.choice([None, 0, 1, 1, 2])
                    for flag in ("is_review", "is_match", "is_contacted", "is_rejected")
                },
            }
        )
    return rows


def _generate_chats(rng: random.Random) -> list[dict]:
    id_tokens = [*map(str, range(12)), " 3 ", "003", "", "x", "-1", "1.0", "&4", "5\n"]
    id_tokens += ["9" * 18, "9" * 19]
    names = ["&&".join(rng.choices(id_tokens, k=rng.randint(1, 5))) for _ in range(60)]
    large_chat_names = [
        "&&".join(map(str, range(start, start + 150))) for start in (5, 100)
    ]
    return [
        {
            "id": chat_id,
            "name": name,
            "created_date": rng.choice([None, utc(_PEAK_TIMESTAMPS[0])]),
        }
        for chat_id, name in enumerate([None, "777", *names, *large_chat_names])
    ]


def _generate_assignees(rng: random.Random) -> list[dict]:
    return [
        {
            "id": row_id,
            "is_active": rng.choice([None, 0, 1, 1, 1]),
            "user_id": rng.choice([None, *range(8)]),
            "company_id": rng.choice([None, 0, 1, 2, 3, 404]),
        }
        for row_id in range(50)
    ]


def _generate_warehouse_rows(rng: random.Random) -> list[dict]:
    return [
        {
            "id": row_id * 3,
            "job_id": rng.choice([None, 0, 1, 8, 8, 77]),
            "publisher_id": rng.choice([None, 0, 1]),
            "campaign_id": rng.choice([None, 0, 1]),
            "group_id": rng.choice([None, 0, 1]),
            "dates": rng.choice(
                [None, *(date(2024, 1, day) for day in (1, 16, 18, 18, 20, 24))]
            ),
            "hours": rng.choice([None, -1, 0, 9, 10, 10, 23, 24]),
            "clicks": rng.choice([None, 0, 1, 1, 2]),
            "conversion": rng.choice([None, 0, 0, 1]),
            "bid_set": rng.choice([None, math.nan, 0.5, 1.0]),
            "spend_hour": rng.choice([None, math.nan, 0.5, 1.0, 1.00390625]),
            "company_id": rng.choice([None, 1, 2]),
        }
        for row_id in range(900)
    ]


def _maybe_corrupt_line(
    rng: random.Random, fields: list[str], replacements: list[str]
) -> str:
    """Build a CSV line, replacing a field or altering the line length about half the time."""
    fields = [
        f'"{field}"' if rng.random() < 0.03 and '"' not in field else field
        for field in fields
    ]
    if rng.random() < 0.5:
        fields[rng.randrange(len(fields))] = rng.choice(replacements)
    line = ",".join(fields)
    return rng.choice([line] * 20 + ["", f"{line},", line[: rng.randrange(len(line))]])


_EDGE_CASE_FIELDS = [
    *[
        "",
        '""',
        '"',
        'a"b',
        '"a,b"',
        '"a""b"',
        '"a"b',
        " 1",
        "1 ",
        "n/a",
        "NaN",
        "Infinity",
        "1d",
    ],
    *["+5", "-5", "007", "5.", ".5", "1.5", "24"],
    *["3.1E9", "1e2", "15E-1", "1E999", "1E-30", "0x1F"],
    *["2147483648", "9007199254740993", "9007199254740993.0", "9223372036854775808"],
    *[
        "2024-02-29",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05T10:00:00",
    ],
    *["2024-01-05 10:00:00.5", "2024-01-05 10:00:00.1234567", "2024-01-05 10:00:60"],
]


def _generate_staged_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        ids = [rng.choice(["0.0", "1", "8.0", "3.000000076E9"]), "1.0", "2.0", "0.0"]
        date_hour = [f"2024-01-0{rng.randint(1, 3)}", rng.choice(["0", "23", "9.0"])]
        metrics = [
            rng.choice(["0.0", "2.5"]),
            rng.choice(["0", "2"]),
            "1.25",
            "1",
            "0",
            "0",
        ]
        attributes = [
            rng.choice(["Cassandra", "Ünï", ""]),
            rng.choice(['""', "", "8", "1"]),
        ]
        return _maybe_corrupt_line(
            rng, ids + date_hour + metrics + attributes, _EDGE_CASE_FIELDS
        )

    lines_by_file = {
        f"run {run_id}+é.csv": [generate_line() for _ in range(400)]
        for run_id in range(5)
    }
    original = lines_by_file["run 0+é.csv"]
    lines_by_file["again.csv"] = original[::-1]
    lines_by_file["Again.csv"] = rng.sample(original, len(original))
    lines_by_file["nearly.csv"] = [*original, original[0]]
    lines_by_file["twice-headed.csv"] = [FACT_HEADER]
    lines_by_file["empty-1.csv"] = lines_by_file["empty-2.csv"] = []
    rows = [
        row
        for name, lines in lines_by_file.items()
        for row in make_file_lines(name, FACT_HEADER, *lines)
    ]
    valid_line = "1,1,1,1,2024-01-01,1,1.0,1,1.0,0,0,0,x,1"
    return rows + make_file_lines("headless.csv", valid_line, valid_line)


def _generate_company_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str:
        modified_at = rng.choice(
            ["", *(f"2024-01-0{day} 00:00:00" for day in range(1, 10))]
        )
        name = rng.choice(
            ["Acme", "Acme", "Acme ", "", '"Acme, ""Sons"""', "back\\slash\\"]
        )
        audit_fields = [
            str(rng.randint(3, 24)),
            "portal",
            "2022-03-13 02:30:00.010800",
            "",
            modified_at,
            "1",
        ]
        attributes = [
            name,
            "0",
            "1",
            "",
            "317",
            "",
            "2",
            "1",
            "",
            rng.choice(["", "49"]),
            "",
            "logo",
        ]
        return _maybe_corrupt_line(rng, audit_fields + attributes, _EDGE_CASE_FIELDS)

    header = ",".join(schemas.COMPANY.names)
    file_names = ("company-a.csv", "company-B.csv", "company-c.csv")
    lines_by_file = {name: [generate_line() for _ in range(400)] for name in file_names}
    return [
        row
        for name, lines in lines_by_file.items()
        for row in make_file_lines(name, header, *lines)
    ]
