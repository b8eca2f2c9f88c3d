"""Input tables in which almost every row is an edge case. All data, including the corrupted text, is synthetic.

Values are drawn from small pools, so duplicate IDs, timestamp ties, key collisions and boundary values are frequent.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.builders import (
    parse_timestamp,
    make_incident,
    make_page,
    make_feed_record,
    make_pull_pages,
    write_input_tables,
)

EDGE_CASE_VALUES = {
    "incident_number": [None, "", " ", "PENDING", "pending ", " n1", "N1", "é"],
    "offense_date": [
        *(
            None,
            "",
            "unknown",
            "2021",
            "2021-03",
            "03/09/2021",
            "2021-02-30",
            "2021-03-09 junk",
            "0000-01-01",
        ),
        *(
            "2021-03-09T24:00",
            "2021-03-09T23:59:60",
            "2021-03-09T8:05",
            "2021-03-09T08:05Z",
            "2021-03-09\n",
        ),
        *(
            " 2021-03-09",
            " 2023/7/1 ",
            "2023-9/30 23:59",
            "2024-03-10T02:30:00.1234567",
            "2026-01-01T23:59",
        ),
        *(
            "2026-01-02",
            "2202-01-15T00:00:00.000",
            "0001-01-01",
            "1582-10-10",
            "9999-12-31T23:59:59",
            "2014-12-31",
        ),
    ],
    "offense_description": [
        None,
        "",
        "c",
        "B-C",
        "　Theft of Motor Vehicle ",
        "theft of motor vehicle\t",
        "É|x",
    ],
    "offense_category": [None, " ", "A", "a-b", "Émeute", "\U0001f600", "￮"],
    "latitude": [
        None,
        "",
        "0",
        "-0.0",
        "n/a",
        "41,7",
        "1.5d",
        "NaN",
        "inf",
        "1e999",
        "1e-999",
        " +.5 ",
        "90",
        "-91.",
    ],
    "longitude": [
        None,
        "0.0",
        "180",
        "-180",
        "180.01",
        "4E-1",
        "1_0",
        "0x10",
        " -101.5",
        "\t1",
    ],
    "street_address": [None, "", "1  elm st", 'line\nbreak, "quoted" ' + "x" * 3000],
    "ward": [
        None,
        " ",
        "05",
        "UNK",
        "+5",
        "5.0",
        "2147483648",
        "a-b",
        "a",
        "a|b",
        "__null__",
    ],
    "precinct": [None, "", "c", "b-c", "b|c", "Évremoor"],
    "council_district": [None, " "],
}

MALFORMED_CALENDAR_LINES = [
    "date_key,full_date,year,quarter,month_num,month_name,day_of_month,day_of_week,day_name,is_weekend,week_of_year",
    ",,,,,,,,,,",
    "20230701,2023-07-01,2023,3,7,July,1,6,Saturday,TRUE,26",
    "20230701,2023-07-01,2023,3,7,July,1,6,Saturday,TRUE,26",
    '20230930,,,3,9," September,30,6,Saturday,fAlSe,39',
    "20230102,2023-01-02,2023,1,1,January,2,1,Monday,false",
    "20230103,2023-01-03,2023,1,1,January,3,2,Tuesday,false,1,",
    "20230104,2023-1-4,2023,1,1,January,4,3,Wednesday,false,1",
    "20230230,2023-02-30,2023,1,2,February,30,4,Thursday,false,9",
    "20230105,2023-01-05,2023.0,1,1,January,5,4,Thursday,false,1",
    "20230106,2023-01-06,2023,1,1,January,6,5,Friday,no,1",
    "99999999999,2023-01-07,2023,1,1,January,7,6,Saturday,true,1",
    "",
]

_START = parse_timestamp("2023-05-01")
_TIME_OFFSETS = [
    timedelta(days=days, minutes=minutes)
    for days in (-400, 0, 7, 30, 31, 60)
    for minutes in (0, 15, 30, 46)
]


def _make_incident_fields(rng: random.Random, edge_case_rate: float = 0.3) -> dict:
    valid_fields = {
        "incident_number": f"n{rng.randrange(300)}",
        "offense_date": (
            _START
            + rng.choice(_TIME_OFFSETS)
            + rng.choice([0, 0, 1]) * timedelta.resolution
        ).isoformat(),
        "offense_description": rng.choice(
            ["Shoplifting", "COMMON ASSAULT ", "c", "b-c"]
        ),
        "offense_category": rng.choice(["THEFT", " assault", "Burglary", "a", "a-b"]),
        "latitude": str(41.7 + rng.triangular(-3, 3) / 256),
        "longitude": str(rng.triangular(-3, 3) / 256),
        "street_address": rng.choice(
            ["RECORDS DESK", "records desk ", f"{rng.randrange(20)} Elm St"]
        ),
        "ward": rng.choice(["5", "6"]),
        "precinct": rng.choice(["P1", "p2"]),
        "council_district": "3",
    }
    return {
        name: (
            rng.choice(EDGE_CASE_VALUES[name])
            if rng.random() < edge_case_rate
            else value
        )
        for name, value in valid_fields.items()
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _make_raw_incidents(rng: random.Random) -> list[dict]:
    edge_case_rows = [
        {**_make_incident_fields(rng, 0), name: value}
        for name, values in EDGE_CASE_VALUES.items()
        for value in values
    ]
    colliding_keys = [("a-b", "c"), ("a", "b-c"), ("a|b", "c"), ("a", "b|c")]
    special_case_rows = [
        *(
            {**_make_incident_fields(rng, 0), "ward": ward, "precinct": precinct}
            for ward, precinct in colliding_keys
        ),
        dict.fromkeys(EDGE_CASE_VALUES),
        {
            **_make_incident_fields(rng, 0),
            "offense_date": " 2023-09-30 23:59",
            "offense_category": "BURGLARY",
            "ward": " 5",
        },
    ]
    rows = [
        {
            **fields,
            "row_id": row_id,
            "published_at": rng.choice(
                [
                    _START + rng.choice(_TIME_OFFSETS),
                    parse_timestamp("2025-01-01"),
                    parse_timestamp("2027-01-01"),
                ]
            ),
            "geocode": rng.choice(
                [None, {"method": None, "score": None}, {"method": "", "score": 0}]
            ),
            "flags": rng.choice([None, [], [None, ""]]),
            "notes": rng.choice([None, "", "two\r\nlines \U0001f6a8"]),
        }
        for row_id, fields in enumerate(
            [
                *edge_case_rows,
                *special_case_rows,
                *(_make_incident_fields(rng) for _ in range(400)),
            ],
            -50,
        )
    ]
    return _with_duplicates(rng, rows)


def _make_incident_changes(rng: random.Random) -> list[dict]:
    rows = [
        {
            **_make_incident_fields(rng),
            **({"incident_number": f"n{rng.randrange(12)}"} if change_id % 2 else {}),
            "change_id": change_id,
            "batch_no": rng.choice([-1, 4, 9]),
            "landed_at": parse_timestamp("2026-06-24T23:59:59.5"),
            "updated_at": _START + rng.choice(_TIME_OFFSETS),
            "case_status": rng.choice([None, "", " OPEN", "open", "Closed"]),
        }
        for change_id in range(200)
    ]
    redelivered_rows = [
        {**row, "change_id": 1000 + row["change_id"], "batch_no": 9}
        for row in rows[:20]
    ]
    return _with_duplicates(rng, rows + redelivered_rows)


# Run IDs are not chronological. Run 5 is empty, run 3 has invalid data, and the others pass the staging checks.
_RUNS = [
    (9, "2023-06-02", False),
    (5, "2023-06-03", True),
    (2, "2023-06-15", False),
    (3, "2023-07-02", False),
]
_RUNS += [(8, "2023-07-03", True), (1, "2023-07-20", False)]


def _make_incident_extracts(rng: random.Random) -> list[dict]:
    rows = [
        {**_make_incident_fields(rng), "row_id": row_id, "run_id": run_id}
        for run_id in (3, 77)
        for row_id in range(100)
    ]
    rows = _with_duplicates(rng, rows)
    for run_id, run_at, _ in _RUNS:
        categories = {
            f"offense {i}": rng.choice(["theft", " THEFT", "fraud", None])
            for i in range(6)
        }
        categories |= {
            "shoplifting": rng.choice(["theft", None]),
            "c": "a-b",
            "b-c": "a",
            None: "other",
        }
        for row_id in range(80 * (run_id not in (3, 5))):
            offense_time = _START + timedelta(days=row_id - rng.choice([0, 0, 0, 35]))
            description = list(categories)[row_id % len(categories)]
            fields = {
                "offense_description": description,
                "offense_category": categories[description],
            }
            if offense_time <= parse_timestamp(run_at) and rng.random() < 0.8:
                fields["precinct"] = rng.choice(["P2", "P2", "p2 ", None, f"P{run_id}"])
                rows.append(
                    make_incident(
                        row_id,
                        f"n{row_id}",
                        offense_time.isoformat(),
                        run_id=run_id,
                        **fields,
                    )
                )
    return rows


def _make_feed_pages(rng: random.Random) -> list[dict]:
    one_record = [make_feed_record("1")]
    two_records = [make_feed_record("1"), make_feed_record("2")]
    edge_case_records = [
        make_feed_record(
            "types",
            ward=5,
            precinct=True,
            latitude=41.5,
            street_address={"a": [1, None]},
            offense_category=None,
        ),
        make_feed_record(
            "names",
            Ward="shouted",
            dataset_id="mine",
            other_fields=1,
            **{"a.b": 1, "`": 2, "": 3, "é /~": []},
        ),
        make_feed_record(
            "text", offense_category='A\n"\\ \U0001f600', notes=" ", always_null=None
        ),
        make_feed_record("quoted", ward="5", flags="[]", notes='true": "' * 20_000),
        {},
    ]
    malformed_bodies = [
        None,
        "",
        "null",
        "{}",
        '[{"a": 1}',
        "[{}] junk",
        "[{}][{}]",
        "[1]",
        "[null]",
        '["{}"]',
        "[[]]",
        "[{},]",
    ]
    malformed_bodies += ["[{'a': 1}]", "<html>closed</html>", "[{}],[{}]"]
    return [
        *make_pull_pages(
            "plain",
            1,
            [{":id": str(i), **_make_incident_fields(rng)} for i in range(150)],
            limit=50,
        ),
        *make_pull_pages("strange", 1, two_records),
        *make_pull_pages("strange", 7, edge_case_records + edge_case_records),
        *make_pull_pages("strange", 8, []),
        make_page("strange", 9, 0, two_records),
        *make_pull_pages("", 1, one_record),
        *make_pull_pages("é/=%'", -1, one_record),
        *(
            make_page("malformed", pull_no, 0, body)
            for pull_no, body in enumerate(malformed_bodies)
        ),
        *(
            make_page("refused", pull_no, 0, one_record, status=status)
            for pull_no, status in enumerate([None, 204, 500])
        ),
        *(make_page("gap", 1, 0, two_records), make_page("gap", 1, 4, one_record)),
        *(
            make_page("overlap", 1, 0, two_records),
            make_page("overlap", 1, 1, two_records),
            make_page("overlap", 1, 2, one_record),
        ),
        *(
            make_page("twice", 1, 0, two_records),
            make_page("twice", 1, 0, two_records),
            make_page("twice", 1, 2, one_record),
        ),
        *(
            make_page("late start", 1, 2, one_record),
            make_page("early start", 1, -2, two_records),
            make_page("early start", 1, 0, one_record),
        ),
        *(
            make_page("past end", 1, 0, one_record),
            make_page("past end", 1, 2, None, status=500),
            make_page("past end", 1, 4, two_records),
        ),
        *(
            make_page("overfull", 1, 0, two_records, limit=1),
            make_page("overfull", 1, 2, two_records, limit=5),
        ),
    ]


def _build_calendar_rows() -> list[tuple[int, str]]:
    days = sorted(
        {(_START + offset).date() for offset in _TIME_OFFSETS}
        | {_START.date() + timedelta(n) for n in range(50)}
    )
    lines = [
        f"{day:%Y%m%d,%F,%Y},{(day.month + 2) // 3},{day:%m,%B,%d,%u,%A},false,{day:%V}"
        for day in days
    ]
    return list(enumerate(lines + MALFORMED_CALENDAR_LINES))


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Generate edge-case data for all input tables and write it to ``data_dir``."""
    rng = random.Random(seed)
    return write_input_tables(
        data_dir,
        raw_incidents=_make_raw_incidents(rng),
        incident_changes=_make_incident_changes(rng),
        incident_extracts=_make_incident_extracts(rng),
        extract_runs=[
            (run_id, datetime.fromisoformat(run_at), flag)
            for run_id, run_at, flag in _RUNS
        ],
        feed_pages=_make_feed_pages(rng),
        calendar_lines=_build_calendar_rows(),
    )
