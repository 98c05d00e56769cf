"""Small input tables in which nearly every row is an edge case.

All data, including the malformed CSV and JSON, is synthetic.
"""

import json
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import delivery, march, make_trip, utc

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    "\\\\N",
    "\\",
    '\\"',
    '"',
    '""',
    '"quoted" text',
    "a,b",
    " padded ",
    "line\nfeed",
    "both\r\nends",
    "return\r",
    "\t\b\f\v",
    "#hash",
    "01234",
    "Ñandú 霧 🚲",
    "long " * 10_000,
]


def _make_route_trip(trip_id, start, route, bike, seconds=60, name="Quay", **overrides):
    start_id, end_id = route
    return make_trip(
        trip_id,
        start,
        start_id,
        seconds,
        end_station_id=end_id,
        bike_number=bike,
        start_station_name=name,
        **overrides,
    )


TRIPS = [
    _make_route_trip(
        "a",
        "2018-02-28 23:59:59.999999",
        ("1", "2"),
        1,
        100,
        end_date=utc("2018-03-01 00:01:41.999999"),
    ),
    _make_route_trip(
        "b",
        "2018-03-01 00:00:00",
        ("3", "1"),
        1,
        201,
        end_date=utc("2018-03-01 00:03:23.000001"),
    ),
    *[
        _make_route_trip(
            "c",
            "2018-03-01 02:00:00",
            ("1", "2"),
            1,
            700,
            subscriber_type=" Customer ",
            member_gender="",
        )
    ]
    * 4,
    _make_route_trip(
        "c",
        "2018-03-01 02:00:00",
        ("1", None),
        1,
        701,
        name="Dock",
        subscriber_type="SUBSCRIBER",
    ),
    _make_route_trip(
        "d",
        "2018-03-01 03:59:59.999999",
        ("2", "1"),
        1,
        None,
        start_station_longitude=float("nan"),
    ),
    _make_route_trip(
        "e",
        "2018-03-01 12:00:00",
        (None, "10"),
        2,
        -5,
        start_station_longitude=-0.0,
        member_birth_year=1900,
    ),
    _make_route_trip(
        "f",
        "2018-03-02 12:00:00",
        ("01", "01"),
        2,
        0,
        start_station_longitude=0.0,
        start_station_latitude="n/a",
    ),
    _make_route_trip(
        "g",
        "2018-03-05 12:00:00",
        (" 1", "9"),
        None,
        10**12,
        start_station_latitude="Infinity",
    ),
    _make_route_trip(
        "h",
        "2018-03-08 12:00:00",
        ("1", "2"),
        2,
        70_000,
        name="Dock",
        end_station_latitude=float("inf"),
    ),
    _make_route_trip("i", "2018-03-08 13:00:00", ("1", "2"), 2, 70_001, name="Pier"),
    _make_route_trip("j", "2018-04-01 00:00:00", ("1", "2"), 3, None),
    _make_route_trip("k", "2018-04-30 08:00:00", ("", "🚲"), 3, 5, name=""),
    _make_route_trip("l", "2018-04-30 08:00:00", ("ﬁ", "🚲"), 3, 6, name=None),
    _make_route_trip("m", None, ("9", "10"), 3, end_date=utc("2018-03-01 00:30:00")),
    _make_route_trip("n", None, (None, None), None),
    *[
        _make_route_trip(f"t{i}", "2018-03-01 09:00:00", ("5", "5"), 4, name=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ],
]

LATE_TRIPS = [
    *[delivery(1, "2018-05-01", make_trip("c", "2018-03-04 10:00:00", "7", None))] * 2,
    delivery(2, "2018-04-01", make_trip("c", "2018-03-01 10:00:00")),
    delivery(3, "2018-05-01", make_trip("f", "2018-03-02 10:00:00")),
    delivery(4, "2018-05-01", make_trip("f", "2018-03-01 10:00:00", None)),
    delivery(5, "2018-05-02", make_trip("j", None)),
    delivery(6, "2018-05-02", make_trip("m", "2018-03-08 10:00:00")),
    delivery(7, "2018-05-02", make_trip("new", "2018-05-09 10:00:00")),
    delivery(8, "2018-03-01", make_trip("new", "2018-05-10 10:00:00")),
]

STATIONS = [
    *[("1", "Quay", "3", 2)] * 2,
    ("1", "Old Quay", "5", 1),
    ("2", "Mill", "03", None),
    ("3", "Gate", "7", 0),
    ("ﬁ", "Ligature", "3", 9),
    ("", "Nameless id", "3", 9),
    (None, "No id", "3", 4),
    (None, None, None, None),
    *[("5", text, "9", i) for i, text in enumerate(EDGE_CASE_TEXTS)],
]

REGIONS = [
    ("3", "North"),
    ("5", "East"),
    ("5", "West"),
    ("5", "West"),
    ("7", None),
    (None, "Nowhere"),
]

STATION_SNAPSHOTS = [
    *[(march(1), *station) for station in STATIONS],
    *[(march(2), *station) for station in STATIONS[2:] * 2],
    *[(march(8), *station) for station in STATIONS],
    (date(2018, 4, 1), "1", "Quay", "7", 2),
    (date(2018, 4, 20), None, "No id", "3", 4),
]

REGION_SNAPSHOTS = [
    *[(march(1), *region) for region in REGIONS],
    *[(march(5), *region) for region in [*REGIONS, ("9", "")]],
    *[(date(2018, 4, 1), *region) for region in [("7", "North"), ("3", "North")]],
]

SIGNAL_OBJECTS = [
    (f"signal/staging/{path}", utc(created_at))
    for path, created_at in [
        ("daily_warehouse/20180301/_SUCCESS", "2018-03-01 23:59:59.5"),
        ("daily_warehouse/20180301/_SUCCESS", "2018-03-01 23:59:59.5"),
        ("daily_warehouse/20180303/_SUCCESS", "2018-03-04 05:00:00"),
        ("daily_warehouse/20180230/_SUCCESS", "2018-03-04 05:00:00"),
        ("daily_warehouse/20180302/_success", "2018-03-04 05:00:00"),
        ("daily_warehouse/20180302/_SUCCESS\n", "2018-03-04 05:00:00"),
        ("daily_warehouse/2018-03-02/_SUCCESS", "2018-03-04 05:00:00"),
        ("other_job/20180305/_SUCCESS", "2018-03-06 05:00:00"),
        ("daily_warehouse/20180301/_SUCCESS", "2018-03-09 05:00:00"),
    ]
]


def make_shard_line(
    trip_id="x",
    seconds="60",
    start="2018-03-01 07:00:00.123456 UTC",
    name="Quay",
    longitude="-1.5",
):
    fields = [
        trip_id,
        seconds,
        start,
        name,
        "1",
        "",
        "",
        "",
        "7",
        "01234",
        "",
        "",
        "n/a",
        longitude,
    ]
    return ",".join([*fields, "", "", "", "", "", "POINT(-1.5 2)", ""])


def make_export_lines(
    day: int, export_no: int, lines: list[str], file_name: str = "0.csv"
) -> list[tuple]:
    path = f"trips/201803{day:02d}/export-{export_no}/{file_name}"
    return [
        (path, line_no, march(day), export_no, utc("2018-04-01"), line)
        for line_no, line in enumerate(lines, 1)
    ]


BAD_LINES = [
    "",
    make_shard_line() + ",",
    make_shard_line()[:-1],
    make_shard_line(name='"open'),
    make_shard_line(trip_id=""),
    make_shard_line(trip_id='""', seconds="oops"),
    *[
        make_shard_line(seconds=text)
        for text in (" 60", "6.0", "9223372036854775808", "٦")
    ],
    *[make_shard_line(longitude=text) for text in ("NaN", "1f", "1.5 ", ".")],
    *[
        make_shard_line(start=text)
        for text in ("", "2018-02-30 07:00:00 UTC", "2018-03-01 07:00:00", "2018-03-01")
    ],
    make_shard_line(start="2018-03-02 00:00:00 UTC"),
    make_shard_line(seconds="x", longitude="y"),
]

TRIP_CSV_LINES = [
    *make_export_lines(1, 1, [make_shard_line("old")]),
    *make_export_lines(
        1,
        2,
        [
            make_shard_line(),
            make_shard_line(),
            make_shard_line(name='" a, ""b"" \\"', seconds='"-0007"'),
        ],
    ),
    *make_export_lines(
        1,
        2,
        [
            make_shard_line(
                start="2018-03-01 23:59:59 UTC", name="NULL", longitude="1e-3"
            )
        ],
        "1.csv",
    ),
    *make_export_lines(1, 2, ["junk"], "2.csv.tmp"),
    *make_export_lines(1, 3, [make_shard_line("refused"), *BAD_LINES]),
    *make_export_lines(2, 1, [make_shard_line()]),
    *make_export_lines(3, 1, ["notes"], "readme.txt"),
]

ADDRESSES = [
    *[("Ann O'Lee", "1 Bay Road", "Port Alder", "01234")] * 5,
    (" ANN\to'lee ", "1  bay road", "port alder ", "99999"),
    ("Someone Else", "1 Bay Road", "Alder-on-Alder", "99999"),
    ("Ann O'Lee", "", "Bay", ""),
    ("Ann O'Lee", " ", "", None),
    (None, None, None, None),
    *[(text, text, "Élan", text) for text in EDGE_CASE_TEXTS],
]

CONTACTS = [
    (i // 3 if i % 7 else None, *address) for i, address in enumerate(ADDRESSES)
]

USER_DOCS = [
    (100 - 7 * i, utc(f"2018-03-{1 + i % 5:02d}"), *address)
    for i, address in enumerate(ADDRESSES[2:-3])
]

SEARCH_REQUESTS = [
    (1, [("city", "ALDER bay alder")], [("zip", "01234")], None),
    (2, [("city", "alder"), ("city", "alder"), ("name", "ann")], None, None),
    (3, None, None, None),
    (4, [], [], None),
    (5, [("city", None)], [], None),
    (6, [("city", "alder"), ("name", "?!")], [], None),
    (7, [None, ("city", "alder")], [None], None),
    (8, [("town", "alder"), (None, "alder")], [], None),
    (9, [], [("city", "Alder"), ("city", "port alder"), ("city", None)], None),
    (10, [], [("city", "élan")] * 70, None),
    (11, [], [("city", "élan")] * 64 + [("city", "absent")], None),
    (12, [("name", "ann")], [], "city:Port: bay"),
    (13, None, None, "alder"),
    (14, None, None, "City:alder"),
    (15, None, None, ""),
]

HEADER = "name,age,street,city,state,zip,lng,lat"
CSV_BODIES = [
    f'{HEADER}\r\n" a ""b"", c\r\nd\\",+7,NULL,"",,01234,-1.5,1e2\r\n\r\n\nx,1,,,,2,.5,5.\n',
    '\n"name","age","street","city","state","zip","lng","lat"\n,,,,,,,',
    HEADER,
    "",
    "\r\n\n",
    f'{HEADER}\nx,1,"open,,,2,3,4\n',
    f"{HEADER}\nx,1,,,,2,3\n",
    f"{HEADER}\nx,unknown,,,,2,3,4\n",
    f"{HEADER}\nx,1,,,,9223372036854775808,3,4\n",
    f"{HEADER}\nx, 1,,,,2,NaN,4\n",
    f"{HEADER},visits\nx,1,,,,2,3,4,5\n",
    f"{HEADER.upper()}\n",
    'only\n""\n\n7\n',
    ",a,a\n1,2,3",
    f'{HEADER}\n"' + 'a""b\n' * 20_000 + '",1,,,,2,3,4',
]

PERSON = dict(
    name="Ann",
    age=30,
    street="1\tRoad",
    city="Élan 🚲",
    state="",
    zip="01",
    lng=1,
    lat=2.5,
)
MISTYPED_PERSON = dict(
    name=5, age="30", street=None, city=["x"], zip={}, lng="1", lat=True
)
JSON_BODIES = [
    json.dumps({"records": [PERSON, PERSON, {}]}),
    json.dumps(
        {"version": 2, "records": [dict(reversed(PERSON.items()))]},
        indent=2,
        ensure_ascii=False,
    ),
    json.dumps({"records": [MISTYPED_PERSON]}),
    '{"records": [{"age": 30.0, "Name": "x", "lng": 1e2}]}',
    '{"records": [{"age": 9223372036854775808}, {"age": -9223372036854775808}]}',
    json.dumps(
        {
            "records": [
                {
                    "a.b": 1,
                    "a": {"b": 2, "c": {"d": {"e": None}}, "": False},
                    "tags": [{"x": 1}],
                }
            ]
        }
    ),
    '{"records": []}',
    '{"records": null}',
    '{"Records": [{}]}',
    '{"records": [{}, 1]}',
    '{"records": [{}, null]}',
    '{"records": {"name": "x"}}',
    '[{"records": [{}]}]',
    '{"records": [{"name": "cut"}, {"na',
    '{"records": [{}]} trailing',
    '{"records": [{}]},{"records": [{}]}',
    '{"records": [{}]}]',
    "",
]


def make_crew_body(*names: str) -> str:
    return json.dumps(
        {"number": 1, "people": [{"craft": "Ring", "name": name} for name in names]}
    )


API_RESPONSES = [
    (1, utc("2018-03-01 23:59:59.999999"), 200, make_crew_body("Ann", "Ann", "Bo")),
    (2, utc("2018-03-02 00:00:00"), 399, make_crew_body("Ann")),
    (3, utc("2018-03-03"), 400, make_crew_body("Ann")),
    (4, utc("2018-03-03"), None, make_crew_body("Ann")),
    (6, utc("2018-03-04"), 200, make_crew_body("Bo")),
    (5, utc("2018-03-04"), 200, make_crew_body("Ann")),
    (7, utc("2018-03-01"), 200, make_crew_body()),
    (
        8,
        utc("2018-03-01"),
        200,
        '{"number": -1, "people": [{"name": "Cy"}, {"craft": 5, "name": null}, {}]}',
    ),
    *[
        (10 + i, utc("2018-03-09"), 200, body)
        for i, body in enumerate(
            [
                None,
                "",
                "<html>",
                "[]",
                "null",
                "{}",
                make_crew_body("Ann") + "}",
                '{"number": 1.0, "people": []}',
            ]
            + [
                '{"number": "1", "people": []}',
                '{"number": 1, "people": ["Ann"]}',
                '{"number": 1, "people": null}',
            ]
        )
    ],
]

EDGE_CASE_TABLES = {
    "trips": TRIPS,
    "late_trips": LATE_TRIPS,
    "stations": STATIONS,
    "station_regions": REGIONS,
    "station_snapshots": STATION_SNAPSHOTS,
    "region_snapshots": REGION_SNAPSHOTS,
    "signal_objects": SIGNAL_OBJECTS,
    "trip_csv_lines": TRIP_CSV_LINES,
    "contacts": CONTACTS,
    "user_docs": USER_DOCS,
    "search_requests": SEARCH_REQUESTS,
    "people_csv_files": [
        (file_id, utc("2018-03-01"), body) for file_id, body in enumerate(CSV_BODIES)
    ],
    "people_json_files": [
        (file_id, utc("2018-03-01"), body) for file_id, body in enumerate(JSON_BODIES)
    ],
    "api_responses": API_RESPONSES,
    "documents": list(
        enumerate(
            [None, "", "red red fox", "red red fox", "filler " * 30_000 + "Fox", "blue"]
        )
    ),
    "benchmark": list(
        enumerate(["the FOX, the fox", "red blue", None, "...", "absent"])
    ),
}


def write_edge_case_tables(output_dir: Path, like: str) -> None:
    """Write the tables as Parquet, using the schemas of the same-named tables in the ``like`` directory."""
    for name, rows in EDGE_CASE_TABLES.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
