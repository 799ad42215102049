"""Edge-case rows for every input table. All names, addresses and malformed files are synthetic."""

import json
import random
from datetime import date, datetime, timedelta

from tests.tables import weather_file

LARGE_ID = 2**40

TEXTS = [
    None,
    "",
    "  ",
    "\tSINT-ÉLO 48a\u00a0",
    "d'été",
    'a,"b"\\',
    "two\r\nlines",
    "x" * 300,
    "東京",
    "\U0001f6b2 lane",
    "\uff21",
    "\\N",
    "1234 Dorp",
]
ZIPCODES = [None, "", " ", "2060", " 2060", "2660", "2660\u00a0", "A_B", "12345678901"]
POINTS = [
    None,
    "",
    "(0,0)",
    "( 49.7 , 3.1 )",
    "(49.7,3.1)",
    "(49.7044,3.1)",
    "(49.7046,3.1)",
    "(49.7,3.1)\n",
    "(49.7",
    "(91,0)",
    "(1e1,2)",
    "(89.999,10)",
    "(89.999,-170)",
    "(10,179.999)",
    "(10,-179.999)",
]
# A daylight-saving gap and overlap, period boundaries, month ends and a pre-epoch timestamp.
TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:30:00.5",
        "2015-09-21 23:59:59.999999",
        "2019-09-22 00:00:00",
        "2020-02-29 08:00:00",
        "2021-03-28 02:30:00.25",
        "2021-04-30 23:59:59",
        "2021-09-22 23:59:59.999999",
        "2021-10-31 02:30:00",
        "2021-12-31 23:45:00",
        "2022-01-01 00:00:00",
        "2022-11-27 09:00:00",
        "2023-01-31 12:00:01",
        "2023-09-16 08:59:59.999999",
    )
]
DURATIONS_SECONDS = [
    -1,
    0,
    0.999999,
    60,
    900,
    900,
    900.000001,
    3600,
    3600.001,
    86400,
    9 * 86400,
]

WEATHER_BODIES = [
    '{"weather": [{"main": "Clear"}], "main": {"temp": 288.15}}',
    '{"weather": [{"main": "CLEAR"}], "main": {"temp": 2.8816e2}, "rain": {"1h": 1}}',
    '{"weather": [{"main": "Freezing Rain"}, 5], "main": {"temp": 270}, "wind": {"speed": "4"}}',
    '{"weather": [{"main": "snow "}], "main": {"temp": 270}, "rain": 4}',
    '{"weather": [{"id": 1, "id": 2, "main": "Rain"}], "main": {"temp": 280}}',
    '{"weather": [{"main": ""}], "main": {"temp": 0}}',
    '{"weather": [{"main": 7}], "main": {"temp": 290}}',
    '{"weather": [{"main": "Rain"}], "main": {"temp": "290"}}',
    '{"weather": {"main": "Rain"}, "main": {"temp": 290}}',
    '{"weather": [{"main": "Rain"}], "main": {"temp": 290}} and more',
    '{"weather": [{"main": "Rain"}], "main": {"temp": 290}, "wind": {',
    '[{"weather": [{"main": "Rain"}], "main": {"temp": 290}}]',
    "null",
    "",
]
WEATHER_NAMES = [
    "2060_2021-02-30_08h.json",
    "2060_2021-02-03_24h.json",
    "_2021-02-03_08h.json",
    "A_B_2020-02-29_08h.json",
    "2060_2021-02-03_08h.json\n",
]

ARCHIVE_BODIES = [
    "[]",
    "",
    "null",
    "[null]",
    '[{"rideid": 1}, 2]',
    '{"rideid": 1}',
    "[{}] x",
    "[{},",
]
ARCHIVE_TIMES = [
    None,
    "",
    "2015-09-22T00:00:00",
    "2015-09-22T01:00:00.000999",
    "2015-09-22T01:00:00.001",
    "2015-09-22 03:00:00",
    "2021-02-30T00:00:00",
    "2021-03-28T02:30:00.1234567",
    "2021-03-28T02:30:00.5",
    "2021-03-28T24:00:00",
    "2021-03-28T04:00:00Z",
]

GRAPH_LINES = [
    ("Rides.csv", "1,,,,,,"),
    ("stations.csv", '"07",,,"",x,,,"",,"say ""hi"", \\",,'),
    ("stations.csv", "07,,,later,,,,Other,,,,"),
    ("stations.csv", '7,,,,,,,Long,,"' + 'ab"",' * 5000 + '",,'),
    ("stations.csv", "8,,,,,,,,,,,"),
    ("locks.csv", "1,07,"),
    ("locks.csv", "1,8,2"),
    ("locks.csv", '"",7,1'),
    ("locks.csv", '2,7"x,1'),
    ("locks.csv", '2,"7"x,1'),
    ("locks.csv", '2,"7,1'),
    ("locks.csv", ""),
    ("locks.csv", ",,"),
    ("locks.csv", "3,7,1,"),
    ("vehicles.csv", '1,,,,""'),
    ("vehicles.csv", "1,a,,,2021-03-28T02:30:00.5"),
    ("vehicles.csv", "1,b,,,2022-01-01 00:00:00"),
    ("users.csv", " 1,,,,,,"),
    ("users.csv", '"userid",email,street,number,zipcode,city,country_code'),
    ("rides.csv", '1,2021-03-28 02:30:00,,1,"",1, 1'),
    ("rides.csv", "1,,,2,01,,1"),
    ("rides.csv", "2,2021-02-30 00:00:00,,,,,"),
    ("rides.csv", ",yesterday,,,,,"),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate edge-case rows to append to each table. Their IDs are negative or exceed 32 bits."""
    choice = random.Random(seed).choice

    def make_ids(count: int) -> list[int]:
        return [-1, *range(LARGE_ID, LARGE_ID + count - 1)]

    def pick_foreign_key(count: int) -> int | None:
        return choice([None, 2 * LARGE_ID, 1, *make_ids(count)])

    def make_rider_attributes() -> dict:
        return {
            "name": choice(TEXTS),
            "street": choice(["Kade", "Kade", " Kade", "KADE", None]),
            "number": choice(["1", "1", "1234"]),
            "zipcode": choice(["2000", "2000", None]),
            "city": choice(["Stad"] * 20 + TEXTS),
            "country_code": choice([None, None, "BE", "Belgium"]),
        }

    def make_edge_case_ride(rideid: int) -> dict:
        start = choice(TIMESTAMPS) + timedelta(minutes=choice([0, 0, 0, 15, 30]))
        return {
            "rideid": rideid,
            "startpoint": choice(POINTS),
            "endpoint": choice(POINTS),
            "starttime": choice([start] * 19 + [None]),
            "endtime": choice(
                [start + timedelta(seconds=choice(DURATIONS_SECONDS))] * 19 + [None]
            ),
            "vehicleid": pick_foreign_key(10),
            "subscriptionid": pick_foreign_key(40),
            "startlockid": pick_foreign_key(40),
            "endlockid": choice([pick_foreign_key(40), pick_foreign_key(40), None]),
        }

    def make_ride_document() -> dict:
        bike_type = [
            {"biketypedescription": choice(["E-Bike", "e-bike", None])}
            for _ in range(2)
        ]
        vehicle = {
            "vehicleid": pick_foreign_key(3),
            "bike_lot": choice([None, [], [{"bike_type": bike_type}]]),
        }
        return {
            "rideid": pick_foreign_key(12),
            "startpoint": choice(POINTS),
            "starttime": choice(ARCHIVE_TIMES),
            "endtime": choice(ARCHIVE_TIMES),
            "vehicle_info": choice([None, [], [vehicle], [{}, vehicle]]),
            "extra": {"ignored": [1]},
        }

    rides = [make_edge_case_ride(rideid) for rideid in make_ids(600)]
    updates = [
        {
            "updateid": n,
            "userid": choice(make_ids(20)),
            "changed_at": choice(TIMESTAMPS[2:]),
            **make_rider_attributes(),
        }
        for n in make_ids(120)
    ]
    hourly_file_names = [
        f"{zipcode}_{ts:%Y-%m-%d_%H}h.json"
        for zipcode in (" 2060", " ")
        for ts in TIMESTAMPS
    ]
    return {
        "rides": rides
        + [{**row, "rideid": 3 * LARGE_ID + row["rideid"]} for row in rides[:40]],
        "stations": [
            {
                "stationid": n,
                **{
                    name: choice(TEXTS)
                    for name in ("type", "street", "number", "additionalinfo")
                },
                "district": choice(TEXTS),
                "zipcode": choice(ZIPCODES),
                "gpscoord": choice(POINTS),
                "cityid": choice([None, LARGE_ID, -1]),
            }
            for n in make_ids(20)
        ],
        "station_locks": [
            {"lockid": n, "stationid": pick_foreign_key(20)} for n in make_ids(40)
        ],
        "riders": [{"userid": n, **make_rider_attributes()} for n in make_ids(16)],
        "subscriptions": [
            {
                "subscriptionid": n,
                "userid": pick_foreign_key(20),
                "subscriptiontypeid": choice([None, 1, 2, LARGE_ID]),
                "validfrom": choice([None, date(2020, 1, 1), date(2022, 6, 1)]),
            }
            for n in make_ids(60)
        ],
        "vehicles": [
            {
                "vehicleid": n,
                "serialnumber": choice(TEXTS),
                "bikelotid": pick_foreign_key(4),
                "lastmaintenanceon": choice([None, *TIMESTAMPS]),
            }
            for n in make_ids(14)
        ],
        "bikelots": [
            {"bikelotid": n, "biketypeid": pick_foreign_key(2)} for n in make_ids(4)
        ],
        "bike_types": [
            {"biketypeid": n, "biketypedescription": choice(TEXTS)} for n in make_ids(2)
        ],
        "rider_updates": updates + updates[:15],
        "weather_files": [
            *(
                {"file_name": name, "body": body}
                for name, body in zip(hourly_file_names, WEATHER_BODIES * 2)
            ),
            *map(weather_file, WEATHER_NAMES),
        ],
        "ride_archive": [
            {"file_name": f"odd_{index}.json", "body": body}
            for index, body in enumerate(
                ARCHIVE_BODIES
                + [
                    json.dumps([make_ride_document() for _ in range(9)])
                    for _ in range(4)
                ]
            )
        ],
        "graph_lines": [
            {"lineid": LARGE_ID + index, "file_name": name, "line": line}
            for index, (name, line) in enumerate(GRAPH_LINES)
        ],
    }
