"""Generate small tables that cover the edge cases allowed in the inputs.

All data is synthetic, including the names and the corrupted text. Keys are skewed so that one
driver, team, race, circuit, session and model each hold a third of the rows. Dates and values
have frequent ties, and every kind of malformed value is included.
"""

import math
import random
from datetime import date, datetime, timedelta

from gridcast.settings import SESSIONS, STAGES

EDGE_CASE_LAP_TIMES = [
    *(
        None,
        "\\N",
        "",
        " ",
        "NaN",
        "nan",
        "None",
        "inf",
        "Infinity",
        "DNS",
        "83.5d",
        "83.5f",
    ),
    *(
        "0,4",
        "1:",
        ":30",
        "1:26:572",
        "1:2:x",
        "1.5:10",
        "0x10",
        "1e999",
        "８３",
        "83\u00a0",
    ),
    *(
        "83\u2028",
        "83",
        "+1.430",
        ".5",
        "83.",
        "8.3e1",
        "-2",
        " 1 : 26.5\t",
        "1:26.572\r",
    ),
    *("\x0b83\x0c", "59.9996", "10:00", "-1:10"),
]
RAIN_AMOUNTS = [
    *(
        None,
        "\\N",
        "",
        "0",
        "0.0",
        "0",
        "0.01",
        "0.011",
        "0.005",
        "1e-05",
        "2.5",
        " 3 ",
        "-1.0",
    ),
    *("trace", "2.5mm", "NaN", "inf", "1,5"),
]
MALFORMED_TIMES = [
    None,
    "\\N",
    "",
    "TBC",
    "14:00",
    "14:00:00Z",
    "25:00:00",
    "24:00:00",
    " 14:00:00",
]
VALID_TIMES = [
    "00:30:00",
    "01:00:00",
    "13:10:05",
    "14:00:00",
    "20:00:00",
    "22:15:00",
    "23:59:59",
]
DRIVER_NAMES = [
    *(
        ("Ana", "Brek"),
        ("ana", "brek"),
        ("Ana", "Brek"),
        ("Émil", "Østrov"),
        ("Жора", "Мобо"),
    ),
    *(("Li", "O'Dul"), ("Bo", "Tan, Jr."), ("Anana", "Nanan")),
    *(("Uv", "50%_a.b*"), (" Pad", "Ded ")),
    *(("Long" * 30, "Name" * 20), ("Zed", "🏁 Flag"), ("", "")),
]
RACE_NAMES = ['The "Big", Cup', " padded ", "two\nlines\r\n", "none", "back\\", "#1"]
CIRCUIT_REFS = [
    "vitim",
    "Vitim",
    "vitim_short",
    "zürn",
    "a.b",
    "old_park",
    "new_park",
    "x",
]
HEADER = "qualifyId,raceId,driverId,constructorId,number,position,q1,q2,q3"


class _RandomDataGenerator(random.Random):
    def skewed(self, values):
        """Return the first value with probability 1/3, otherwise a uniformly random one."""
        values = list(values)
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, edge_cases, edge_case_rate=0.2):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def repeated(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def lap(self, edge_case_rate):
        valid_time = f"1:{self.randrange(10, 40)}.{self.randrange(10)}25"
        return self.mostly(valid_time, EDGE_CASE_LAP_TIMES, edge_case_rate)

    def amounts(self):
        return {f"{session}_prcp": self.choice(RAIN_AMOUNTS) for session in SESSIONS}


def _make_entry(rng, qualify_id):
    return {
        "qualify_id": qualify_id,
        "race_id": rng.skewed(range(34)),
        "driver_id": rng.mostly(rng.skewed(range(10)), range(10, 60), 0.1),
        "constructor_id": rng.mostly(rng.skewed(range(6)), range(6, 30), 0.05),
        "number": rng.mostly(rng.randrange(99), [None]),
        "position": rng.mostly(rng.randrange(1, 9), [None, None, None, 0, -1, 40]),
        **{stage: rng.lap(rate) for stage, rate in zip(STAGES, (0.3, 0.6, 0.8))},
    }


def _make_race(rng, race_id):
    year = (
        2024
        if race_id == 0
        else rng.choice([1999, 2000, 2023, 2024, 2024, 2025, 2025, 2026])
    )
    day = date(year, 3, rng.choice([29, 30]))
    race = {
        "race_id": race_id,
        "year": year,
        "round": 1,
        "circuit_id": rng.skewed([0, 1, 2, 3, 4, 5, 99]),
        "name": rng.choice(RACE_NAMES),
        "date": day,
        "time": rng.mostly(rng.choice(VALID_TIMES), MALFORMED_TIMES),
    }
    for session in SESSIONS[1:]:
        malformed_dates = [None, "\\N", f"{year}-02-30", f"{year}-3-29", f"{day} "]
        race[f"{session}_date"] = rng.mostly(str(day), malformed_dates)
        race[f"{session}_time"] = rng.mostly(rng.choice(VALID_TIMES), MALFORMED_TIMES)
    return race


def _make_circuits():
    coords = [
        (1.5, 2.5),
        (1.5, 2.5),
        (0.0, -3.0),
        (None, 1.0),
        (math.nan, 1.0),
        *[(7.0, 8.0)] * 3,
    ]
    circuit_types = [
        "street",
        "Street",
        None,
        "permanent",
        "temporary",
        "unknown",
        "road",
        "oval",
    ]
    lengths = [4000.0, None, math.nan, math.inf, 5100.5, 6000.0, 3000.0, 3000.0]
    return [
        {
            "circuit_id": circuit_id,
            "circuit_ref": ref,
            "name": f"Circuit {ref}",
            "location": [None, "", "\\N", "\ttab"][circuit_id % 4],
            "lat": lat,
            "lng": lng,
            "alt": None if circuit_id % 3 == 1 else circuit_id * 10,
            "length": length,
            "type": circuit_type,
        }
        for circuit_id, (ref, (lat, lng), circuit_type, length) in enumerate(
            zip(CIRCUIT_REFS, coords, circuit_types, lengths)
        )
    ]


def _generate_readings(rng):
    coords = [(1.5, 2.5), (-0.0, -3.0), (math.nan, 1.0), (7.0, 8.0)]
    for reading_id in range(900):
        lat, lng = rng.skewed(coords)
        day = datetime(
            rng.choice([1999, 2000, 2023, 2024, 2025]), 3, rng.choice([29, 30])
        )
        yield {
            "reading_id": reading_id,
            "lat": lat,
            "lng": lng,
            "obs_time": day + timedelta(hours=rng.randrange(24)),
            "prcp": rng.mostly(
                0.0, [None, math.nan, math.inf, 2**-7, 0.25, 1.5, -0.25], 0.5
            ),
        }


def _make_files(rng):
    lines = [
        *(
            "1,2,3,4,5,6,1:26.572,\\N,",
            '"1","+2",-3,004,"","\\N","a,""b""", x ,"\\N"',
            "",
        ),
        *(
            "1,2,3,4,5,6,a,b",
            "1,2,3,4,5,6,a,b,c,d",
            '1,2,3,4,5,6,"open,b,c',
            '1,2,3,4,5,6,a"b,c,d',
        ),
        *(
            '1,2,3,4,5,6,"a"b,c,d',
            "1, 2,3,4,5,6,a,b,c",
            "1.0,2,3,4,5,6,a,b,c",
            ",2,3,4,5,6,a,b,c",
        ),
        *(
            f"{2**63 - 1},2,3,4,{-(2**31)},6,a,b,c",
            f"{2**63},2,3,4,5,6,a,b,c",
            HEADER,
            " ",
        ),
        *(
            f"1,2,3,4,{2**31},6,a,b,c",
            "1,2,3,4,5,x,a,b,c",
            "1,2,3,4,5,6,7,8,9",
            ",,,,,,,,",
        ),
        *("9,8,7,6,5,4,3,2,1,0", "1,2,3,4,5,6,a\rb,é,c\r"),
        '1,2,3,4,5,6,"' + 'x""' * 5000 + '",b,c',
    ]
    headers = [
        HEADER,
        ",".join(reversed(HEADER.split(","))),
        ",".join(f'"{name}"' for name in HEADER.split(",")),
        f"{HEADER},q1",
        f"note,{HEADER}",
        HEADER.lower(),
        HEADER.replace(",q2", ", q2"),
        "",
    ]
    contents = [None, "", HEADER, "\n"]
    for header in headers:
        for line_ending in ("\n", "\r\n"):
            body = rng.sample(lines, len(lines))
            contents.append(
                line_ending.join([header, *body]) + rng.choice(["", line_ending])
            )
    return [
        {"file_id": file_id, "file_name": f"part{file_id % 5}.csv", "content": content}
        for file_id, content in enumerate(contents)
    ]


def _generate_requests(rng):
    def perturb(name):
        start = rng.randrange(len(name))
        fragment = name[start : start + rng.randrange(1, 9)]
        return rng.choice(
            [name, name, name.upper(), f" {name}\t", fragment, fragment, f"{name}q"]
        )

    edge_cases = [None, "", " \t", "%", "_", ".", "*", "e\u0301mil"]
    for request_id in range(60):
        names = [
            perturb(" ".join(rng.skewed(DRIVER_NAMES)))
            for _ in range(rng.choice([1, 1, 2, 7]))
        ]
        yield {
            "request_id": request_id,
            "requested_at": datetime(2026, 1, 1) + timedelta(hours=request_id),
            "circuit_name": rng.mostly(
                perturb(rng.skewed(CIRCUIT_REFS)), edge_cases, 0.15
            ),
            "driver_names": rng.mostly(
                ",".join(names), [*edge_cases, ",", "Ana Brek,,Ana Brek"], 0.3
            ),
            "raining": rng.choice([None, "y", " Y\n", "yes", "n", ""]),
            **rng.amounts(),
        }


def _generate_predictions(rng):
    noise = {
        "random_forest": 0.5,
        "Random_Forest": 1,
        "neural  NET_": 2,
        "linear": 4,
        "ünïcode": 6,
    }
    for session_id, num_drivers in enumerate([40, 20, 20, 12, 12, 8, 7, 1]):
        scored_at = datetime(2026, 5, 1, 22) + timedelta(hours=session_id)
        for driver_id in range(num_drivers):
            row = {
                "session_id": session_id,
                "driver_id": driver_id,
                "scored_at": scored_at,
            }
            actual = 80 + rng.randrange(12) * 1.25
            for model, stddev in noise.items():
                predicted = actual + round(rng.gauss(0, stddev) * 8) / 8
                edge_cases = [None, math.nan, math.inf, -1.0, 59.9996, 60.9992]
                if rng.random() < 0.95:
                    yield row | {
                        "model": model,
                        "actual": rng.mostly(actual, [None, math.nan, 0.0], 0.04),
                        "predicted": rng.mostly(predicted, edge_cases, 0.08),
                    }
            yield row | {"model": "constant", "actual": 80.5, "predicted": 90.0}
            yield row | {"model": "silent", "actual": actual, "predicted": None}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    change_feed = [
        {
            "change_id": change_id,
            "changed_at": datetime(2026, 1, rng.randrange(1, 4)),
            "deleted": rng.random() < 0.3,
            **_make_entry(rng, rng.skewed(range(0, 700, 7))),
        }
        for change_id in range(150)
    ]
    laps = [
        {
            "race_id": 1,
            "driver_id": lap % 3,
            "lap": lap,
            "position": lap % 4 or None,
            "time": time,
        }
        for lap, time in enumerate([*EDGE_CASE_LAP_TIMES, "2e9", "1e9", "0", "-0"])
    ]
    return {
        "qualifying": [
            _make_entry(rng, qualify_id) for qualify_id in rng.sample(range(700), 500)
        ],
        "qualifying_feed": rng.repeated(change_feed),
        "qualifying_files": _make_files(rng),
        "races": [_make_race(rng, race_id) for race_id in [*range(31), 40, 41]],
        "circuits": _make_circuits(),
        "drivers": [
            {
                "driver_id": driver_id,
                "forename": forename,
                "surname": surname,
                "nationality": " NaN",
            }
            for driver_id, (forename, surname) in zip(
                rng.sample([*range(12), 99], 13), DRIVER_NAMES
            )
        ],
        "constructors": [
            {"constructor_id": i, "constructor_ref": f"t{i}", "name": f'Team, "{i}"'}
            for i in range(5)
        ],
        "race_weather": [
            {"report_id": report_id, "circuit_id": 0, "race_id": rng.skewed(range(36))}
            | rng.amounts()
            for report_id in rng.sample(range(90), 90)
        ],
        "weather_hourly": rng.repeated(list(_generate_readings(rng))),
        "lap_times": rng.repeated(laps),
        "prediction_requests": rng.repeated(list(_generate_requests(rng))),
        "prediction_log": rng.repeated(list(_generate_predictions(rng))),
    }
