"""Generators for small synthetic versions of all input tables, with many edge cases.

Covers earthquake swarms on the antimeridian and at a pole, a hot key with a quarter of all rows,
many events with the same location and timestamp, ties of every kind, and malformed JSON.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

import pyarrow.parquet as pq

from seismolake.functions.times import DAY_MS, HOUR_MS, MAX_MS, MIN_MS, midnight_ms
from seismolake.sources.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table, make_feature, make_record, make_response

RUN_DATES = [
    date(2024, month, day)
    for month, day in ((1, 30), (2, 11), (2, 12), (2, 20), (3, 2))
]
DST_TRANSITION = datetime(2024, 3, 10, tzinfo=UTC)

# Centre longitude and latitude, followed by the standard deviation of each.
SWARMS = [
    (180, -17, 0.15, 0.1),
    (40, 89.93, 170, 0.05),
    (0, 0, 0.04, 0.04),
    (-70, -30, 0.2, 0.8),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    0,
    -1,
    -1500,
    MIN_MS,
    MIN_MS - 1,
    MAX_MS,
    MAX_MS + 1,
    2**63 - 1,
    1707700000,
]
EDGE_CASE_COORDINATES = [
    None,
    [],
    [1.0],
    [None, 2.0],
    [180.0, -90.0],
    [-180.0, 90.0],
    [180.5, 0.0, 1.0],
]
TEXTS = [
    None,
    "",
    " outer ",
    'a "b", c\\',
    "two\nlines\r\nthree\rfour",
    "Ñandú 地震 é",
    "#x",
    "😀",
]
TOWNS = ["Ama", "Isle of Bo", "Cy, the Lesser", "Дом"]
PLACE_TEXTS = [
    f" 12{separator}km NE of {town}, Ro" for town in TOWNS for separator in ("", " ")
]
BAD_JSON = [
    None,
    "",
    "  ",
    "42",
    "null",
    '"x"',
    "[]",
    "timed out",
    '{"id": "cut',
    "{} {}",
    "{}]",
]


def _random_position(rng):
    if rng.random() < 0.25:
        return rng.uniform(-180, 180), rng.uniform(-90, 90)
    lon, lat, lon_stddev, lat_stddev = rng.choice(SWARMS)
    return (rng.gauss(lon, lon_stddev) + 180) % 360 - 180, min(
        rng.gauss(lat, lat_stddev), 90.0
    )


def _random_feature(rng, run_date):
    event_number = rng.randrange(900)
    event_id = "hot" if rng.random() < 0.25 else f"e{event_number}"
    time_ms = midnight_ms(run_date) + rng.choice([0, 0, 0, -7, -1]) * DAY_MS
    time_ms += rng.choice([0, 6, 12, 19]) * HOUR_MS
    time_ms += rng.choice([0, 1, 8000, 16000, rng.randrange(99999)])
    feature = make_feature(
        (
            rng.choice([None, "", " E1 ", "É", "😀", "￮"])
            if rng.random() < 0.04
            else event_id
        ),
        *((3.0, 4.0) if rng.random() < 0.08 else _random_position(rng)),
        rng.choice([None, -1.0, 10.0, 600.0]),
        time=rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.06 else time_ms,
        updated=rng.choice(
            [
                None,
                -5,
                time_ms,
                time_ms + rng.randrange(40) * DAY_MS,
                midnight_ms(run_date),
            ]
        ),
        mag=rng.choice(
            [None, 5.5, 6.5, *(round(rng.uniform(-1, 5), 1) for _ in range(15))]
        ),
        sig=rng.choice([None, 0, 99, 100, 101, 499, 500, 900]),
        magtype=rng.choice([None, "", "ml", " ML ", "mb", "Mw"]),
        net=rng.choice([None, "aa", "bb", "BB"]),
        ids=rng.choice(
            [
                None,
                "",
                ",,",
                f",E{event_number}, e{event_number + 1} ,",
                f"x{event_number // 3}",
            ]
        ),
        place=rng.choice(TEXTS + PLACE_TEXTS),
        title=rng.choice(TEXTS),
        url=rng.choice(TEXTS),
        status=rng.choice([None, "automatic", "AUTOMATIC", "reviewed"]),
        type=rng.choice([None, "tectonic", "explosion"]),
        felt=rng.choice([None, 0, 3]),
        nst=rng.choice([None, 0, 12]),
    )
    corruption_draw = rng.random()
    if corruption_draw < 0.05:
        feature["geometry"]["coordinates"] = rng.choice(EDGE_CASE_COORDINATES)
    elif corruption_draw < 0.07:
        feature[rng.choice(["geometry", "properties"])] = None
    return feature


def _random_json_feature(rng, run_date):
    feature = _random_feature(rng, run_date)
    if properties := feature["properties"]:
        properties["magType"] = properties.pop("magtype")
        extra_value = rng.choice([{"k": [1]}, [], True, 1e30, "7"])
        properties[rng.choice(["extra", "Mag", "a.b"])] = extra_value
        name = rng.choice(["mag", "sig", "time", "updated"])
        if rng.random() < 0.4:
            properties[name] = rng.choice(
                [f" {properties[name]} ", "n/a", "NaN", "", 99.9, -0.5]
            )
    return feature


def _records(rng):
    rows = []
    for record_id in rng.sample(range(5000), 1500):
        run_date = rng.choice(RUN_DATES)
        reused_properties = rows and rng.random() < 0.1 and rows[-1]["properties"]
        if reused_properties:
            feature = rows[-1] | {"properties": reused_properties | {"updated": 7}}
        else:
            feature = _random_feature(rng, run_date)
        rows += [feature | {"record_id": record_id, "run_date": run_date}] * rng.choice(
            [1, 1, 1, 1, 3]
        )
    rows.append({"record_id": 5000, "run_date": date(2024, 2, 25)})
    rows += [
        make_record(5001 + n, RUN_DATES[1], event_id)
        for n, event_id in enumerate(["a,b", "a", "b", " "])
    ]
    return rng.sample(rows, len(rows))


def _generate_lines(rng):
    for line_id in range(500):
        run_date = rng.choice(RUN_DATES)
        valid_json = json.dumps(
            _random_json_feature(rng, run_date), ensure_ascii=rng.random() < 0.5
        )
        yield line_id, run_date, (
            rng.choice([*BAD_JSON, " {} "]) if rng.random() < 0.15 else valid_json
        )
    yield 500, date(2024, 2, 25), "only junk in this run"


def _generate_array_files(rng):
    for file_id in range(24):
        run_date = rng.choice(RUN_DATES)
        valid_json = json.dumps(
            [_random_json_feature(rng, run_date) for _ in range(8)], indent=4
        )
        yield file_id, run_date, [
            valid_json,
            valid_json,
            valid_json,
            valid_json[:-9],
            "[]",
            "",
            "{}",
            f"{valid_json}]",
        ][file_id % 8]


def _generate_requests(rng):
    dates = [
        None,
        None,
        "",
        " 2024-02-12 ",
        "2024-02-20",
        "0001-01-01",
        "9999-12-31",
    ] * 3
    dates += ["2024-02-30", "2024-2-1", "2024-02-12\n"]
    for request_id in range(80):
        lookback = rng.choice(
            [None, " ", "0", "+7", "-1", "99999", "30", "100000", "1.5"]
        )
        min_magnitude = rng.choice(
            [None, "", "-0.5", " 2.5", "5.5", "+.5", "3.", "1e1", "NaN"]
        )
        yield request_id, rng.choice(RUN_DATES), rng.choice(dates), rng.choice(
            dates
        ), lookback, min_magnitude


def _generate_responses(rng):
    response_ids = iter(rng.sample(range(5000), 1000))
    for request_id in range(5, 85):
        run_date, is_outage = rng.choice(RUN_DATES), request_id % 9 == 0
        start = run_date - timedelta(days=3) if is_outage else run_date
        end = start + timedelta(days=rng.choice([-1, 0, 1, 1, 2]))
        for attempt in range(1, 8 if is_outage else rng.randint(2, 4)):
            features = [
                _random_json_feature(rng, run_date) for _ in range(rng.randrange(9))
            ]
            features_field = rng.choice([*[features] * 9, None, "[1]", {"id": "a"}])
            count = rng.choice([len(features), len(features), 99, 3.0, "3", None])
            body = json.dumps(
                {"features": features_field, "metadata": {"count": count}}, indent=1
            )
            yield make_response(
                next(response_ids),
                start,
                (
                    rng.choice([*BAD_JSON, json.dumps(features)])
                    if rng.random() < 0.2
                    else body
                ),
                rng.choice(
                    [None, 429, 503]
                    if is_outage
                    else [200, 200, 200, 200, 404, 500, None]
                ),
                request_id=request_id,
                attempt=min(attempt, 5),
                end_date=end,
                fetched_at=DST_TRANSITION + timedelta(minutes=rng.randrange(600)),
            )


def _generate_places(rng):
    positions = (
        [_random_position(rng) for _ in range(150)]
        + [(2.0, 4.0), (4.0, 4.0)]
        + [(0.0, 0.0)] * 25
    )
    for place_id, (lon, lat) in zip(rng.sample(range(999), len(positions)), positions):
        region = rng.choice([None, "Ro", "ro"])
        population = rng.choice([None, 0, 5000])
        name = rng.choice(TOWNS[1:])
        country = rng.choice(["AA", "NA", "aa"])
        yield place_id, name, region, None, country, lat, lon, population


def _generate_archive_rows(rng):
    timestamps = [
        None,
        datetime(2023, 6, 30, 23, 59, tzinfo=UTC),
        datetime(2023, 7, 1, tzinfo=UTC),
    ]
    labels = [None, "", "LOW", "Medium", "moderate", "High", " high", "severe"]
    column_choices = (
        [None, "a"],
        timestamps,
        [None, 1.5],
        [None, "", "AA", "aa"],
        labels,
    )
    folders = ["", "2023", "2023/06", "2023/06/rerun/2", "a/b", "a//b/"]
    for _ in range(300):
        yield *map(rng.choice, column_choices), rng.choice(folders)


def write_tables(output_dir, empty=False):
    """Write all tables as Parquet and return the directory. If ``empty``, only places have rows."""
    generators = {
        "quake_features": _records,
        "feature_lines": _generate_lines,
        "feature_array_files": _generate_array_files,
        "feed_requests": _generate_requests,
        "feed_responses": _generate_responses,
        "gazetteer": _generate_places,
        "report_archive": _generate_archive_rows,
    }
    for name, generate_rows in generators.items():
        rows = (
            [] if empty and name != "gazetteer" else generate_rows(random.Random(name))
        )
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
