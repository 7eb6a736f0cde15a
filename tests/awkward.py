"""Generate a small snapshot of edge-case data that still satisfies the table contracts.

All data, including the passwords and the malformed JSON, is synthetic.
"""

import json
import math
from itertools import product
from random import Random

from tests.support import INF, NAN, time_at, write_parquet
from wattloom.sources import catalog

EDGE_CASE_NUMBERS = (None, NAN, INF, -INF, 0.0, -0.0, -1.5)
METER_IDS = (-7, 0, *range(1, 21), 2**62)
SKEWED_METER_ID = 1

TIERS = [
    (f"index_tier{number}", colour, period, number)
    for number, (colour, period) in enumerate(
        product(("blue", "white", "red"), ("off_peak", "peak")), start=1
    )
]
KNOWN_NAMES = [
    ("load", "flow_id", True),
    ("fit", "flow_id", True),
    ("digest", "flow_id", False),
    ("é.sql", "sql_file", True),
    ("URL", "kv_key", False),
    ("load", "kv_key", False),
]
TOPICS = (
    "meter/sensor/hub_tic_power/state",
    "meter/sensor/x/state",
    "meter/sensor//state",
    "meter/sensor/state/state",
    "meter/sensor/hub_tic_/state",
    "meter/sensor/a\nb/state",
    "meter/sensor/a/b/state",
    "meter/sensor/hub_tic_index_tier1/state\n",
    "meter/sensor/hub_tic_INDEX_TIER1/state",
    "x/meter/sensor/hub_tic_index_tier1/state",
    "",
)
PAYLOADS = (
    *(
        None,
        "",
        " \t\r\n",
        "\x0b",
        "\xa01",
        "\x0c1",
        "NaN",
        "inf",
        "1e999",
        "1e-999",
        "12,5",
        "12d",
        "1f",
    ),
    *(
        "0x1p3",
        "１２",
        ".",
        "-",
        "1e",
        "1 2",
        '"5"',
        ".5",
        "5.",
        "+5.E+1",
        "-0",
        "\n7\r\n",
        "9" * 400,
        "1\n2",
    ),
)
QUERY_STRINGS = (
    *(
        "",
        "date=",
        "date=2025-02-30",
        "date=2025-2-9",
        "Date=2025-02-14",
        "update=2025-02-14",
        "date=0000-01-01",
    ),
    *(
        "date=2025-02-14\n",
        "date=2025-02-14T00",
        "date=２０２５-02-14",
        "date=2025-02-13&date=x",
        "date=1500-02-28",
    ),
    *(
        "date=x&date=2025-02-13",
        "a=date=2025-02-14",
        "a\n&date=2025-02-15&",
        "date=2024-02-29",
        "date=2025-02-14=1",
    ),
)
FLOW_BODIES = (
    *(
        None,
        "",
        " ",
        "[]",
        "3",
        '"x"',
        "null",
        "{}",
        ' \r\n{"id": "load"}\t',
        '{"id": "fit"} x',
        '{"id": "fit"}{}',
    ),
    *(
        '{"id": "fit",}',
        "{'id': 'fit'}",
        '{"id": NaN}',
        '{"id": 01}',
        '{"id": "a\nb"}',
        '\ufeff{"id": "fit"}',
    ),
    '{"id": "cut", "password": "abc", "tasks": [',
    '{"id": null, "namespace": null, "tasks": null}',
    '{"id": 5, "namespace": ["other"], "inputs": []}',
    '{"id": "", "namespace": "", "Tasks": []}',
    '{"id": "load", "id": "fit", "namespace": "other", "namespace": "metering", "tasks": []}',
    '{"\\u0069d": "lo\\u0061d", "namespace": "Metering", "n": ' + "1" * 5000 + "}",
    '{"a": "password: secret: x", "b": "SECRET:\'9"}',
    '{"db_Password": "abc",\r\n"secret": "{{ x }}",\n"password": "KV(x",\n'
    '"t": "{{", "secret":\t"z",\n"password" : "n"}',
    """{"q": "read('é.sql') read('E.sql') thread('kv('URL')') kv('') kv( 'URL') kv('load')kv('load ') KV('URL')"}""",
)


def write_edge_case_snapshot(output_dir, seed: int = 7) -> None:
    random = Random(seed)
    tables = {
        catalog.TIERS.name: (catalog.TIERS, TIERS),
        catalog.KNOWN_NAMES.name: (catalog.KNOWN_NAMES, KNOWN_NAMES),
    }
    for spec, generate_rows in (
        (catalog.MESSAGES, _generate_messages),
        (catalog.SILVER, _generate_readings),
        (catalog.GOLD, _generate_gold_rows),
        (catalog.FORECASTS, _generate_forecasts),
        (catalog.FORECAST_BATCH, _generate_forecast_batch),
        (catalog.SCORES, _generate_scores),
        (catalog.DRIFT_CHECKS, _generate_drift_checks),
        (catalog.MODEL_RUNS, _generate_runs),
        (catalog.REQUESTS, _generate_requests),
        (catalog.FLOW_FILES, _generate_flow_files),
    ):
        rows = list(generate_rows(random))
        tables[spec.name] = (spec, random.sample(rows, len(rows)))
    for name, (spec, rows) in tables.items():
        write_parquet(f"{output_dir}/{name}.parquet", spec, rows)


def _maybe_edge_case(random: Random, default, odd, probability: float = 0.1):
    return random.choice(odd) if random.random() < probability else default


def _random_number(
    random: Random, low: float = 0, high: float = 3, odd=EDGE_CASE_NUMBERS
):
    return _maybe_edge_case(random, round(random.uniform(low, high), 3), odd)


def _random_model_label(random: Random):
    return random.choice(("SARIMA(2, 0, 0)x(2, 1, 0, 24)", "", None))


def _generate_messages(random: Random):
    for message_id in range(4000):
        sent_at = time_at(
            46 + random.choice((0, 1, 2, 5, 6, 30)), random.choice((0, 10, 20, 59.9999))
        )
        topic = _maybe_edge_case(
            random,
            f"meter/sensor/hub_tic_index_tier{random.randint(1, 2)}/state",
            TOPICS,
            0.3,
        )
        payload = _maybe_edge_case(
            random, f"{random.uniform(0, 99):.3f}", PAYLOADS, 0.3
        )
        meter_id = _maybe_edge_case(random, SKEWED_METER_ID, METER_IDS, 0.1)
        row = (
            message_id - 50,
            meter_id,
            topic,
            payload,
            sent_at,
            time_at(random.choice((45, 47, 48, 80))),
        )
        yield from [row] * (2000 if message_id == 0 else random.choice((1, 1, 1, 2)))


def _generate_readings(random: Random):
    keys = {
        (random.choice(METER_IDS), 10 * random.randint(-18, 300), random.randint(1, 2))
        for _ in range(2500)
    }
    keys |= {(SKEWED_METER_ID, 46 * 60 + tick / 1000, 1) for tick in range(9000)}
    for meter_id, minute, tier in sorted(keys):
        stored_at = time_at(
            minute // 60, random.choice((-5, 65, 65, 65, 185, 185.0001, 2000))
        )
        colour = _maybe_edge_case(random, "blue", ("BLUE",))
        value = _random_number(random, minute / 60, minute / 60 + 2)
        yield meter_id, time_at(0, minute), colour, TIERS[tier - 1][
            2
        ], tier, value, stored_at


def _generate_gold_rows(random: Random):
    def household_kwh(hour: int) -> float:
        return 1 + math.sin(hour * math.pi / 12) ** 3 + random.gauss(0, 0.2)

    all_hours = range(-1100, 3)
    load_profiles = {
        -7: (all_hours, lambda hour: 0.0),
        0: (all_hours, lambda hour: 2.5),
        1: (all_hours, household_kwh),
        2: (all_hours, lambda hour: household_kwh(hour) * (2 if hour > -504 else 1)),
        3: (all_hours, lambda hour: hour % 24 / 8),
        4: ((-1,), household_kwh),
        5: ((-504, -1), lambda hour: 4000.0 if hour == -1 else 0.5),
        6: (range(-1100, -505), household_kwh),
        7: (range(-700, -130), household_kwh),
        8: (
            (
                *range(-1100, -900),
                *range(-560, -520),
                *range(-470, -120),
                *range(-60, 0),
            ),
            household_kwh,
        ),
        9: (all_hours, lambda hour: float(random.randint(0, 2))),
        10: (
            (*range(-900, -600), *range(-40, 0)),
            lambda hour: household_kwh(hour) + 5 * (hour > -504),
        ),
        2**62: (all_hours, lambda hour: household_kwh(hour) + hour / 200 + 6),
    }
    # Boundary cases: series just below and exactly at each length threshold.
    load_profiles |= {
        11 + i: (range(-n, 0), household_kwh)
        for i, n in enumerate((24, 25, 26, 74, 75, 98, 99, 108, 141, 142))
    }
    for meter_id, (hours, kwh_at) in load_profiles.items():
        is_dirty = meter_id in (1, 2, 7, 8, 2**62)
        for hour in hours:
            row = (
                meter_id,
                time_at(hour),
                "blue",
                "peak",
                2,
                round(kwh_at(hour), 3),
                _random_number(random),
            )
            yield from [row] * (
                _maybe_edge_case(random, 1, (0, 0, 0, 2), 0.25) if is_dirty else 1
            )
            if is_dirty and random.random() < 0.1:
                labels = random.choice(
                    (("BLUE", "peak", 2), ("blue", "peak", 2), ("red", "rare", 9))
                )
                yield meter_id, time_at(hour), *labels, random.choice(
                    (*EDGE_CASE_NUMBERS, -9.0, 3000.0)
                ), _random_number(random)
    yield from [
        (SKEWED_METER_ID, time_at(-2), "blue", "off_peak", 1, 0.001, 5.0)
    ] * 4000


def _random_prediction(random: Random, odd=EDGE_CASE_NUMBERS):
    return (
        _random_number(random, odd=odd),
        _random_number(random, 0, 1.2),
        _random_number(random, 1, 3),
        _random_model_label(random),
    )


def _generate_forecasts(random: Random):
    for meter_id, issue_hour in product(
        (0, 1, 2, 3, 6, 7, 9, 99), (-600, *range(-150, 1, 6))
    ):
        if (
            random.random() < 0.4
            and (meter_id != 6 or issue_hour < -500)
            or (meter_id, issue_hour) in ((6, -600), (1, -72))
        ):
            start = issue_hour + random.choice((1, 1, 1, 0, -5, -90))
            for hour in range(start, start + random.choice((72, 72, 80, 3))):
                yield meter_id, time_at(issue_hour), time_at(hour), *_random_prediction(
                    random, EDGE_CASE_NUMBERS[1:]
                )


def _generate_forecast_batch(random: Random):
    for row_id in range(600):
        yield row_id, random.choice((1, 1, 2, 3, 98)), time_at(
            random.randint(-30, 72)
        ), *_random_prediction(random)
    yield 600, 97, time_at(0), 1.0, None, None, None


def _generate_scores(random: Random):
    for meter_id, issue_hour, delay, horizon in product(
        (1, 2, 3), range(-672, -71, 24), (72, 78), (72, 24)
    ):
        if random.random() < 0.6:
            n_points = random.choice((None, 0, -1, 5, 60, 72, 2**31 - 1))
            metrics = [_random_number(random) for _ in range(5)]
            yield meter_id, time_at(issue_hour), time_at(
                issue_hour + delay
            ), horizon, *metrics, n_points, _random_model_label(random)


def _generate_drift_checks(random: Random):
    keys = [
        (meter_id, time_at(hour))
        for meter_id, hour in product((*METER_IDS[3:], 99), range(-120, 1, 6))
    ]
    keys += [(SKEWED_METER_ID, time_at(0, -tick / 10)) for tick in range(8000)]
    for meter_id, checked_at in keys:
        drift_detected = _maybe_edge_case(
            random, True, (False, None), 0.001 if meter_id == SKEWED_METER_ID else 0.5
        )
        yield meter_id, checked_at, _random_number(random, 0, 1), _random_number(
            random, 0, 1
        ), drift_detected, random.choice(("21d", None))


def _generate_runs(random: Random):
    def make_model():
        valid_model = {
            "ar": [random.uniform(-0.3, 0.3) for _ in range(random.randint(0, 3))],
            "ma": [random.uniform(-1, 1) for _ in range(random.randint(0, 1))],
            "seasonal_ar": [
                random.uniform(-0.5, 0.1) for _ in range(random.randint(0, 2))
            ],
            "sigma2": random.choice((0.0, 0.04, 0.5)),
        }
        invalid_fields = (
            {"ar": None},
            {"ar": [0.1] * 4},
            {"ma": [None]},
            {"seasonal_ar": [INF]},
            {"sigma2": -1.0},
        )
        return _maybe_edge_case(
            random,
            valid_model,
            [
                None,
                valid_model | {"sigma2": NAN},
                *(valid_model | field for field in invalid_fields),
            ],
            0.3,
        )

    def make_candidate():
        int_fields = {
            name: _maybe_edge_case(random, random.randint(1, 3), [None])
            for name in ("candidate_idx", "p", "q")
        }
        scores = {
            name: _maybe_edge_case(
                random, float(random.randint(0, 2)), EDGE_CASE_NUMBERS, 0.3
            )
            for name in ("aic", "bic")
        }
        scores |= {
            name: _random_number(random, odd=(None, NAN, INF))
            for name in ("test_mae", "test_rmse", "test_mape")
        }
        status = _maybe_edge_case(random, "success", ("failed", "Success", None), 0.3)
        text_fields = {
            "fit_status": status,
            "error_text": random.choice(("", "", None, " ", "é😀" * 200)),
        }
        return _maybe_edge_case(
            random,
            int_fields
            | scores
            | text_fields
            | {"seasonal_p": random.choice((1, 2, None))},
            [None],
        )

    meter_ids = [
        meter_id for meter_id in METER_IDS for _ in range(random.randint(2, 8))
    ]
    for run_id, meter_id in enumerate(meter_ids):
        phase = _maybe_edge_case(random, "train", ("forecast", "Train", None), 0.3)
        version = random.choice((None, None, 1, 2))
        started_at = time_at(
            random.choice((-400, -168, -100, -72)), random.choice((0, 0, 30))
        )
        candidates = _maybe_edge_case(
            random, [make_candidate() for _ in range(random.randint(0, 6))], [None]
        )
        yield run_id, meter_id, phase, started_at, version, make_model(), candidates
    # Lookback boundary: a valid model is still selected after 19 newer failed runs, but not after 20.
    for meter_id, n_failures in ((98, 19), (99, 20)):
        yield meter_id * 1000, meter_id, "train", time_at(-50), None, {
            "ar": [],
            "ma": [],
            "seasonal_ar": [],
            "sigma2": 1.0,
        }, None
        yield from (
            (meter_id * 1000 + i, meter_id, "train", time_at(-50), None, None, None)
            for i in range(1, n_failures + 1)
        )


def _generate_requests(random: Random):
    for request_id in range(12000):
        is_burst = request_id >= 3000
        logged_at = (
            time_at(-30, random.uniform(0, 59))
            if is_burst
            else time_at(random.randint(-160, 0), random.choice((0, 7)))
        )
        row = (
            request_id,
            logged_at,
            SKEWED_METER_ID if is_burst else random.choice((None, 0, 1, 2, 3, 50)),
            _maybe_edge_case(random, "GET", ("get", "POST")),
            _maybe_edge_case(
                random,
                "/forecast/consumption",
                ("/health", "", "/forecast/consumption/", "/é" * 300),
            ),
            _maybe_edge_case(
                random,
                f"date=2025-02-{14 if is_burst else random.randint(10, 19)}",
                QUERY_STRINGS,
                0.2,
            ),
            random.choice((200, 200, 200, 399, 400, 499, 500, 600)),
            _maybe_edge_case(
                random,
                random.lognormvariate(3, 1),
                (*EDGE_CASE_NUMBERS[1:], 0.125, -0.125, 2.5),
            ),
            random.choice(
                (None, "", f"10.0.{random.randint(0, 30)}.{random.randint(0, 255)}")
            ),
        )
        yield from [row] * random.choice((1, 1, 1, 3))
    yield -1, time_at(-200), None, "GET", "/", "", 500, NAN, None


def _generate_flow_files(random: Random):
    def make_task(depth: int):
        task_type = random.choice(
            ("x.Subflow", "x.Subflow", ".Subflow", "Subflow", "x.subflow", None, 3)
        )
        target = random.choice(
            ("load", "fit", "fit ", "Load", "", "{{ which }}", "{x}", None, 7, ["load"])
        )
        return {
            "type": task_type,
            "flowId": target,
            "then": [[make_task(depth - 1)]] if depth else [],
        }

    for file_id in range(500):
        flow_id = random.choice(("load", "fit", "digest", "😀", "\uffff"))
        document = {
            "id": flow_id,
            "namespace": "metering",
            "tasks": [make_task(random.choice((0, 1, 1, 40)))],
        }
        body = _maybe_edge_case(
            random, json.dumps(document | make_task(0), indent=1), FLOW_BODIES, 0.5
        )
        path = random.choice(("a", "Z", "é", "😀", "\uffff")) + f"/{random.random()}/"
        path += random.choice(
            ("load.json", "07_fit.json", "digest", "fit.old.json", "x_load.json")
        )
        yield file_id, _maybe_edge_case(random, 0, range(1, 120), 0.6), path, body
