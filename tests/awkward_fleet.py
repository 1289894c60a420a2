"""A small fleet covering the data quality issues that inputs may have. All data, including corrupt text, is synthetic."""

import json
import math
from datetime import timedelta

from motecast.measures import (
    DAILY_FILE_LAYOUT,
    GASES,
    MEASURE_LABELS,
    CONCENTRATION_UNIT,
)
from tests.builders import (
    LIMIT_ROWS,
    RUN_DAY,
    RUN_TIME,
    to_history_lines,
    make_daily_rows,
    item,
    make_model_row,
    generate_gas_series,
)

EDGE_CASE_IDS = [
    "a-1",
    "a_1",
    "A-1",
    "a-1 ",
    " a-1",
    "",
    "null",
    "#7",
    "prøve/😀",
    'say "hi", it\'s\\',
    "two\nlines",
    "${x}",
]

TIMESTAMP_STRINGS = [
    " 2024-03-06T00:00:00.000000999Z",
    "2024-03-05T23:59:59.999999999Z\n",
    "\t2024-03-05 12:00:00",
    "2024-03-05T12:00:00.000001",
    "2024-03-06T01:30:00+02:00",
    "2024-03-05T22:30:00.5-05:00",
    "2024-03-04",
    "2024-03-03T10:00:00.12?4Z",
    "2024-03-03 10:00:00.12?4Z",
    "2024-02-28T12:00:00Z",
    "2024-02-28T11:59:59.999999Z",
    "2024-02-30T10:00:00Z",
    "2024-03-06T24:00:00Z",
    "2024-03-06T10:00:60Z",
    "2024-03-06T10:00Z",
    "1969-12-31T23:59:59.5Z",
    "16:42",
    "1709726400",
    "  ",
    "",
    None,
]
VALID_NUMBER_STRINGS = ["7", "-0", "+1.5", " 2.5 ", "1.27E+01", ".5", "5."]
INVALID_NUMBER_STRINGS = ["", " ", "NaN", "inf", "1e999", "7,25", "1f", "0x1p3"]


def _before_run_time(**offset):
    return RUN_TIME - timedelta(**offset)


def _build_raw_readings() -> list[dict]:
    rows = [
        item("times", text, pm25=i, pm10=10) for i, text in enumerate(TIMESTAMP_STRINGS)
    ]
    rows += [
        item("numbers", _before_run_time(hours=1), pm25=1, co=text)
        for text in [*VALID_NUMBER_STRINGS, *INVALID_NUMBER_STRINGS, None]
    ]
    rows += [
        item(device_id, _before_run_time(days=i % 9), pm25=1.005, pm10=1.015, pre=1000)
        for i, device_id in enumerate(EDGE_CASE_IDS)
    ]
    dates = [
        "06:03:2024",
        "2024-03-05",
        "01:01:1970",
        "31:04:2024",
        "6:3:24",
        " 06:03:2024",
        "",
        None,
    ]
    rows += [
        item("clocks", _before_run_time(minutes=i), date=text, pm25=-1, temp=-50)
        for i, text in enumerate(dates)
    ]
    rows += [
        item(
            "busy",
            _before_run_time(seconds=150 * i * (i % 3)),
            pm25=25 * (i % 14),
            pm10=i,
        )
        for i in range(60)
    ] * 2
    rows += [
        item("silent", _before_run_time(days=days), pm25=days)
        for days in (2, 3, 4, 5, 6, 7, 8)
    ]
    rows += [
        item("only-bad-today", "2024-03-06Tnoon", pm25=1),
        item("only-bad-today", _before_run_time(days=1), pm25=1),
    ]
    rows += [
        item("days-13", _before_run_time(hours=2), pm25=30),
        item("days-40", _before_run_time(days=1), pm25=30),
    ]
    rows += [
        {"device_id": "hollow", "received_at": "2024-03-06", "payload": payload}
        for payload in (None, {"m": None})
    ]
    return [*rows, item("unregistered", _before_run_time(hours=3))]


def _build_daily_history() -> list[dict]:
    lengths = (1, 2, 3, 5, 6, 8, 12, 13, 14, 19, 20, 40)
    rows = [
        row
        for n in lengths
        for row in make_daily_rows(f"days-{n}", **generate_gas_series(n, n))
    ]
    gap_series = generate_gas_series(96, 96) | {
        "so2": [None] * 96,
        "nh3": [0.0] * 96,
        "no2": [0.1] * 95 + [None],
    }
    gap_series["pm25"][10:19] = [
        None,
        math.nan,
        math.inf,
        None,
        None,
        None,
        None,
        None,
        9000.0,
    ]
    gap_series["pm10"][-7], gap_series["o3"][-1], gap_series["co"][:80] = (
        None,
        -5.0,
        [2.0] * 80,
    )
    rows += [
        row
        for i, row in enumerate(make_daily_rows("holes", RUN_DAY, **gap_series))
        if i not in (30, 31, 50, 93)
    ][::-1]
    rows += [
        row
        for device_id in EDGE_CASE_IDS
        for row in make_daily_rows(
            device_id, pm25=[600.0, 700.0], sample_count=[None, 0]
        )
    ]
    rows += make_daily_rows(
        "silent", RUN_DAY - timedelta(days=9), pm25=[1.0]
    ) + make_daily_rows("silent", pm25=[2.0], pressure=[0.0])
    rows += (
        make_daily_rows("repeats", pm25=[None])
        + make_daily_rows("repeats", pm25=[5.0])
        + make_daily_rows("stranger", pm25=[1e-7])
    )
    invalid_dates = [
        None,
        "",
        "DATE",
        "31-04-2023",
        "01/03/2024",
        "2024-03-01",
        " 01-03-2024",
        "01-03-2024\n",
    ]
    invalid_rows = [
        {"device_id": device_id, "date_text": text}
        for device_id in ("repeats", "undated")
        for text in invalid_dates
    ]
    return to_history_lines(rows) + [
        row | {"line_no": -i} for i, row in enumerate(invalid_rows)
    ]


def _build_export_lines() -> list[dict]:
    def make_line(
        device_id={"S": "a-1"},
        received_at={"S": " 2024-02-20T10:00:00.123456789Z"},
        **attributes,
    ) -> str:
        return json.dumps(
            {
                "payload": {"M": attributes},
                "received_at": received_at,
                "device_id": device_id,
            }
        )

    valid_line = make_line(pm25={"N": "12.5"}, temp={"N": "-3"})
    lines = [
        valid_line,
        valid_line,
        f"  {valid_line} ",
        valid_line[:-1],
        valid_line + "}",
        valid_line + valid_line,
        f"{valid_line},1]",
        f"[{valid_line}]",
    ]
    lines += [
        None,
        "",
        " \t",
        "Items of the week",
        "null",
        "7",
        '"text"',
        "{}",
        make_line(device_id={"S": ""}),
    ]
    lines += [
        make_line(device_id="a-1"),
        make_line(device_id={"s": "a-1"}),
        make_line(received_at={"S": ""}),
        make_line(received_at={"S": "soon"}),
    ]
    lines += [
        make_line(pm25={"N": "ERR"}),
        make_line(pm25={"S": "12"}, co={"NULL": True}, o3={"N": None}, no2=5, so2=[1]),
    ]
    lines += [
        make_line(
            PM25={"N": "9"},
            gps={"M": {"pm25": {"N": "bad"}}},
            **{"pm2.5": {"N": "1", "S": "x" * 30_000}},
        )
    ]
    payloads = [{"M": "{}"}, {"M": None}, {"L": []}, 1]
    lines += [
        json.dumps({"device_id": {"S": "b"}, "payload": payload})
        for payload in payloads
    ]
    return [
        {"file_path": f"dump-{i % 3}", "line_no": i + 1, "line_text": line}
        for i, line in enumerate(lines)
    ]


def _build_history_files() -> list[dict]:
    header = ",".join(DAILY_FILE_LAYOUT.values())
    bodies = [
        (
            "no-days",
            f"{header}\n01-01-2024,1,2,3,4,5,6,7,8,9,10,11,12.5\n\n01-01-2024,9\n02-01-2024,900",
        ),
        (
            "no-days",
            '\ufeffNote,DATE,PM2.5,PM2.5,co\r\n"a, ""b""",02-01-2024,"6.00E-05",7,8,9\r\n,03-01-2024, 4 \r\n',
        ),
        ("no-days", "DATE,PM2.5\nyesterday,1\n"),
        (
            "days-2",
            "DATE,PM10,timestamp\n01-01-2020,NaN,2024-03-05\n02-01-2020,1f,2023-05-05\n03-01-2020,3,\n",
        ),
        ("archived-only", "PM2.5,DATE\n1,01-01-2024\n"),
        ("hollow", None),
        ("hollow", ""),
        ("hollow", header),
        ("hollow", "\nDATE,,é\n"),
    ]
    return [
        {
            "file_path": f"archive/{i}.csv",
            "device_id": device_id,
            "modified_at": _before_run_time(days=3),
            "body": body,
        }
        for i, (device_id, body) in enumerate(bodies)
    ]


def _build_forecast_rows() -> list[dict]:
    def make_file_rows(
        device_id: str, days_ago: int, dates: list, **overrides
    ) -> list[dict]:
        values = {
            f"forecasted_{gas}": 20.0 + i for i, gas in enumerate(GASES)
        } | overrides
        values |= {
            "device_id": device_id,
            "written_at": _before_run_time(days=days_ago),
        }
        return [
            values | {"line_no": 50_000 * i, "date_text": text}
            for i, text in enumerate(dates)
        ]

    edge_case_dates = [None, "5 March", "2024-03-05", "2024-03-05"]
    extreme_values = {
        "forecasted_pm25": 500.0,
        "forecasted_pm10": -1.0,
        "forecasted_no2": 2e3,
    }
    rows = make_file_rows("days-40", 5, [f"2024-03-0{day}" for day in (2, 3, 4, 5)]) * 2
    rows += make_file_rows(
        "days-40", -1, edge_case_dates, forecasted_so2=None, forecasted_co=math.nan
    )
    rows += make_file_rows("holes", 4, ["2024-03-04", "2024-03-05"], **extreme_values)
    return rows + [
        row
        for device_id in EDGE_CASE_IDS
        for row in make_file_rows(device_id, 1, ["2024-03-05"], forecasted_o3=math.inf)
    ]


def _build_station_documents() -> list[dict]:
    gases = {
        MEASURE_LABELS[gas]: {"values": [1.5, None], "unit": CONCENTRATION_UNIT}
        for gas in GASES
    }
    complete_doc = {
        "device_id": "a-1",
        "station_name": "Quay",
        "updated_at": "2024-03-05T10:00:00.5",
        "forecast_days": 2,
    }
    complete_doc |= {"gases": gases, "dates": ["2024-03-06", "2024-03-07"]}
    ragged_doc = {
        "gases": {
            "pm2.5": {"values": [1, 2, 3]},
            "Ω": {"unit": "ppb"},
            "CO": {"values": []},
        },
        "dates": [None],
    }
    bodies = [
        json.dumps(complete_doc),
        json.dumps(complete_doc, indent=2),
        json.dumps(complete_doc)[:-1],
        json.dumps(complete_doc) + "x",
    ]
    bodies += [
        json.dumps(ragged_doc),
        '{"forecast_days": 0}',
        '{"gases": null, "device_id": null}',
        "[]",
        "",
        None,
    ]
    rows = [
        {"device_id": device_id, "body": body}
        for device_id, body in zip(EDGE_CASE_IDS, bodies)
    ]
    return [
        row | {"modified_at": _before_run_time(hours=5)}
        for row in [*rows, {"device_id": "no-days", "body": "{}"}]
    ]


def _build_training_log() -> list[dict]:
    entries = {
        "days-40": [
            "2024-03-02T12:00:00.000001\n",
            "2024-01-01T00:00:00",
            "never",
            None,
        ],
        "days-20": ["2024-03-06T12:00:01", "2024-03-06T12:00:01"],
        "days-19": ["2024-03-05T08:00:00"],
        "days-14": ["2024-03-02T12:00:00"],
        "holes": ["2024-03-05T00:00:00"],
        "busy": ["", "12:00"],
    }
    return [
        {"device_id": device_id, "trained_at": text}
        for device_id, timestamps in entries.items()
        for text in timestamps
    ]


def _build_saved_models() -> list[dict]:
    return [
        make_model_row("days-40", "pm25", 13),
        make_model_row("days-40", "pm10", 1),
        make_model_row("days-40", "o3", 31),
        make_model_row("days-40", "co", 5, bias=None),
        make_model_row("days-40", "no2", 2, mean3_weights=[0.1, math.nan]),
        make_model_row("days-40", "so2", 2, mean7_weights=[0.1, None]),
        make_model_row("days-40", "nh3", 2, mean7_weights=[0.1]),
        make_model_row("days-40", "aqi", 4),
        make_model_row("days-20", "pm25", 19),
        make_model_row("days-20", "pm10", 20),
        make_model_row("days-20", "o3", 0),
        make_model_row("days-20", "co", 3, value_weights=None),
        make_model_row("days-20", "no2", 3, value_weights=[50.0, -80.0, 90.0]),
        make_model_row("days-19", "pm25", 4),
        make_model_row("stranger", "pm25", 4),
        *[make_model_row("holes", gas, 30) for gas in GASES],
    ]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    raw_readings = _build_raw_readings()
    history = _build_daily_history()
    registered_ids = {row["device_id"] for row in raw_readings + history} - {
        "unregistered",
        "stranger",
    } | {"no-days"}
    station_names = [None, "", 'Quay, "north" ø']
    limits = [row for row in LIMIT_ROWS if row["measure"] not in ("co", "humidity")]
    return {
        "raw_readings": raw_readings,
        "export_lines": _build_export_lines(),
        "devices": [
            {"device_id": device_id, "station_name": station_names[i % 3]}
            for i, device_id in enumerate(sorted(registered_ids))
        ],
        "measure_limits": [
            *limits,
            {"measure": "PM25", "label": "unknown", "lo": 5, "hi": 6},
        ],
        "daily_history": history,
        "history_files": _build_history_files(),
        "forecast_rows": _build_forecast_rows(),
        "station_documents": _build_station_documents(),
        "training_log": _build_training_log(),
        "saved_models": _build_saved_models(),
    }
