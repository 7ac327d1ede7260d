"""Small tables of edge-case rows. All data here, including the corrupted text, is synthetic."""

import json
import math
import random

import numpy as np

from tests.support import time_at
from wayside.schemas import INCIDENT_TYPES, PRIORITIES, ROAD_TYPES, TRIP_STATUSES


def make_traffic_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, orphaned foreign keys, boundary timestamps and hot keys holding a third of the rows."""
    rng = random.Random(1)

    def choice_or_null(*choices):
        return None if rng.random() < 0.12 else rng.choice(choices)

    def skewed_key(prefix: str, count: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(count)}"

    def random_ts():
        return time_at(
            minutes=5 * rng.randrange(-50, 50),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )

    coordinate_columns = ("from_lat", "from_lon", "to_lat", "to_lon")
    reading_keys = sorted({(skewed_key("S", 16), random_ts()) for _ in range(1500)})
    return {
        "roads": [
            {
                "segment_id": f"S{i}",
                "road_type": choice_or_null(*ROAD_TYPES),
                "municipality": choice_or_null(
                    "Aa", "aa", "Aa ", "", "Éa", "Zb", "𝒵long-name"
                ),
                "province": choice_or_null("North", "South"),
                **{
                    column: choice_or_null("-26.000001", "-26.000002", "27.5")
                    for column in coordinate_columns
                },
            }
            for i in (*range(13), 17, 18)
        ],
        "historical_speeds": [
            {
                "segment_id": segment,
                "timestamp": ts,
                "avg_speed_kph": (
                    None
                    if segment == "S3"
                    else choice_or_null(-1, 0, 12.3, 60, 87.5, 999.9)
                ),
                "pct_freeflow": choice_or_null(0.1, 0.25, 0.3, 0.499, 0.5),
                "vehicle_count": (
                    None
                    if segment in ("S4", "S15")
                    else choice_or_null(0, 7, 2**31 - 1)
                ),
            }
            for segment, ts in reading_keys
        ],
        "incidents": [
            {
                "incident_id": f"I{i}",
                "timestamp": choice_or_null(random_ts()),
                "type": choice_or_null(*INCIDENT_TYPES, "Accident"),
                "severity": choice_or_null(0, 1, 3, 5, 9),
                "affected_segment_id": choice_or_null(
                    skewed_key("S", 20), skewed_key("S", 20), "s1"
                ),
            }
            for i in range(150)
        ]
        + [{"incident_id": "INC-20250301000000-1000"}],
        "weather": [
            {
                "station_id": f"W{i}",
                "timestamp": random_ts(),
                "precip_mm_h": choice_or_null(0, 0, 0.01, 4.5, -1),
                "nearest_segment_id": choice_or_null(skewed_key("S", 20)),
            }
            for i in range(150)
        ],
        "truck_profiles": [
            {
                "truck_id": f"T{i}",
                "max_weight_tons": choice_or_null(3.5, 12, 26.25),
                "hazmat": choice_or_null(0, 1, 1, 2),
            }
            for i in range(8)
        ],
        "deliveries": [
            {
                "delivery_id": f"D{i}",
                "truck_id": choice_or_null(skewed_key("T", 10)),
                "scheduled_arrival_utc": choice_or_null(random_ts()),
                "origin_name": choice_or_null("Dépôt", ""),
                "priority": choice_or_null(*PRIORITIES),
                "commodity": choice_or_null("ore", "Ore", "ore ", ""),
                "per_km_cost_rand": choice_or_null(0, 0.3, 0.6, 0.9, 2.1, 5.7, 6),
                "per_hour_cost_rand": choice_or_null(0, 199.99, 350),
            }
            for i in range(60)
        ],
        "assignments": [
            {
                "assignment_id": f"A{i}",
                "delivery_id": choice_or_null(skewed_key("D", 70)),
                "planned_departure_utc": choice_or_null(
                    random_ts(), random_ts(), time_at(days=-30_000)
                ),
                "planned_arrival_utc": choice_or_null(
                    random_ts(), random_ts(), time_at(days=400)
                ),
                "planned_distance_km": choice_or_null(0, 12.5, 80.1, 333.3),
                "planned_duration_min": choice_or_null(0, 17, 95, 240),
                "route_segments": choice_or_null(
                    [
                        choice_or_null(skewed_key("S", 20))
                        for _ in range(rng.randrange(7))
                    ]
                ),
                "status": choice_or_null(*TRIP_STATUSES),
            }
            for i in range(300)
        ],
    }


def api_polls() -> list[dict]:
    """Build API polls with valid, empty and malformed bodies, for one high-volume and two low-volume endpoints."""

    def make_body(sol_data) -> str:
        return json.dumps(
            {
                "sol_keys": ["7", "8", "7"],
                "7": sol_data,
                "9": {"AT": {"av": "unlisted"}},
            }
        )

    north = {"compass_point": "N", "compass_degrees": 0.0}
    valid = [
        make_body(
            {
                "AT": {"av": -60.5, "mn": "-95", "mx": None, "ct": "x"},
                "HWS": 5,
                "PRE": '{"av": 1}',
                "at": {"av": 1},
            }
        ),
        make_body(
            {
                "Season": " Fall",
                "Northern_season": "",
                "WD": None,
                "PRE": {"AV": "x", "mx": 1e-7},
            }
        ),
        make_body(
            {
                "WD": {
                    "9": north | {"ct": 1},
                    "10": north | {"ct": 2},
                    "1": north | {"ct": "0"},
                    "2": north,
                }
            }
        ),
        make_body(
            {"WD": {"0": {"compass_point": None, "ct": 3}, "most_common": "anything"}}
        ),
        make_body({"WD": {"0": north | {"ct": 4}, "1": north | {"ct": 5}}}).replace(
            "0.0", "22.50", 1
        ),
    ]
    empty = ["{}", '{"sol_keys": null}', ' {"sol_keys": []} ']
    malformed = [
        *(
            None,
            "",
            "[]",
            "null",
            "<html>",
            valid[0][:-9],
            valid[0] + " {}",
            valid[0].replace('"', "'"),
        ),
        *(
            '{"sol_keys": "7"}',
            '{"sol_keys": [7]}',
            '{"sol_keys": ["7", null]}',
            '{"sol_keys": {}}',
        ),
        *map(
            make_body,
            [
                None,
                "{}",
                {"WD": []},
                {"WD": {"0": None}},
                {"WD": {"0": {"ct": "many"}}},
            ],
        ),
        *(make_body({"AT": {"av": value}}) for value in ("n/a", True, [1], "1d")),
    ]
    rng = random.Random(3)
    responses = [(200, 0.25, body) for body in (valid + empty + malformed) * 2]
    responses += [(500, 1.5, valid[0]), (429, None, None), (None, 15.0, valid[1])] * 3
    rng.shuffle(responses)
    rows = [
        ("busy", time_at(minutes=17 * i, microseconds=5), *response)
        for i, response in enumerate(responses)
    ]
    rows += [
        ("silent", time_at(), None, None, None),
        ("unmeasured", time_at(), 200, None, valid[2]),
        *rows[::3],
    ]
    rng.shuffle(rows)
    return [
        dict(zip(("target", "ts", "http_status", "duration_s", "body"), row))
        for row in rows
    ]


def landing_files() -> list[dict]:
    """Build feed, event and mesh files with recoverable and fatal data quality issues. Only drop 0 is valid."""
    long_text = '"' + 'a ""b"",\n' * 5000 + '"'
    valid_files = {
        "roads.csv": '"city",name,seg_id,length,lanes,name\r\n"",x,N1, 1.25 ,+2,x\r\nNA,x,N1,,,x\r\nb\\,x,S0,,"",x',
        "truck_profiles.csv": 'any header\n"",-0.005,,"", 7 \nT0,1,1,1,1\nT9 ,9999.994,1,1,1\n',
        "deliveries.csv": 'h\nD100,T77,"",2025-03-01 02:00:00+02:00,"a,b",,,"",,,,ore,0.125,\n',
        "assignments.csv": "h\n"
        + "".join(
            f'A10{i}0,"",,,,,{route},,""\n'
            for i, route in enumerate(
                [
                    '"a, b c ,\t,a"',
                    "a;b",
                    " ",
                    "",
                    '" [""a"", null, 1, true] "',
                    "[ ]",
                    "[a",
                    '"\u00a0a\u00a0,\nb"',
                ]
            )
        ),
        "historical_speeds.csv": "h\n"
        "N1,2025-03-09T02:30:00.5Z,1,,,,first\nN1,2025-03-09 04:30:00.50+02:00,2,,,,\n"
        'N1,2025-03-09 02:30:00,3,,,,""\n',
        "incidents.csv": f'h\nI900,,,,,,,"two\r\nlines",\nI901,,hazard,,,,,{long_text},\nI0,,,,,,,"""",\n',
        "weather.csv": "",
        "WEATHER.CSV": "stray\nfile",
        "roads.csv.bak": "stray\nfile",
    }
    invalid_files = [
        ("roads.csv", "segment,seg_id\n"),
        ("roads.csv", "road,lanes,road_type\nR,2.0,Motorway\n"),
        ("roads.csv", "segment\nN2,extra\n"),
        ("truck_profiles.csv", "h\nT20,9999.995,x, ,2147483648\n,1,1,1,1\n"),
        ("truck_profiles.csv", "h\nT21,1,1,1,1\n\n"),
        ("truck_profiles.csv", 'h\nT22,bad,1,1,1\n"T23"x,1,1,1,1\n'),
        ("deliveries.csv", 'h\nD101,,2025-02-30T00:00:00,2025-03-01,,,,,,,"",,,\n'),
        (
            "assignments.csv",
            "h\nA1,,,,,,['a'],,\nA2,,,,,,{},planned ,\nA3,,,,,,[1] [2],,\nA4,,,,,,[1]],,\n",
        ),
        ("historical_speeds.csv", 'h\nN1,"",,,,,\nN1,,,,,,\n'),
        ("incidents.csv", 'h\nI902,,,,,,,,"cut off\nI903,,,,,,,,\n'),
        ("weather.csv", 'h\nW900,2025-03-01T00:00:00Z,"",,,,,,hail,\n'),
    ]
    files = [(0, name, content) for name, content in valid_files.items()]
    for drop_id, (name, content) in enumerate(invalid_files, 1):
        valid_name = "deliveries.csv" if name == "weather.csv" else "weather.csv"
        valid_content = (
            "h"
            if name == "weather.csv"
            else f"h\nW901,2025-03-01T00:00:00Z,{drop_id},,,,,,rain,"
        )
        files += [(drop_id, name, content), (drop_id, valid_name, valid_content)]
    files += [
        (20, f"{i}.jsonl", content) for i, content in enumerate(make_event_batches())
    ]
    files += [(20, name, content) for name, content in make_obj_files().items()]
    return [
        dict(zip(("file_id", "drop_id", "file_name", "content"), (i, *file)))
        for i, file in enumerate(files)
    ]


def make_event_batches() -> list[str]:
    def make_event(**overrides) -> str:
        defaults = {
            "ts": "2025-03-01T00:00:00Z",
            "segment_id": "S1",
            "type": "hazard",
            "severity": 2,
            "suffix": 1234,
        }
        return json.dumps(defaults | overrides)

    first_batch = (
        "\n".join(
            [
                make_event(source="first"),
                "",
                make_event(source="second"),
                make_event(suffix=1000),
                make_event()[:30],
            ]
        )
        + "\n"
    )
    invalid = [
        {"suffix": 999},
        {"suffix": "1234"},
        {"suffix": 1234.5},
        {"type": "Hazard"},
        {"segment_id": "s1"},
    ]
    invalid += [{"ts": None}, {"ts": "2025-03-01"}, {"ts": 1740787200}]
    valid = [
        {"ts": "2025-03-01T02:00:00.9+02:00", "source": "same second"},
        {"ts": "2024-03-10 02:30:00", "severity": "3", "segment_id": "S2"},
        *(
            {"suffix": 9999 - i, "segment_id": f"S{i}", "severity": None}
            for i in range(13)
        ),
    ]
    second_batch_lines = [
        *(make_event(**overrides) for overrides in invalid + valid),
        "[]",
        make_event(suffix=7777) + " trailing",
    ]
    return [first_batch, "\r\n".join(second_batch_lines), "", first_batch]


def make_obj_files() -> dict[str, str]:
    vertices = "v 0 0 0\nv 1 0 0\nv 0 1 0\n"
    return {
        "a b+c%.obj.obj": "# f 9 9 9\r\nf\t1/1 2//1  3/1/1 \r\nvt 0 0\r\n  v 1e-1 -2. +.5 0.6 red\r\n\r\n"
        + vertices,
        "cloud.obj": "v 1 2 3",
        "empty.obj": "",
        "bare.obj": "g body\nvn 0 0 1\n",
        "short.obj": vertices + "v\n",
        "endless.obj": vertices + "v 1e999 0 0\n",
        "comma.obj": vertices + "v 0,5 1 1\n",
        "quad.obj": vertices + "f 1 2 3 1\n",
        "fraction.obj": vertices + "f 1 2 3.0\n",
        "zero.obj": vertices + "f 0 1 2\n",
        "beyond.obj": vertices + "f 1 2 4\n",
    }


def make_model_rows(
    name: str, positions, faces=(), id_step: int = 1, **attributes
) -> tuple[list[dict], list[dict]]:
    """Build the vertex and triangle rows for one model. A large `id_step` spreads its ids across many blocks."""
    vertices = [
        {
            "model_id": name,
            "vertex_id": index * id_step,
            **dict(zip("xyz", map(float, position))),
        }
        | {column: values[index] for column, values in attributes.items()}
        for index, position in enumerate(positions)
    ]
    triangles = [
        {
            "model_id": name,
            "triangle_id": index * id_step,
            "v0": a * id_step,
            "v1": b * id_step,
            "v2": c * id_step,
        }
        for index, (a, b, c) in enumerate(faces)
    ]
    return vertices, triangles


def make_mesh_tables(*models: tuple[list[dict], list[dict]]) -> dict[str, list[dict]]:
    return {
        "mesh_vertices": [row for vertices, _ in models for row in vertices],
        "mesh_triangles": [row for _, triangles in models for row in triangles],
    }


def make_grid_mesh(
    columns: int, rows: int
) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """Build a flat, triangulated unit square with `columns` by `rows` vertices."""
    positions = np.array(
        [
            (x / (columns - 1), y / (rows - 1), 0.0)
            for y in range(rows)
            for x in range(columns)
        ]
    )
    cells = [y * columns + x for y in range(rows - 1) for x in range(columns - 1)]
    return positions, [
        face
        for a in cells
        for face in ((a, a + 1, a + columns + 1), (a, a + columns + 1, a + columns))
    ]


def make_sphere_points(count: int, seed: int = 0) -> np.ndarray:
    directions = np.random.default_rng(seed).normal(size=(count, 3))
    return directions / np.linalg.norm(directions, axis=1, keepdims=True)


def make_meshes() -> dict[str, list[dict]]:
    """Build a design mesh and its defective scan, a triangle fan, and models that are flat, tiny or have no vertices."""
    rng = np.random.default_rng(4)
    flat_grid, faces = make_grid_mesh(9, 9)
    noisy_grid = flat_grid + rng.normal(scale=0.02, size=flat_grid.shape)
    scan = np.vstack(
        [
            noisy_grid * 1.1 - 0.05,
            noisy_grid[[30, 31, 40]] * 1.1 - 0.05,
            [[0.5, 0.5, 0.01], [9, 9, 9]],
        ]
    )
    bad_faces = [
        (81, 82, 83),
        (31, 40, 30),
        (30, 40, 31),
        (30, 30, 31),
        (5, 5, 5),
        (1, 2, 999),
        (40, 41, 84),
        (30, 81, 39),
    ]
    densities = [
        *rng.integers(0, 40, size=len(scan) - 4).astype(float),
        20.0,
        20.0,
        math.nan,
        None,
    ]
    densities[10], densities[70] = math.inf, None
    outer_vertices = [(math.cos(i / 7), math.sin(i / 7), i / 100) for i in range(40)]
    fan_faces = [(0, i, i + 1) for i in range(1, 40)] + [
        (0, 1, i) for i in range(3, 30)
    ]
    grey = dict.fromkeys("rgb", [0.5] * 3)
    return make_mesh_tables(
        make_model_rows(
            "part",
            noisy_grid,
            faces,
            r=[0.5] * 81,
            g=[0.25] * 81,
            b=[*[1.0] * 80, None],
        ),
        make_model_rows(
            "part-scan", scan, faces + bad_faces, id_step=9000, density=densities
        ),
        make_model_rows("fan", [(0, 0, 1), *outer_vertices], fan_faces),
        make_model_rows("flat", flat_grid + [0, 0, 0.1], faces, density=[7.0] * 81),
        make_model_rows(
            "signed zero", [(0.0, 1, 1), (-0.0, 1, 1), (0.0, 2, 1)], [(0, 1, 2)], **grey
        ),
        make_model_rows("point", [(1, 2, 3)]),
        make_model_rows("no vertices", [], [(0, 1, 2)]),
    )
