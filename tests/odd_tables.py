"""Small edge-case tables. All values, including the malformed text, are synthetic test data."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cardsift.schema import COMPONENTS, EXTERNAL_NAMES, INPUTS

BASE_TIMESTAMP = datetime(2025, 3, 4, 23, 40, tzinfo=UTC)
HEADER = list(EXTERNAL_NAMES.values())
NULL_AND_NON_FINITE = (None, math.nan, math.inf, -math.inf)

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_COLUMN_TYPES = {
    **dict.fromkeys((*INPUTS, "latency_s", "probability", "threshold"), pa.float64()),
    **dict.fromkeys(("fraud", "status_code", "n_scored", "n_flagged"), pa.int32()),
    **dict.fromkeys(("ts", "logged_at", "received_at"), _TIMESTAMP_TYPE),
}


def to_table(rows: list[dict]) -> pa.Table:
    return pa.table(
        {
            name: pa.array([row[name] for row in rows], _COLUMN_TYPES.get(name))
            for name in rows[0]
        }
    )


def inputs(rng: random.Random, fraud: int = 0) -> dict[str, float]:
    """Generate the inputs of a valid transaction, shifting v4 and v14 for fraud."""
    values = {name: round(rng.gauss(0, 1), 4) for name in COMPONENTS}
    values["v4"] += 3 * fraud
    values["v14"] -= 3 * fraud
    amount = rng.choice([0.0, 1.0, 1.0, 9.99, round(rng.lognormvariate(3, 1.5), 2)])
    return {"time_s": float(rng.randrange(3 * 86400)), **values, "amount": amount}


def transactions(rng: random.Random, n_rows: int, labelled: bool) -> list[dict]:
    rows = []
    for index in range(n_rows):
        row = inputs(rng, fraud := int(index % 5 == 0))
        row |= {
            "v2": 0.1,
            "v3": -2 * row["v1"],
            "v5": float(index % 11),
            "v6": 1e6 + row["v6"],
        }
        row["merchant_id"] = rng.choice([None, 7, 7, 2**53 + rng.randrange(40)])
        row["channel"] = rng.choice(
            [None, "store", "online", "online" if labelled else "phone"]
        )
        row["card_type"] = rng.choice(
            [None, "", "debit", "Debit", "debit ", "é`.'\\${x}", "𝒳", "ｘ"]
        )
        rows.append(row | ({"fraud": fraud} if labelled else {}))
    for index, missing in enumerate(NULL_AND_NON_FINITE * 4):
        rows[index][rng.choice(INPUTS)] = missing
    edge_cases = [
        dict.fromkeys(INPUTS),
        dict.fromkeys(INPUTS[2:], math.nan),
        {"time_s": -1.0, "amount": -0.5},
        {"time_s": -0.0, "amount": -0.0},
        {"time_s": 86400.0, "amount": -1.0},
        {"time_s": math.inf, "amount": -math.inf},
        {"time_s": 1e12, "v7": 1e5},
    ]
    for row, edge_case in zip(rows[20:], edge_cases):
        row |= edge_case
    rows += [rows[30] | {"v9": missing} for missing in NULL_AND_NON_FINITE] + [
        rows[31] | {"v9": z} for z in (0.0, -0.0)
    ]
    if labelled:
        rows += [rows[32] | {"fraud": label} for label in (None, 2, -1, 1)]
    rows += [dict(rows[35]) for _ in range(len(rows) // 2)]
    rng.shuffle(rows)
    return [{"txn_id": 7 * index - 50, **row} for index, row in enumerate(rows)]


def csv_line(values: dict, columns: list[str] = HEADER, **replaced: str) -> str:
    fields = {
        EXTERNAL_NAMES[name]: repr(value) for name, value in values.items()
    } | replaced
    return ",".join(fields.get(column, "x") for column in columns)


_MISSING_MARKERS = ("", "NA", "NaN", "null")
_INVALID_NUMBERS = (
    "NULL",
    "nan",
    "N A",
    "inf",
    "Infinity",
    "1e999",
    "-1e999",
    "1d",
    "0x1p3",
    "$5",
)
_NUMBER_FORMAT_CASES = (
    " 1.5 ",
    "\t5",
    "1\r",
    "+.5",
    "5.",
    "1E-3",
    ".",
    "1 2",
    "١٢",
    "-0.0",
    "-3",
)
_QUOTING_CASES = ('"2.5"', '" 3 "', ' "4"', '"1,5"', '1"', '"1')
_EDGE_CASE_FIELDS = (
    *_MISSING_MARKERS,
    *_INVALID_NUMBERS,
    *_NUMBER_FORMAT_CASES,
    *_QUOTING_CASES,
)


def make_export_files(rng: random.Random) -> list[list[str | None]]:
    header = ",".join(f'"{name}"' for name in (*HEADER, "Class"))
    valid = [
        csv_line(inputs(rng, n % 4 == 0)) + f',"{int(n % 4 == 0)}"' for n in range(80)
    ]
    amount_cases = [
        csv_line(inputs(rng), Amount=field) + ",0" for field in _EDGE_CASE_FIELDS
    ]
    label_cases = [
        f"{csv_line(inputs(rng))},{x}"
        for x in ("", "NA", "2", "0.0", "1e0", "-0", "yes", "0.5")
    ]
    format_cases = [
        None,
        "",
        " \t\r",
        valid[0] + "\r",
        valid[0] + "\r\r",
        valid[1] + ",1",
        valid[2][:90],
        header,
    ]
    format_cases += ["," * 30, "#" + valid[3]]
    return [
        ["\N{BYTE ORDER MARK}" + header + "\r", *valid[:50], *amount_cases],
        [header],
        [None, *label_cases, *format_cases, *valid[45:]],
    ]


def make_upload_files(rng: random.Random) -> list[list[str | None]]:
    extended_header = ["note", *reversed(HEADER), "V1", "row", "ref", "blank"]
    notes = (
        '"a, b"',
        '"say ""hi"""',
        '""',
        'a"b',
        '"open',
        '"a"b',
        "naïve",
        '"' + 'x,""' * 9000 + '"',
    )

    def make_extended_line(note: str, row: str = "1", ref: str = "2") -> str:
        return (
            csv_line(inputs(rng), extended_header[:-4], note=note)
            + f",ignored,{row},{ref}, NA "
        )

    valid = [csv_line(inputs(rng, n % 2)) for n in range(6)]
    return [
        [
            ",".join(HEADER),
            *valid,
            *(csv_line(inputs(rng), Amount=field) for field in _EDGE_CASE_FIELDS),
        ],
        [
            '\N{BYTE ORDER MARK}"' + '","'.join(extended_header) + '"\r',
            *map(make_extended_line, notes),
            make_extended_line("", "-2147483648", "+2147483648") + "\r",
            *(None, " ", "short"),
        ],
        [",".join(HEADER).replace("Amount", "amount"), valid[0]],
        [",".join(HEADER)],
        [None, valid[0]],
        ['"Time,V1', valid[0]],
        ["big,,mixed", "9223372036854775808,1,1", "1,,x"],
    ]


def make_log_entry(offset_s: int, status_code: int = 200, **fields) -> dict:
    """Build a single-record request entry at BASE_TIMESTAMP + offset_s, with no logging delay."""
    ts = BASE_TIMESTAMP + timedelta(seconds=offset_s)
    entry = {"request_id": offset_s, "ts": ts, "logged_at": ts, "endpoint": "/predict"}
    outcome = {
        "status_code": status_code,
        "latency_s": 0.01,
        "n_scored": 1,
        "n_flagged": 0,
    }
    return entry | outcome | fields


def make_line_rows(files: list[list[str | None]]) -> list[dict]:
    lines = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, file in enumerate(files, start=1)
        for line_no, text in enumerate(file, start=1)
    ]
    headerless_line = {"file_id": 99, "line_no": 2, "line_text": files[0][1]}
    return [
        {"line_id": line_id, **line}
        for line_id, line in enumerate([*lines, headerless_line])
    ]


def score_requests(rng: random.Random) -> list[dict]:
    def make_record(extra: str = "") -> str:
        values = inputs(rng, rng.randrange(2))
        document = json.dumps({EXTERNAL_NAMES[name]: values[name] for name in INPUTS})
        return document[:-1] + extra + "}"

    def make_batch(*items: str) -> str:
        return '{"transactions": [' + ", ".join(items) + "]}"

    other_types = ("null", "true", "[1]", '{"a": 1}')
    strings = (
        '""',
        '"x"',
        '"1.5"',
        '" 1.5"',
        '"+1"',
        '"01"',
        '"NaN"',
        '"1e2"',
        r'"\u0031"',
    )
    numbers = ("1e999", "-1", "-0.0", "12345678901234567890123")
    invalid_json = ("NaN", "Infinity", "01", "1.", "'1'")
    amounts = (*other_types, *strings, *numbers, *invalid_json)
    singles = [make_record(f', "Amount": {amount}') for amount in amounts]
    singles += [
        make_record(
            ', "amount": -1, "seal": [1], "corrupt": 1, "transactions": 5, "x": {"V1": null}'
        )
    ]
    singles += [
        f" \n{make_record()}\t",
        make_record() + " x",
        make_record() + make_record(),
        f"{make_record()}, {make_record()}",
    ]
    singles += [
        make_record() + "]}",
        make_record(","),
        make_record()[:-9],
        f"[{make_record()}]",
        json.dumps(make_record()),
    ]
    singles += [None, "", "null", "5", "{}", make_batch(make_record()), make_record()]
    batches = [
        make_batch(make_record(), make_record(f', "Amount": {amount}'))
        for amount in amounts
    ]
    batches += [
        make_batch(make_record(), item, make_record())
        for item in ("null", "5", "[]", json.dumps(make_record()))
    ]
    batches += [
        make_batch(),
        make_batch(*[make_record()] * 1000),
        make_batch(*[make_record()] * 1001),
        make_batch(f"[{make_record()}]"),
    ]
    batches += [
        f'{{"transactions": {payload}}}'
        for payload in ("null", make_record(), json.dumps("[{}]"))
    ]
    batches += [
        make_record(),
        make_batch(make_record()).replace("transactions", "Transactions"),
        make_batch(make_record()) + "}",
    ]
    requests = [("/predict", body) for body in singles] + [
        ("/predict/batch", body) for body in batches
    ]
    rows = [
        {
            "request_id": request_id,
            "received_at": BASE_TIMESTAMP
            + timedelta(seconds=rng.randrange(0, 600, 20)),
            "endpoint": endpoint,
            "body": body,
        }
        for request_id, (endpoint, body) in enumerate(
            [*requests, ("/Predict", make_record())]
        )
    ]
    return rows + rows[::7]


def request_log(rng: random.Random) -> list[dict]:
    """Generate a one-hour log spanning midnight, with latency, error and fraud spikes and a gap."""
    rows = []
    for offset_s in (*range(0, 1800, 10), *range(2700, 3600, 15)):
        endpoint = rng.choice(
            ["/predict", "/predict", "/predict/batch", "/health", "/Predict"]
        )
        n_scored = rng.choice([1, 5, 50, 1001, 0, None]) if "batch" in endpoint else 1
        ts = BASE_TIMESTAMP + timedelta(seconds=offset_s)
        delay = rng.choice([0, 0, 1, 1, 2, 300, 600, 600.000001, -1, 4000])
        baseline_latency = rng.choice([0.005, 0.02, 0.5, *NULL_AND_NON_FINITE])
        rows.append(
            {
                "request_id": offset_s,
                "ts": ts,
                "logged_at": ts + timedelta(seconds=delay),
                "pod": "scorer-0",
                "endpoint": endpoint,
                "status_code": rng.choice(
                    [200] * 6 + [422, None, 503 if offset_s > 900 else 200]
                ),
                "latency_s": (
                    rng.choice([0.7, 3.0]) if 200 < offset_s < 700 else baseline_latency
                ),
                "n_scored": n_scored,
                "n_flagged": n_scored if offset_s > 1200 else rng.choice([0, None]),
                "model_version": "v1",
            }
        )
    return sorted(rows + rows[::9], key=lambda row: row["logged_at"])


def holdout_scores(rng: random.Random) -> list[dict]:
    thresholds = [0.01 + step * ((0.99 - 0.01) / 199) for step in range(199)]
    edges = [
        0.0,
        -0.0,
        0.5,
        0.99,
        1.0,
        *thresholds,
        *(math.nextafter(p, 0) for p in thresholds),
    ]
    scores = [
        ("edges", split, p, int(rng.random() < p))
        for p in edges
        for split in ("val", "test")
    ]
    scores += [("edges", "val", p, 1) for p in (*NULL_AND_NON_FINITE, -1.0, 1.5)]
    scores += [("unusable", "val", 0.5, label) for label in (None, 2)]
    scores += [
        ("tied", split, 0.3, n % 2)
        for n in range(9)
        for split in ("val", "test", "Test")
    ]
    scores += [
        ("no frauds", "val", 0.2, 0),
        ("only frauds", "test", 0.5, 1),
        ("Edges", "train", 0.9, 0),
    ]
    names = ("run_name", "split_name", "probability", "fraud")
    return [
        {"score_id": index, **dict(zip(names, score))}
        for index, score in enumerate(scores)
    ]


def make_model_tables(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Build two model bundles and their trees.

    Some splits use features absent from the input, or thresholds equal to an input value.
    """
    features = [
        "v4",
        "v14",
        "amount",
        "amount_bin",
        "time_s_is_outlier",
        "is_night",
        "time_s",
        "V4",
    ]
    empty_node = dict.fromkeys(
        ("feature", "cut", "left_pos", "right_pos", "leaf", "gain")
    )

    def make_tree(n_splits: int) -> list[dict]:
        nodes = [
            empty_node | {"leaf": rng.randrange(-8, 9) / 8}
            for _ in range(2 * n_splits + 1)
        ]
        for pos in range(n_splits):
            split = {
                "feature": rng.choice(features),
                "cut": float(rng.randrange(-1, 2)),
            }
            children = {"left_pos": 2 * pos + 1, "right_pos": 2 * pos + 2}
            nodes[pos] = (
                empty_node | split | children | {"gain": float(rng.randrange(3))}
            )
        return [node | {"cover": rng.random()} for node in nodes]

    statistics = {
        "feature_names": features,
        "fences": [
            {"feature": name, "lo": -1.0, "hi": 1.0} for name in (*INPUTS[:4], "amount")
        ],
        "amount_mean": 20.0,
        "amount_std": 50.0,
        "amount_p95": 9.99,
        "amount_edges": [1.0, 9.99],
        "scaler": [
            {"feature": name, "center": 1.0, "spread": 2.0}
            for name in ("log_amount", "amount", "amount_zscore")
        ],
        "base_margin": -0.5,
    }
    bundles = [
        {"bundle_id": 10, "model_version": "v1.0.10", "threshold": 0.7, **statistics},
        {"bundle_id": 9, "model_version": "v1.0.9", "threshold": None, **statistics},
    ]
    tree_keys = [(10, n) for n in range(52, 0, -1)] + [(9, 2), (9, 4), (9, 4), (404, 1)]
    trees = [
        {
            "tree_id": index,
            "bundle_id": bundle_id,
            "tree_no": tree_no,
            "nodes": make_tree(index % 5),
        }
        for index, (bundle_id, tree_no) in enumerate(tree_keys)
    ]
    return bundles, trees


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(11)
    bundles, trees = make_model_tables(rng)
    tables = {
        "card_txns": transactions(rng, 150, labelled=True),
        "new_txns": transactions(rng, 60, labelled=False),
        "export_lines": make_line_rows(make_export_files(rng)),
        "upload_lines": make_line_rows(make_upload_files(rng)),
        "score_requests": score_requests(rng),
        "request_log": request_log(rng),
        "holdout_scores": holdout_scores(rng),
        "model_bundles": bundles,
        "model_trees": trees,
    }
    for name, rows in tables.items():
        pq.write_table(
            to_table(rows), output_dir / f"{name}.parquet", write_statistics=False
        )
