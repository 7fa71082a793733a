"""Small edge-case tables for tests. All values, including the malformed ones, are synthetic.

The data is skewed, with a third of the rows sharing one key. Every nullable column contains nulls.
"""

import random
from datetime import datetime, timedelta

from clickflow import layout

TOKENS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    "10",
    "9",
    "café",
    "café",
    "～",
    "\U0001f600",
    "it's",
    '"quoted',
    "back\\slash",
    "${x}",
    "1:a",
    "#",
    "x" * 3000,
]
NUMBERS = [0, 1, 2, 3, 9, 10, 40, -1, 2**31 - 1, -(2**31)]
NUMBER_TEXTS = [
    " 7 ",
    "+12",
    "007",
    "-0",
    "\x017\x7f",
    "1.5",
    "3.",
    "1e3",
    "0x10",
    "1_000",
    "2147483648",
    "-",
    " ",
    "",
    "１２",
    " 7",
]
PROBABILITIES = [0.0, 1.0, 0.5, 0.5, 0.25, 1e-300, float("nan"), -0.1, 1.1, None]
TAXI_HEADER = (
    "trip_key,fare_amount,pickup_time,pickup_zone,pickup_lon,pickup_lat,dropoff_lon,dropoff_lat,"
    "passenger_count"
)
TAXI_LINES = [
    '1,5.0,2024-01-01T00:00:00,"Quay, Gate 2",0,0,0,0,02',
    '2,,"", padded ,\\N,NULL,#,café,1',
    '3,-1,t,"back\\slash, too",1,2,3,4,5,surplus,more',
    "#4,cut",
    ",,,,,,,,",
    "",
    " \t ",
    "\x01",
    TAXI_HEADER,
]
START = datetime(2024, 3, 9, 23, 30)


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all ten tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "ads_train": _generate_log_rows(rng, 240),
        "ads_test": _generate_log_rows(rng, 90, ["unseen", "Unseen"]),
        "ads_raw": [
            (row[0], *_stringify_numbers(rng, row[1:]))
            for row in _generate_log_rows(rng, 90, ["new"])
        ],
        "click_lines": _generate_landing_rows(
            rng, lambda: [_generate_click_line(rng) for _ in range(40)]
        ),
        "taxi_lines": _generate_landing_rows(
            rng, lambda: [TAXI_HEADER, *rng.choices(TAXI_LINES, k=20)]
        ),
        "run_scores": _scores(rng),
        "training_runs": [
            (
                run_id,
                rng.choice(["a", "A"]),
                rng.choice(["name", None]),
                None,
                "{}",
                START,
            )
            for run_id in range(1, 10)
        ],
        "model_versions": [
            (version_id, name, version, run_id, START)
            for version_id, (name, version, run_id) in enumerate(
                [
                    ("click_model", v, run_id)
                    for v, run_id in [(1, 1), (2, 1), (3, None), (10, 5)]
                ]
                + [("Click_Model", 1, 2), ("Click_Model", 2, 3), ("unscored", 1, 9)]
            )
        ],
        "model_nodes": _generate_tree_nodes(rng, versions=7),
        "stage_requests": _generate_stage_requests(rng),
    }


def _generate_log_rows(
    rng: random.Random, n_rows: int, extra_tokens: list[str] | None = None
) -> list[tuple]:
    def generate_value(column: str) -> int | str | None:
        if rng.random() < (0.4 if column in layout.SPARSE_COLUMNS else 0.012):
            return None
        if column == layout.LABEL:
            return rng.choice([0] * 10 + [1] * 5 + [-1, 2])
        if column == layout.FIRST_SEEN_CATEGORY and rng.random() < 0.15:
            return None
        if column == layout.FEATURE_KEY and rng.random() < 1 / 3:
            return "hot"
        return rng.choice(
            NUMBERS
            if column in layout.INTEGER_COLUMNS
            else TOKENS + (extra_tokens or [])
        )

    ids = [-(2**63), 2**63 - 1, 0, *rng.sample(range(1, 10**15), n_rows - 3)]
    rng.shuffle(ids)
    values = [tuple(map(generate_value, layout.COLUMNS)) for _ in range(n_rows - 10)]
    return [(row_id, *row) for row_id, row in zip(ids, values + values[:10])]


def _stringify_numbers(rng: random.Random, values: tuple) -> list[str | None]:
    def stringify(value: int) -> str:
        return rng.choice(NUMBER_TEXTS) if rng.random() < 0.05 else str(value)

    return [stringify(value) if isinstance(value, int) else value for value in values]


def _generate_click_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(["", "  ", "\t" * 39, "\t" * 40 + "x", "\x01", "1", " "])
    fields = [
        field or ""
        for field in _stringify_numbers(rng, _generate_log_rows(rng, 20)[0][1:])
    ]
    return "\t".join(rng.choice([fields] * 8 + [fields[:17], fields + ["surplus", ""]]))


def _generate_landing_rows(rng: random.Random, generate_file_lines) -> list[tuple]:
    files = [("train", 9), ("train", 10), ("train", 11), ("test", 9), ("test", 200)]
    rows = [
        (
            line_index * len(files) + file_index,
            split,
            file_id,
            START - timedelta(days=9 * file_index),
            line,
        )
        for file_index, (split, file_id) in enumerate(files)
        for line_index, line in enumerate(generate_file_lines())
    ]
    return rng.sample(rows, len(rows))


def _scores(rng: random.Random) -> list[tuple]:
    def generate_score_row(run_id: int) -> tuple:
        label = 0 if run_id == 4 else rng.choice([0, 0, 0, 1, 1, -1, None])
        probability = {5: 0.3, 6: None, 7: 0.4 + rng.random() * 1e-9}.get(
            run_id, rng.choice([rng.random(), rng.choice(PROBABILITIES)])
        )
        prediction = 0.0 if run_id == 5 else rng.choice([0.0, 0.0, 1.0, 1.0, 0.5, None])
        timestamp = rng.choice(
            [None, *(START + timedelta(hours=hours) for hours in (0, 1, 3, 400))]
        )
        return rng.randrange(50), run_id, label, probability, prediction, timestamp

    rows = [
        generate_score_row(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 99]))
        for _ in range(500)
    ]
    return rows + rows[:30]


def _generate_tree_nodes(rng: random.Random, versions: int) -> list[tuple]:
    def generate_subtree(node_no: int) -> list[tuple]:
        probability = rng.choice([0.0, 1.0, 0.5, rng.random(), rng.random()])
        if node_no >= 8 or rng.random() < 0.15:
            return [(node_no, None, None, None, probability)]
        feature = rng.choice(layout.NUMERIC_INPUTS + layout.CATEGORICAL_INPUTS)
        threshold = rng.choice([2.0, 9.5, -1.0, 1e10, float("inf")])
        categories = rng.sample([*TOKENS, None], rng.choice([0, 3, 12]))
        return [
            (node_no, feature, threshold, categories, probability),
            *generate_subtree(2 * node_no),
            *generate_subtree(2 * node_no + 1),
        ]

    nodes = [
        (v, t, *node)
        for v in range(versions + 1)
        for t in range(3)
        for node in generate_subtree(1)
    ]
    return [(node_id, *node) for node_id, node in enumerate(nodes)]


def _generate_stage_requests(rng: random.Random) -> list[tuple]:
    stages = ["Production", "Production", "Staging", "Archived", "None"]
    versions = [*range(7), 99]
    rows = [
        (
            request_id,
            rng.choice(versions),
            rng.choice(stages),
            START + timedelta(rng.randrange(4)),
        )
        for request_id in range(20)
    ]
    rows.append((-1, 1, "Production", START + timedelta(days=5)))
    return rng.sample(rows, len(rows)) + rows[:3]
