"""Small test tables covering edge cases: ties, missing values, skewed keys and malformed text.

All values, including the deliberately corrupted lines, are synthetic.
"""

import random
from datetime import datetime, timedelta

from spendgrid.schema import LABELLED_ITEM_COLUMNS
from tests.support import write_tables

NAN = float("nan")
LABELS = ["Bottleneck", "Leverage", "Non-Critical", "Strategic"]

VALID_VALUES = {
    "item_name": [
        "Bolt",
        'a "6" pipe, bent',
        "back\\slash\\",
        "two\nlines",
        " pad\t",
        "予備",
        None,
    ],
    "category": [
        "Electronics",
        "Electronics",
        "It Hardware",
        "Café",
        "R&D `Lab`",
        "Mro",
        "MRO",
    ],
    "supplier_name": ["Acme", "Acme", "O'Neil 3M", "Завод", "工業 Ltd", "Zeta, Inc."],
    "region": ["Europe", "South-West", "Río Delta"],
    "contract_type": ["Spot", "One-Off", ""],
    "num_qualified_suppliers": [0, 1, 1, 2, 3, 8],
    "avg_lead_time_days": [1.0, 15.0, 15.5, 35.0, 35.5, 70.0],
    "single_source_flag": [0, 0, 1],
    "geopolitical_risk_index": [0.0, -0.0, 12.5, 47.25, 100.0],
    "market_volatility_index": [0.0, 33.3, 61.7, 100.0],
    "quality_defect_rate_pct": [0.0, 1.5, 15.0],
    "pct_of_total_category_spend": [0.001, 0.25, 0.6, 1.0],
    "switching_cost_score": [1, 2, 7, 10],
    "quadrant": [*LABELS, *LABELS, "strategic ", None],
}
BAD_TEXT = [
    None,
    "",
    " ",
    "nan",
    " NAN\xa0",
    "nano",
    "N/A",
    "\tIT HARDWARE ",
    "o'neil 3m",
    "a- b",
]
BAD_DOUBLES = [None, NAN, -1.0, 4700.0]
BAD_COUNTS = [None, -1, 11]

HEADER = ",".join(LABELLED_ITEM_COLUMNS)
NUMBER_FIELDS = [
    "58",
    "58.0",
    "+7",
    "1.2e3",
    " 2.7 ",
    "-2.7",
    ".5",
    "3.",
    '"4"',
    "",
    "NA",
    '"nan"',
]
BAD_NUMBER_FIELDS = [
    '"1,450.00"',
    "12 days",
    "1e999",
    "Infinity",
    " ",
    "0x10",
    "1d",
    "٣",
    " NA",
]
TEXT_FIELDS = [
    "plain",
    '"a, ""b"""',
    '""',
    "back\\",
    '"\\"',
    " n/a",
    "#N/A",
    "ÉCOLE",
    '" nan "',
]
MALFORMED_LINES = [
    "",
    " \t\xa0",
    HEADER,
    "END OF EXPORT",
    '"open,' + "1," * 14 + "x",
    "," * 16,
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    master_rows = [{"item_id": f"ITM-{i}", **_random_item(rng, 0)} for i in range(61)]
    return write_tables(
        folder,
        raw_extract=_generate_raw_extract(rng),
        extract_lines=_generate_extract_lines(rng),
        item_master=master_rows,
        item_updates=_generate_item_updates(rng),
        holdout_predictions=_generate_holdout_predictions(rng),
        fold_predictions=_generate_fold_predictions(rng),
        grid_candidates=[
            {
                "candidate_id": i,
                "n_estimators": 5,
                "min_samples_split": 2,
                "min_samples_leaf": 1,
            }
            for i in range(6)
        ],
    )


def _random_item(rng, corruption_rate):
    item = {name: rng.choice(values) for name, values in VALID_VALUES.items()}
    long_tail_spend = round(2 ** rng.uniform(4, 22), 2)
    item["annual_spend_usd"] = rng.choice([-1.0, 0.0, 500.0, *[long_tail_spend] * 6])
    for name, value in item.items():
        if rng.random() < corruption_rate:
            bad_values = {float: BAD_DOUBLES, int: BAD_COUNTS}.get(
                type(value), BAD_TEXT
            )
            item[name] = rng.choice(bad_values)
    return item


def _random_item_id(rng, n_ids):
    """Return a skewed item ID: a third are one hot key; some are null, lowercase or padded."""
    if rng.random() < 1 / 3:
        return "ITM-3"
    return rng.choice([None, "itm-3", " ITM-3", *[f"ITM-{rng.randrange(n_ids)}"] * 20])


def _generate_raw_extract(rng):
    row_ids = rng.sample(range(-50, 5000), 300)
    rows = [
        {"row_id": i, "item_id": _random_item_id(rng, 400), **_random_item(rng, 0.2)}
        for i in row_ids
    ]
    return rows + [{**row, "row_id": row["row_id"] + 10**12} for row in rows[:20]]


def _generate_extract_lines(rng):
    def generate_record():
        texts = rng.choices(TEXT_FIELDS, k=5)
        numbers = rng.choices(NUMBER_FIELDS * 20 + BAD_NUMBER_FIELDS, k=9)
        return ",".join(
            [
                _random_item_id(rng, 90) or "",
                *texts,
                *numbers,
                rng.choice([*LABELS, "None"]),
            ]
        )

    def generate_export(n_lines):
        return [HEADER] + [
            rng.choice(MALFORMED_LINES) if rng.random() < 0.15 else generate_record()
            for _ in range(n_lines)
        ]

    base_export = generate_export(80)
    files = {
        "b.csv": base_export,
        "a.csv": generate_export(60),
        "B again.csv": base_export,
        "b reversed.csv": base_export[::-1],
        "only header.csv": [HEADER],
        "integers.csv": [
            f"7,,x,x,x,x,1,2,3,0,{2**63},5,6,+7, 8 ,",
            '8,,"x"y,x,x,x' + ",1" * 10,
        ],
    }
    lines = [(name, text) for name, texts in files.items() for text in texts]
    rows = [
        {"line_id": 3 * i, "file_name": n, "line_text": t}
        for i, (n, t) in enumerate(lines)
    ]
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    return datetime(2026, 1, 1) + timedelta(
        days=rng.randrange(12), hours=rng.choice([0, 23])
    )


def _generate_item_updates(rng):
    updates = [
        {
            "update_id": i,
            "changed_at": None if rng.random() < 0.1 else _random_timestamp(rng),
            "extracted_at": _random_timestamp(rng),
            "item_id": _random_item_id(rng, 90),
            **_random_item(rng, 0.15),
        }
        for i in range(150)
    ]
    updates_with_duplicates = updates + rng.choices(updates, k=20) + [updates[0]] * 80
    return rng.sample(updates_with_duplicates, len(updates_with_duplicates))


def _generate_holdout_predictions(rng):
    models = {
        "baseline": [0, 1, 2, 3, None],
        "tuned": [0, 1, 2, 3, -1],
        "Tuned": [1],
        "down": [7],
    }
    return [
        {
            "prediction_id": i,
            "model_name": (model := rng.choice(list(models))),
            "item_id": _random_item_id(rng, 70) or "",
            "target": rng.choice([0, 1, 1, 2, 2, 2, 4, None]),
            "prediction": rng.choice(models[model]),
            "scored_at": _random_timestamp(rng),
        }
        for i in rng.sample(range(10**4), 500)
    ]


def _generate_fold_predictions(rng):
    """Generate cross-validation predictions with edge cases.

    Candidates 0 and 1 tie, 3 has a failed fold, 5 has no predictions, and 9 is not in the grid.
    """
    predictions = [[rng.randrange(3) for _ in range(40)] for _ in range(10)]
    predictions[1] = predictions[0]
    rows = [
        {
            "candidate_id": candidate,
            "fold": i % 5,
            "item_id": f"ITM-{i}",
            "target": i % 3,
            "prediction": (
                None if (candidate, i % 5) == (3, 2) else predictions[candidate][i]
            ),
        }
        for candidate in (0, 1, 2, 3, 4, 9)
        for i in range(40)
    ]
    return rows + rng.choices(rows, k=60)
