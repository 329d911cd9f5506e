"""A small market dataset of edge cases. All data, including the malformed JSON, is synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables

HUBS = [(30000142, "North", 1), (30002187, 'Sud "Est", Quai', 2), (30002659, "Twin", 2)]
REGIONS = [
    (1, ' Padded, "quoted" '),
    (2, "Brumaël\\"),
    (3, ""),
    (4, "Two\nlines"),
    (5, "Idle"),
]
REQUESTED_REGIONS = [(None, None), ("", 3), ("Far", 3), ("Far", None), ("X", 9)]
EDGE_CASE_OFFERS = [None, math.nan, 10.0, 200.0, 0.0, 1e9]
ITEMS = [36, 1333, 32995, 81901, -7, 2**40, None]

# The schedule includes 02:00 on 8 March 2026, which falls in New York's DST gap.
CAPTURE_TIMES = [
    datetime(2026, 3, 1, 2) + timedelta(hours=12 * step)
    for step in range(24)
    if step != 9
]
LATER_CAPTURE_TIMES = [
    CAPTURE_TIMES[-1] + timedelta(hours=12 * step) for step in range(3)
]

INVALID_PARTITION_FOLDERS = [
    "manual upload",
    "year=2026/month=02/day=30/hour=00",
    "year=2026/month=03/day=20/hour=7",
]

MALFORMED_BODIES = [
    "",
    " ",
    "null",
    "7",
    "<html>Try later</html>",
    '{"error": "resting"}',
    '{"items": 3}',
    '[{"type_id": 1}, {"type_id"',
    '[{"type_id": 1}] trailing',
    '[{"type_id": 1}][{"type_id": 2}]',
    '[{"type_id": 1}, null]',
    '[{"type_id": 1}, 2]',
    "[{'type_id': 1}]",
]

ISSUED_TIMESTAMP_STRINGS = [
    None,
    "",
    "  ",
    "2026-03-08T02:30:00Z",
    " 2026-03-08T02:30:00Z",
    "2026-03-08 02:30:00",
    "2026-03-08t02:30:00z",
    "2026-02-30T00:00:00Z",
    "2026-03-08T24:00:00Z",
    "2026-03-08T23:59:60Z",
    "2026-03-08T02:30:00Z\n",
    "2026-3-8T02:30:00Z",
]


def write_edge_case_market(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        market_prices=_generate_prices(rng),
        market_orders=_generate_orders(rng),
        raw_price_files=_generate_raw_files(rng, "prices"),
        raw_order_files=_generate_raw_files(rng, "orders"),
        price_responses=[
            (
                response_id,
                _generate_request_time(rng),
                *_generate_response(rng, _generate_body(rng, "prices")),
            )
            for response_id in range(40)
        ],
        order_runs=[
            (run_id, _generate_request_time(rng), *region)
            for run_id, region in enumerate(REQUESTED_REGIONS)
        ],
        type_pages=[
            (run_id, region_id, *page)
            for run_id in range(6)
            for region_id in (1, 2, 3)
            for page in _generate_pages(
                rng, lambda: json.dumps(rng.choices(ITEMS[:5], k=3))
            )
        ],
        order_pages=[
            (run_id, region_id, type_id, *page)
            for run_id in range(6)
            for region_id in (1, 2, 3)
            for type_id in ITEMS[1:6]
            for page in _generate_pages(rng, lambda: _generate_body(rng, "orders"))
        ],
        market_regions=REGIONS,
        trade_hubs=HUBS,
    )


def _maybe_edge_case(
    rng: random.Random, default: object, *edge_cases: object, chance: float = 0.08
) -> object:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _generate_prices(rng: random.Random) -> list[tuple]:
    keys = [
        (type_id, timestamp)
        for type_id in ITEMS
        for timestamp in CAPTURE_TIMES
        if rng.random() > 0.1
    ]
    keys += rng.choices(keys, k=20) + [(36, CAPTURE_TIMES[5])] * 80
    rng.shuffle(keys)

    def generate_price(type_id: int | None) -> object:
        base_price = 0.1 if type_id == 1333 else round(rng.uniform(80, 120), 2)
        return _maybe_edge_case(rng, base_price, None, math.nan, 0.0, 1e9, -50.0)

    return [
        (
            seq,
            type_id,
            generate_price(type_id),
            _maybe_edge_case(rng, 1.5, None, math.nan),
            timestamp,
            ' raw/"a", b',
        )
        for seq, (type_id, timestamp) in reversed(list(enumerate(keys)))
    ]


def _generate_orders(rng: random.Random) -> list[tuple]:
    rows = []
    for order_index in range(60):
        system_id, _, region_id = rng.choice(
            [*HUBS, (99, "", 3), (98, "", 4), (97, "", 77)]
        )
        type_id, is_buy, base_price = (
            rng.choice([36, *ITEMS]),
            rng.random() < 0.5,
            rng.randint(5, 210),
        )
        start = rng.randrange(len(CAPTURE_TIMES))
        for snapshot_ts in rng.choices(CAPTURE_TIMES[start : start + 9], k=10):
            price = _maybe_edge_case(
                rng, base_price + 0.25, *EDGE_CASE_OFFERS, chance=0.2
            )
            volume = _maybe_edge_case(rng, rng.randint(1, 3), None, 2**33)
            dimension_keys = [
                _maybe_edge_case(rng, key, None, 2)
                for key in (region_id, system_id, 61, type_id)
            ]
            side = _maybe_edge_case(rng, is_buy, None, not is_buy)
            issued = rng.choice(ISSUED_TIMESTAMP_STRINGS)
            rows.append(
                (
                    2**33 + order_index,
                    snapshot_ts,
                    *dimension_keys,
                    side,
                    price,
                    volume,
                    9,
                    issued,
                    90,
                )
            )
    rows += rng.choices(rows, k=30) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def _generate_body(rng: random.Random, dataset: str) -> str:
    def generate_record() -> dict:
        fields = {"type_id": _maybe_edge_case(rng, rng.choice(ITEMS), 36.0, "36.9")}
        if dataset == "prices":
            fields |= {"average_price": rng.randint(80, 120) + 0.5, "adjusted_price": 3}
        else:
            fields |= {
                "order_id": 2**33 + rng.randrange(70),
                "price": 12.5,
                "system_id": 99,
            }
            fields |= {
                "is_buy_order": True,
                "volume_remain": rng.randint(1, 3),
                "duration": 30,
            }
        dirty_fields = {
            name: _maybe_edge_case(
                rng, value, None, "NaN", "1,5", f" {json.dumps(value)} ", chance=0.15
            )
            for name, value in fields.items()
            if rng.random() > 0.04
        }
        return dirty_fields | _maybe_edge_case(
            rng, {}, {"note": '価格 "}, {'}, {"Type_ID": [1]}, {"x": {}}
        )

    records = [generate_record() for _ in range(rng.randint(1, 5))]
    document = _maybe_edge_case(
        rng, records, {"items": records, "next": None}, [], [{}], chance=0.15
    )
    return json.dumps(
        document, ensure_ascii=False, indent=_maybe_edge_case(rng, None, 1)
    )


def _generate_raw_files(rng: random.Random, dataset: str) -> list[tuple]:
    partitions = [
        f"{timestamp:year=%Y/month=%m/day=%d/hour=%H}"
        for timestamp in [*CAPTURE_TIMES[10:15], *LATER_CAPTURE_TIMES]
    ]
    files = [
        (folder, _generate_body(rng, dataset))
        for folder in [*partitions * 4, *INVALID_PARTITION_FOLDERS]
    ]
    files += [(rng.choice(partitions), body) for body in MALFORMED_BODIES]

    def generate_file_name(index: int) -> str:
        region_suffix = "" if dataset == "prices" else rng.choice(["_1", "_2", ""])
        return f"{dataset[:-1]}_data_20260301_020000{region_suffix}.{index}.json"

    return [
        (
            f"raw/api-data/{dataset}/{folder}/{generate_file_name(index)}",
            _generate_request_time(rng),
            body,
        )
        for index, (folder, body) in enumerate(files)
    ]


def _generate_request_time(rng: random.Random) -> datetime:
    return CAPTURE_TIMES[13] + timedelta(
        seconds=rng.choice([-0.5, 0, 1800, 3599.9, 90_000])
    )


def _generate_response(rng: random.Random, body: str) -> tuple:
    malformed_body = rng.choice(MALFORMED_BODIES)
    failures = (
        (None, None),
        (500, body),
        (None, body),
        (200, None),
        (200, malformed_body),
        (404, body),
    )
    return _maybe_edge_case(rng, (200, body), *failures, chance=0.2)


def _generate_pages(rng: random.Random, make_body) -> list[tuple]:
    bodies = [make_body() for _ in range(rng.randint(1, 3))] + ["[]", make_body()]
    pages = [
        (page_no, *_generate_response(rng, body))
        for page_no, body in enumerate(bodies, start=1)
    ]
    return [
        page
        for page in pages
        for _ in range(_maybe_edge_case(rng, 1, 0, 3, chance=0.15))
    ]
