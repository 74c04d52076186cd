"""Test catalogue plans on small synthetic inputs against hand-computed expected results."""

import json
from datetime import date

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    batched_session,
    invoice,
    make_message,
    to_epoch_millis,
    get_selected_cases,
    side_by_side,
    write_feeds,
)
from tillstream.plans import catalogue

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
WIDE_LINE = {f"f{n}": n for n in range(10_001)} | {"InvoiceLineItems": [{"ItemQty": 2}]}


def make_sale(
    arrival_id: int, minute: float, invoice_number: str | None = None, **columns
) -> dict:
    defaults = {
        "arrival_id": arrival_id,
        "invoice_number": invoice_number,
        "payment_method": "CARD",
    }
    return invoice(at(minutes=minute), **defaults | columns)


def make_payment(
    payment_id: int, minute: float, invoice_number: str | None, **columns
) -> dict:
    timestamps = dict.fromkeys(["arrived_at", "paid_at"], at(minutes=minute))
    defaults = {
        "payment_id": payment_id,
        "invoice_number": invoice_number,
        "outcome": "APPROVED",
    }
    return defaults | timestamps | columns


def baskets(*basket_items: str) -> list[dict]:
    return [
        invoice(
            invoice_number=str(index),
            line_items=[{"item_code": code} for code in item_codes],
        )
        for index, item_codes in enumerate(basket_items)
    ]


def make_file_lines(*lines) -> list[dict]:
    texts = [line if isinstance(line, str) else json.dumps(line) for line in lines]
    return [
        {"file_name": "f", "line_no": line_no, "landed_at": at(), "line_text": text}
        for line_no, text in enumerate(texts, 1)
    ]


def make_invoice_with_address(
    card_no: str, phone: str | None, street: str | None = None, pin: str = "1"
) -> dict:
    address = {"contact_number": phone, "address_line": street, "pin_code": pin}
    return invoice(customer_card_no=card_no, delivery_address=address)


def make_invoice_payload(invoice_number: str, *line_totals: float, **fields) -> dict:
    items = [{"ItemCode": "a", "TotalValue": line_total} for line_total in line_totals]
    return {"InvoiceNumber": invoice_number, "InvoiceLineItems": items} | fields


# Maps each case name to (input feeds, expected rows). The first word of the name is the plan to run.
CASES = {
    "card_reuse_alerts": (
        {
            "invoices": [
                make_sale(n, minute, store_id=store, customer_card_no="c")
                for n, (minute, store) in enumerate(
                    [(55, "A"), (65, "B"), (65, "C"), (75.1, "A")]
                )
            ]
            + [
                make_sale(
                    8, 64, store_id="D", customer_card_no="c", arrived_at=at(hours=4)
                )
            ]
            + [
                make_sale(9 + n, 0, store_id=store, customer_card_no="")
                for n, store in enumerate("AB")
            ]
        },
        [
            (n, "c", store, at(minutes=65), 2, at(minutes=65))
            for n, store in [(1, "B"), (2, "C")]
        ],
    ),
    "unmatched_invoices_payments": (
        {
            "invoices": [
                make_sale(n, 60, invoice_number)
                for n, invoice_number in enumerate(["a", "b", "c", "d", None])
            ]
            + [make_sale(9, 60, "e", payment_method="CASH")],
            "payments": [
                make_payment(1, 55, "a"),
                make_payment(2, 75, "b"),
                *[make_payment(3, 75.1, "c")] * 2,
            ]
            + [
                make_payment(4, 60, "d", outcome="DECLINED"),
                make_payment(5, 60, "e"),
                make_payment(6, 60, None),
            ],
        },
        [
            ("invoice", n, invoice_number, at(hours=1), None)
            for n, invoice_number in [(2, "c"), (3, "d"), (4, None)]
        ]
        + [
            ("payment", n, invoice_number, at(hours=1), None)
            for n, invoice_number in [(5, "e"), (6, None)]
        ]
        + [("payment", 3, "c", at(minutes=75.1), None)],
    ),
    "decline_rate_hourly": (
        {
            "invoices": [
                make_sale(1, 59, "a"),
                make_sale(2, 59, "a"),
                make_sale(3, 61, "a", store_id="S"),
            ],
            "payments": [
                *[make_payment(1, 54, "a", outcome="DECLINED")] * 2,
                make_payment(2, 74, "a"),
            ]
            + [
                make_payment(3, 76, "a", outcome=None),
                make_payment(4, 77, "a", outcome="DECLINED"),
            ],
        },
        [(at(), None, 2, 1, 0.5), (at(hours=1), "S", 2, 0, 0.0)],
    ),
    "payment_settlement": (
        {
            "invoices": [
                make_sale(n, 0, invoice_number, total_amount=10.0)
                for n, invoice_number in enumerate("abcd")
            ]
            + [make_sale(9, 1, "b", total_amount=20.0)],
            "payments": [
                make_payment(1, 0, "a", amount=4.0),
                *[make_payment(2, 0, "a", amount=6.0)] * 2,
            ]
            + [
                make_payment(3 + n, 0, invoice_number, amount=10.0)
                for n, invoice_number in enumerate("bcce")
            ],
        },
        [
            ("a", 10.0, 10.0, 2, "settled"),
            ("b", 20.0, 10.0, 1, "short"),
            ("c", 10.0, 20.0, 2, "overcharged"),
            ("d", 10.0, None, 0, "unpaid"),
            ("e", None, 10.0, 1, "not_billed"),
        ],
    ),
    "frequent_item_sets": (
        {"invoices": baskets("abc", "abcx", "cba", "abd", "ad", "dx", "", "y", "z")},
        [
            (tuple(item_codes), len(item_codes), count, count / 8)
            for item_codes, count in dict(
                a=5, b=4, c=3, d=3, ab=4, ac=3, bc=3, abc=3
            ).items()
        ],
    ),
    "item_pair_lift": (
        {"invoices": baskets("ab", "ab", "ab", "ac", "ac", "ac", "c", "bc")},
        [
            ("a", 1, "b", 3, 0.5, 1.0),
            ("a", 2, "c", 3, 0.5, 0.8),
            ("b", 1, "a", 3, 0.75, 1.0),
            ("c", 1, "a", 3, 0.6, 0.8),
        ],
    ),
    "card_households": (
        {
            "invoices": [
                make_invoice_with_address("c", "1"),
                make_invoice_with_address("b", "1", "Elm"),
                make_invoice_with_address("a", None, "Elm"),
            ]
            + [
                make_invoice_with_address("d", "", "Elm", pin="2"),
                make_invoice_with_address("e", ""),
            ]
            + [make_invoice_with_address(f"z{n}", "dummy") for n in range(21)]
        },
        [(card_no, "a", 3) for card_no in "abc"]
        + [
            (card_no, card_no, 1)
            for card_no in ["d", "e", *(f"z{n}" for n in range(21))]
        ],
    ),
    "infer_invoice_schema": (
        {
            "invoice_files": make_file_lines(
                {
                    "n": 1,
                    "x": 1,
                    "mixed": {"deep": {"er": 1}},
                    "A": {"B": "text"},
                    "none": None,
                },
                [
                    {"x": 1.5, "mixed": 2, "A.B": 1},
                    {"list": [{"ok": True}], "big": 10**19},
                ],
                '{"cut": 1',
            )
        },
        [
            ("n", "bigint"),
            ("x", "double"),
            ("mixed", "string"),
            ("A", "struct"),
            ("A.B", "string"),
        ]
        + [
            ("none", "string"),
            ("list", "array"),
            ("list.ok", "boolean"),
            ("big", "double"),
        ],
    ),
    "infer_invoice_schema of a very wide line": (
        {"invoice_files": make_file_lines(WIDE_LINE)},
        [(f"f{n}", "bigint") for n in range(10_001)]
        + [("InvoiceLineItems", "array"), ("InvoiceLineItems.ItemQty", "bigint")],
    ),
    "flatten_invoice_files with a very wide line": (
        {"invoice_files": make_file_lines(WIDE_LINE)},
        [(*[None] * 13, 2, None)],
    ),
    "flatten_restart when all records share one time": (
        {
            "invoice_topic": [
                make_message(make_invoice_payload("i", 1.0), msg_offset=n)
                for n in range(6)
            ]
        },
        [(0, n, 1, "i", None, "a", None, 1.0) for n in range(6)],
    ),
    "schema_drift_report": (
        {
            "invoice_topic": [
                make_message(
                    {
                        "InvoiceLineItems": [{"ItemCode": 1}, {"ItemCode": 10**19}],
                        "CGST": 1,
                    }
                ),
                make_message(
                    {"TotalAmount": "5", "New": {"ItemQty": "x"}, "PosID": None}
                ),
                make_message({"TotalAmount": "6"}),
                make_message({"NumberOfItems": 4.0}, at(days=1)),
            ]
        },
        [
            (MONDAY, "InvoiceLineItems.ItemCode", "integer", True, 1),
            (MONDAY, "TotalAmount", "string", True, 2),
            (MONDAY, "New", "object", False, 1),
            (TUESDAY, "NumberOfItems", "decimal", True, 1),
        ],
    ),
    "repair_drifted_invoices": (
        {
            "invoice_topic": [
                make_message(
                    f'{{"TotalAmount":{total},"NumberOfItems":{count}}}', msg_offset=n
                )
                for n, (total, count) in enumerate(
                    [
                        ("5", "null"),
                        ('"-5.50"', "4"),
                        ("1e2", "0.40e1"),
                        ('{"a":1,"a":2}', "4"),
                    ]
                    + [
                        ("5", "4.00000000000000000001"),
                        ('"1e2"', '"4"'),
                        ("null", "3000000000"),
                    ]
                )
            ]
        },
        [
            (0, n, None, *expected)
            for n, expected in enumerate(
                [
                    (5.0, None, "unchanged"),
                    (-5.5, 4, "repaired"),
                    (100.0, 4, "repaired"),
                ]
                + [(None, 4, "lost"), (5.0, None, "lost"), *[(None, None, "lost")] * 2]
            )
        ],
    ),
    "invoice_amount_audit": (
        {
            "invoices": [
                make_sale(
                    1,
                    0,
                    "a",
                    total_amount=800.0,
                    number_of_items=1,
                    cgst=20.005,
                    sgst=21.0,
                )
                | {
                    "line_items": [
                        None,
                        {"item_price": 300.0, "item_qty": 3, "total_value": 800.0},
                    ]
                }
            ]
        },
        [
            (1, "count", 0, "a", 1.0, 2.0),
            (1, "sgst", 0, "a", 21.0, 20.0),
            (1, "cess", 0, "a", None, 1.0),
            (1, "line", 2, "a", 800.0, 900.0),
        ],
    ),
    "topic_offset_audit": (
        {
            "item_topic": [
                make_message(value, msg_offset=offset)
                for offset, value in {
                    5: "a",
                    6: "a",
                    9: None,
                    70_000: None,
                    70_001: "a",
                }.items()
            ]
            + [make_message("a", partition_id=1, msg_offset=0)]
        },
        [
            ("item_topic", 0, 5, 5, 70_001, 69_992, 2, 69_990, 2),
            ("item_topic", 1, 1, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "reconcile_files_with_topic": (
        {
            "invoice_files": make_file_lines(
                *[
                    make_invoice_payload(invoice_number, TotalAmount=total)
                    for invoice_number, total in zip("aabc", (1, 2, 3, 4))
                ],
                make_invoice_payload("e", TotalAmount="5"),
            ),
            "invoice_topic": [
                make_message(make_invoice_payload(invoice_number, TotalAmount=2))
                for invoice_number in "abd"
            ]
            + [make_message(make_invoice_payload("e"))],
        },
        [
            ("a", 2, 1, 2.0, 2.0, "same"),
            ("b", 1, 1, 3.0, 2.0, "different"),
            ("c", 1, 0, 4.0, None, "file_only"),
            ("d", 0, 1, None, 2.0, "topic_only"),
            ("e", 1, 1, None, None, "same"),
        ],
    ),
    "category_sales_all_feeds": (
        {
            "invoice_files": make_file_lines(
                make_invoice_payload("1", 100),
                make_invoice_payload("2", 4, StoreID="S"),
                make_invoice_payload("3", 8),
            ),
            "invoice_topic": [
                make_message(make_invoice_payload("1", 50)),
                make_message(make_invoice_payload("1", 1, 2, StoreID="S")),
            ],
            "stores": [{"store_id": "S", "store_name": "S", "store_state": "North"}],
            "products": [{"item_code": "a", "product_name": "A", "category": "Tea"}],
        },
        [(None, "North", "Tea", 3, 2, 7.0), (None, None, "Tea", 1, 1, 8.0)],
    ),
    "store_leaderboard": (
        {
            "invoices": [invoice(store_id=store, total_amount=1.5) for store in "aabb"]
            + [invoice()]
        },
        [("a", 2, 3.0, 1, 0.4), ("b", 2, 3.0, 1, 0.4), (None, 1, None, 3, 0.2)],
    ),
    "sales_hour_to_day": (
        {
            "invoices": [
                invoice(at(hours=h), total_amount=2.0)
                for h in (1, 5, 5.5, 23, 23.9, 24)
            ]
            + [invoice(at(hours=1), arrived_at=at(hours=4))]
        },
        [(MONDAY, None, 5, 10.0, 3, 5, 2), (TUESDAY, None, 1, 2.0, 1, 0, 1)],
    ),
    "top_items_per_store_day": (
        {
            "invoices": [
                invoice(
                    line_items=[{"item_code": code, "item_qty": 3} for code in "fedcba"]
                ),
                invoice(
                    arrived_at=at(days=5),
                    line_items=[{"item_code": "a", "item_qty": -4}],
                ),
                invoice(at(days=1), line_items=[{"item_code": "z"}, None]),
            ]
        },
        [(MONDAY, None, rank, code, 3) for rank, code in enumerate("bcdef", 1)]
        + [(TUESDAY, None, 1, "z", 0)],
    ),
    "trending_words": (
        {
            "text_lines": [
                {"received_at": at(days=day), "line_text": text}
                for day, text in [(0, "a  b b"), (1, "a a a b B"), (3, "a")]
            ]
        },
        [
            (MONDAY, 1, "b", 2, 0, 2),
            (MONDAY, 2, "a", 1, 0, 1),
            (TUESDAY, 1, "a", 3, 1, 2),
        ]
        + [(TUESDAY, 2, "B", 1, 0, 1), (date(2025, 3, 6), 1, "a", 1, 0, 1)],
    ),
    "till_clock_audit": (
        {
            "invoices": [
                invoice(arrived_at=at(minutes=lag)) for lag in (120, -5, 121, -6, -7)
            ]
            + [
                invoice(created_time=timestamp)
                for timestamp in (to_epoch_millis(at()) // 1000, None, -1, 10**15)
            ]
        },
        [(None, None, 2, 1, 2, 1, 3)],
    ),
    "announced_points_shortfall": (
        {
            "invoice_topic": [
                make_message(
                    make_invoice_payload(
                        "1",
                        9,
                        9,
                        TotalAmount=18,
                        CustomerCardNo="c",
                        CustomerType=customer_type,
                    )
                )
                for customer_type in ("PRIME", "NONPRIME")
            ]
        },
        [("c", 7.2, 2, 3.6, 5.2)],
    ),
    "store_record_sales": (
        {
            "invoices": [
                invoice(store_id="a", total_amount=total)
                for total in (3.0, 9.0, None, 5.0)
            ]
            + [invoice(total_amount=-1.0)]
        },
        [("a", 9.0, 5.0), (None, -1.0, None)],
    ),
    "reduce_record_baskets": (
        {
            "invoices": [
                make_sale(
                    n, -n, total_amount=total, line_items=[None] * item_count or None
                )
                for n, (total, item_count) in enumerate(
                    [
                        (9.0, 0),
                        (5.0, 2),
                        (5.0, 2),
                        (5.0, 1),
                        (-1.0, 4),
                        (None, 9),
                        (4.0, 2),
                    ]
                )
            ]
        },
        [(0, 9.0, 0), (1, 5.0, 2), (4, -1.0, 4)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    case_dirs = {
        case: tmp_path_factory.mktemp("by-hand") for case in get_selected_cases(request)
    }

    def run_case(case: str):
        data_dir = write_feeds(case_dirs[case], **CASES[case][0])
        return catalogue()[case.split()[0]](
            batched_session(spark, 2), data_dir
        ).toArrow()

    with side_by_side(run_case, case_dirs) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES)
def test_plan_returns_expected_rows(outcomes, case):
    assert_rows_equal(outcomes[case].result(), CASES[case][1])
