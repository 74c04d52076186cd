"""Small synthetic test feeds with a high density of edge cases.

Keys have low cardinality and one hot value, any optional field may be null, and some payloads are
deliberately corrupted. Timestamps fall on a five-minute grid with up to 1 ms of jitter, so rows
often land on or next to each time boundary. They cluster around a few midnights, the two busiest
of which coincide with the batch boundaries of a three-batch replay.
"""

import csv
import io
import json
import random
from datetime import timedelta

from tests.avro_by_hand import encode_avro_item
from tests.support import at, invoice, to_epoch_millis
from tillstream.schemas import (
    ADDRESS,
    FLAT_ITEM_SCHEMA,
    INVOICE_SCHEMA,
    LINE_ITEM_SCHEMA,
)
from tillstream.sources.feeds import SCHEMAS

TEXTS = ["plain", "", " padded ", 'say "hi"', "a,b", "two\nlines", "cr\r\nlf", "\\"]
TEXTS += ["é", "é", "😀"]
WORDS = ["a", "A", "", "a\tb", "😀", "￮", *"klmnopqrstuvwxyz0123"]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"not json",
    b"null",
    b"7",
    b"{}",
    b"{} {}",
    b"{'a':1}",
    b'{"a":"\xff"}',
]


class _EdgeCaseGenerator(random.Random):
    def pick(self, *values, null=0.06):
        """Return a random value (the first about a third of the time), or None at rate ``null``."""
        if self.random() < null:
            return None
        return values[0] if self.random() < 0.3 else self.choice(values)

    def near(self, timestamp, *minute_offsets):
        jitter = timedelta(milliseconds=self.choice([0, 0, 0, 0, 1, -1]))
        return timestamp + timedelta(minutes=self.choice(minute_offsets)) + jitter

    def arrival(self, days=(0, 1, 7, 7, 7, 14, 14, 14, 15, 21)):
        return self.near(at(days=self.choice(days), hours=21), *range(0, 360, 5))

    def amount(self):
        return self.pick(2500.0, 19.0, -9.0, 0.0, 4999.75, -5000.0, 12345.5, 2.0**35)

    def card(self):
        return self.pick(
            "0000000000", "", "007", "😀" * 5, *[f"{n:010d}" for n in range(1, 25)]
        )

    def number(self):
        return self.pick("hot", "", "HOT", *map(str, range(60)))

    def item(self):
        code = self.pick(*"abcdefgh", "", "é", "😀", "￮")
        values = [
            code,
            self.pick(*TEXTS),
            self.amount(),
            self.pick(1, 2, -1, 0),
            self.amount(),
        ]
        return self.pick(dict(zip(LINE_ITEM_SCHEMA.names, values)))

    def address(self):
        line = self.pick("", *map(str, range(300)))
        contact = self.pick("0", *map(str, range(900)))
        values = [
            line,
            self.pick(*TEXTS),
            self.pick("N", "S"),
            self.pick("01", "02", ""),
            contact,
        ]
        return self.pick(dict(zip(ADDRESS.names, values)), null=0.3)

    def invoice(self, arrived_at):
        created_ms = to_epoch_millis(
            self.near(arrived_at, 0, 0, 0, -5, -10, -60, -120, -125, 5, 10, -3000)
        )
        total = self.amount()
        taxes = [
            self.pick((total or 0) * rate, 0.0) for rate in (0.025, 0.025, 0.00125)
        ]
        values = [
            self.number(),
            (
                created_ms
                if self.random() < 0.9
                else self.pick(created_ms // 1000, -1, 2**62, created_ms + 10**9)
            ),
            self.pick("S1", "S2", "S3", ""),
            self.pick("P1", "P2", "P3", "P4"),
            self.pick("C1"),
            self.pick("PRIME", "PRIME", "NONPRIME", "prime", "PRIME "),
            self.card(),
            total,
            self.pick(1, 2, 3),
            self.pick("CARD", "CASH"),
            *taxes,
            self.pick("HOME-DELIVERY", "TAKEAWAY"),
            self.address(),
            self.pick([self.item() for _ in range(self.randrange(4))]),
        ]
        return dict(zip(INVOICE_SCHEMA.names, values))

    def json_payload(self, arrived_at):
        record = self.invoice(arrived_at)
        for struct in [
            record,
            record["DeliveryAddress"],
            *(record["InvoiceLineItems"] or []),
        ]:
            if struct and self.random() < 0.3:
                name = self.choice(
                    [*struct, "TotalAmount", "NumberOfItems", "Extra", "storeid"]
                )
                struct[name] = self.choice(
                    ["12.5", "x", "", 4, 4.0, 4.5, True, [1], {"a": 1}]
                )
        text = json.dumps(
            record, ensure_ascii=self.random() < 0.5, separators=(",", ":")
        )
        return self.damaged(
            text.encode(), f"[{text},{text}]".encode(), f"{text}x".encode()
        )

    def flat_item(self, arrived_at):
        record = self.invoice(arrived_at)
        fields = record | (record["DeliveryAddress"] or {}) | (self.item() or {})
        return {name: fields.get(name) for name in FLAT_ITEM_SCHEMA.names}

    def csv_payload(self, arrived_at):
        fields = list(self.flat_item(arrived_at).values())
        if self.random() < 0.2:
            fields[self.choice([1, 12, 13])] = self.choice(
                ["NaN", "1.5", " 1", "1f", 2**40, "+7"]
            )
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        payload = buffer.getvalue().removesuffix("\r\n").encode()
        return self.damaged(
            payload, payload + b",", ",".join(FLAT_ITEM_SCHEMA.names).encode()
        )

    def avro_payload(self, arrived_at):
        payload = encode_avro_item(
            **self.flat_item(arrived_at) | {"CreatedTime": self.pick(1, -(2**63))}
        )
        return self.damaged(payload, payload + b"tail", b"\x04" + payload)

    def balance_payload(self, arrived_at):
        balance = {
            "TotalPurchase": self.amount(),
            "AggregatedRewards": self.pick(7, -3, "7"),
        }
        return self.damaged(json.dumps(balance).encode(), None, None)

    def damaged(self, payload, *variants):
        if self.random() < 0.85:
            return payload
        return self.choice(
            [
                self.choice(MALFORMED_PAYLOADS),
                payload[: self.randrange(len(payload))],
                *variants,
            ]
        )

    def topic(self, num_rows, make_payload):
        rows = []
        for offset in self.sample(
            [*range(2 * num_rows), *range(65_500, 65_600), 2**40], num_rows
        ):
            appended_at, key = self.arrival(), self.card()
            values = [self.pick(0, 1, 5, null=0), offset, appended_at, 1, "made-up"]
            values += [None if key is None else key.encode(), make_payload(appended_at)]
            rows.append(dict(zip(SCHEMAS["item_topic"].names, values)))
        return rows


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for every feed, keyed by feed name."""
    gen = _EdgeCaseGenerator(seed)
    invoices = []
    payments = []
    file_lines = []
    text_lines = []
    for row_id in gen.sample(range(10_000), 700):
        arrived_at = gen.arrival()
        values = [row_id, arrived_at, *gen.invoice(arrived_at).values()]
        invoices.append(
            dict(zip(SCHEMAS["invoices"].names, map(_records_to_tuples, values)))
        )

        paid_at = gen.near(arrived_at, 0, 5, 15, 20, -5, -10)
        payment = [
            row_id,
            gen.near(paid_at, 0, 5, 120, 125, -5),
            gen.number(),
            gen.pick(paid_at),
        ]
        payment += [gen.amount(), gen.pick("APPROVED", "APPROVED", "DECLINED")]
        payments += [dict(zip(SCHEMAS["payments"].names, payment))] * gen.choice(
            [0, 1, 1, 3]
        )

    invoices.append(invoice(at(days=21), arrival_id=-1, total_amount=1e-300))

    for line_no in range(1, 200):
        landed_at = gen.arrival()
        file_name = gen.pick("big.json", "007", "a b/c=d%.json", "_x", "", null=0)
        text = (gen.json_payload(landed_at) or b"").decode(errors="ignore")
        file_lines.append(
            dict(
                zip(
                    SCHEMAS["invoice_files"].names,
                    [file_name, line_no, landed_at, text],
                )
            )
        )

        words = [gen.pick(*WORDS, null=0) for _ in range(9)]
        text_lines.append(
            {"received_at": landed_at, "line_text": gen.pick(" ".join(words), "")}
        )

    return {
        "invoices": invoices,
        "payments": payments,
        "invoice_files": file_lines,
        "text_lines": text_lines,
        "invoice_topic": gen.topic(400, gen.json_payload),
        "item_topic": gen.topic(500, gen.avro_payload),
        "item_csv_topic": gen.topic(300, gen.csv_payload),
        "reward_topic": gen.topic(80, gen.balance_payload),
        "stores": [
            {"store_id": "S1", "store_name": "One", "store_state": "N"},
            {"store_id": "S2", "store_name": "Two"},
        ],
        "products": [
            {
                "item_code": code,
                "product_name": code,
                "category": category,
                "list_price": 1.5,
            }
            for code, category in zip("abcd", ["food", "food", "toys", None])
        ],
    }


def _records_to_tuples(value):
    """Convert nested records to tuples so they map to the typed feed's schema by position."""
    if isinstance(value, list):
        return [_records_to_tuples(element) for element in value]
    return tuple(value.values()) if isinstance(value, dict) else value
