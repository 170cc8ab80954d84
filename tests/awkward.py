"""Small random tables focused on edge cases: thresholds, window boundaries, ties, nulls and duplicates.

All data is synthetic, including the deliberately corrupted payloads.
"""

import json
import math
from decimal import Decimal
from random import Random

from tests.builders import (
    WIRE_FORMAT_HEADER,
    T0,
    millis_to_datetime,
    make_message,
    make_order,
    make_payment,
    prediction,
    make_profile_change,
    sample,
)
from txrisk.functions.clock import DAY, HOUR, MINUTE, SECOND

_USER_IDS = [-5, 0, 1, 1, 1, 1, 2, 3, 4, 2**62]
_DEVICE_IDS = [None, "", "phone", "phone", "PHONE", "kiosk", "tablet ", "📱"]
_IP_ADDRESSES = [
    "192.0.2.1",
    "192.0.2.1",
    "192.0.2.002",
    "192.0.2.256",
    "192.0.2.1\n",
    "2001:db8::1",
    "",
    "١.٢.٣.٤",
]
_AMOUNTS = (
    "-3 0 9.99 9.99 9.99 100 100.01 500 500.01 1000 1000.01 5000.01 10000.01".split()
)
_COORDINATES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.0,
    -0.04,
    0.08,
    0.15,
    0.25,
    48.85,
    48.85,
    48.85,
    -89.95,
]
_BASE_OFFSETS_MS = [
    -T0 - 40 * DAY,
    -T0,
    -2555 * DAY + 44 * DAY,
    -30 * DAY,
    0,
    0,
    0,
    DAY,
    19 * DAY,
    30 * DAY,
    43 * DAY,
    44 * DAY,
]
_STEP_OFFSETS_MS = [
    seconds * SECOND
    for seconds in (0, 0, 0, 0, -1, 1, 10, 60, 300, 301, 600, 3600, 3601)
]
_JSON_NUMBERS = [7, -7, 7.0, 2.675, 1e3, -(2**63), 2**63 - 1, 2**63]
_JSON_VALUES = [
    None,
    True,
    "",
    "text",
    'é\n"',
    *_JSON_NUMBERS,
    [],
    [1],
    {},
    {"a": None},
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all twelve tables that satisfy each table's data contract."""
    rng = Random(seed)
    payments = [_random_payment(rng, i) for i in range(-20, 580)]
    return {
        "transactions_raw": _shuffle_with_duplicates(rng, payments),
        "ledger_transactions": [
            _random_ledger_row(rng, payment) for payment in rng.sample(payments, 80)
        ],
        "merchant_info": [_random_merchant(rng, i) for i in range(6)],
        "profile_changes": _shuffle_with_duplicates(
            rng, [_random_profile_change(rng, i) for i in range(70)]
        ),
        "device_fingerprints": _shuffle_with_duplicates(
            rng, [_random_device_fingerprint(rng, i) for i in range(50)]
        ),
        "fraud_intel": _shuffle_with_duplicates(
            rng, [_random_threat_report(rng, i) for i in range(12)]
        ),
        "ml_predictions": _shuffle_with_duplicates(
            rng, [_random_prediction(rng, rng.choice(payments)) for _ in range(500)]
        ),
        "fraud_labels": [
            {
                "label_id": i,
                "transaction_id": rng.randrange(-20, 620),
                "is_fraud": rng.random() < 0.4,
            }
            for i in range(400)
        ],
        "order_events": [_random_order(rng, i) for i in range(400)],
        "landed_messages": _shuffle_with_duplicates(
            rng, [row for i in range(150) for row in _messages(rng, i)]
        ),
        "customer_cdc": _shuffle_with_duplicates(
            rng, [_random_cdc_event(rng, i) for i in range(120)]
        ),
        "metric_samples": _shuffle_with_duplicates(rng, _random_metric_samples(rng)),
    }


def _shuffle_with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_time_offset(rng: Random) -> int:
    return (
        rng.choice(_BASE_OFFSETS_MS)
        + rng.choice(_STEP_OFFSETS_MS)
        + rng.choice([0, 0, 1, 999])
    )


def _random_payment(rng: Random, transaction_id: int) -> dict:
    choice = rng.choice
    offset_ms = _random_time_offset(rng)
    return make_payment(
        transaction_id,
        offset_ms,
        "9999999999999.99" if transaction_id % 97 == 0 else choice(_AMOUNTS),
        user_id=choice(_USER_IDS),
        merchant_id=rng.randrange(8),
        currency=choice([None, "EUR"]),
        payment_method=choice([None, "CRYPTO", "crypto", "DEBIT_CARD"]),
        card_last_four=choice(
            [None, "", "0042", "0042", "42", "0000111122223333", "💳💳💳💳💳"]
        ),
        transaction_type=choice([None, "REFUND", " REFUND"]),
        status=choice(["APPROVED", "LOST"]),
        ip_address=choice(_IP_ADDRESSES),
        device_id=choice(_DEVICE_IDS),
        latitude=choice(_COORDINATES),
        longitude=choice([*_COORDINATES, 180.0, -179.9]),
        received_at=T0
        + offset_ms
        + choice([-3000, 0, 10, 11, 1000, 5000, 6000, 64_999, 65_000, 2 * DAY]),
    )


def _random_ledger_row(rng: Random, payment: dict) -> dict:
    text_fields = dict.fromkeys(
        ["merchant_name", "merchant_category", "location", "device_id", "ip_address"],
        'some, "text"',
    )
    return {
        **text_fields,
        "transaction_id": payment["transaction_id"] + rng.choice([0, 0, 1000]),
        "user_id": rng.choice([payment["user_id"], 3]),
        "amount": rng.choice([Decimal("9.99"), Decimal(0), Decimal(1_000_000)]),
        "merchant_id": 99,
        "transaction_type": "purchase",
        "created_at": rng.choice(
            [
                None,
                *(
                    millis_to_datetime(T0 + days * DAY + 0.5)
                    for days in (0, 39, 41, 42, 43)
                ),
            ]
        ),
        "processed_flag": rng.choice([None, "N", "N", "n", "N ", "Y"]),
    }


def _random_merchant(rng: Random, merchant_id: int) -> dict:
    attributes = {
        "merchant_name": "Shop",
        "merchant_category": rng.choice(["food", "unknown", ""]),
        "country": "XX",
    }
    return {
        "merchant_id": merchant_id,
        **attributes,
        "created_at": rng.choice(
            [None, millis_to_datetime(-5), millis_to_datetime(T0 + 39 * DAY)]
        ),
    }


def _random_profile_change(rng: Random, change_seq: int) -> dict:
    choice = rng.choice
    document = {
        "email": choice([None, "", "someone@example.invalid"]),
        "account_age_days": choice([None, -1, 0, 1, 6, 7, 29, 30]),
        "kyc_verified": choice([None, True, False]),
        "risk_score": choice([None, -14, 0, 70, 74, 640]),
        "country": choice([None, "XX"]),
        "total_transactions": choice([None, 0, -2, 7]),
        "total_amount_lifetime": choice([None, Decimal(0), Decimal("70.10")]),
        "updated_at": choice(
            [None, T0 + _random_time_offset(rng), T0 + _random_time_offset(rng)]
        ),
    }
    operation = choice(
        ["insert", "update", "update", "replace", "delete", "delete", "UPDATE"]
    )
    return make_profile_change(
        change_seq,
        choice([None, *_USER_IDS]),
        operation,
        **choice([{}, document, document, document]),
    )


def _random_device_fingerprint(rng: Random, log_offset: int) -> dict:
    flags = {
        flag: rng.choice([None, True, False, False])
        for flag in ("is_vpn", "is_proxy", "is_tor")
    }
    attributes = {
        "last_seen_at": rng.choice([None, T0 + _random_time_offset(rng)]),
        "risk_level": rng.choice([None, "", "HIGH"]),
    }
    return {
        "log_offset": log_offset,
        "device_id": rng.choice(_DEVICE_IDS),
        "user_id": rng.choice([None, *_USER_IDS]),
        **flags,
        **attributes,
    }


def _random_threat_report(rng: Random, log_offset: int) -> dict:
    return {
        "log_offset": log_offset,
        "indicator_value": rng.choice([None, *_IP_ADDRESSES[2:]]),
        "indicator_type": rng.choice([None, "IP", "ip", "CARD"]),
        "threat_level": rng.choice([None, "HIGH", "LOW", "SEVERE"]),
        "confidence_score": rng.choice([None, 0.5]),
    }


def _random_prediction(rng: Random, payment: dict) -> dict:
    choice = rng.choice
    return prediction(
        payment["transaction_id"] + choice([0, 0, 0, 0, 600]),
        choice([0.0, 0.1, 0.3, 0.4, 0.6, 0.7, 0.7, 0.8, 0.9, 1.0]),
        payment["created_at"]
        - T0
        + choice([-0.5, 0, 0, 300_000, 300_000.5, 300_001, DAY]),
        model_version=choice(["1", "1", "1.0"]),
        feature_importance={
            name: choice([None, math.nan, -0.5, 0.0, 0.5])
            for name in rng.sample("aAbé", choice([0, 2, 3]))
        },
        inference_latency_ms=choice([None, -1, 0, 1, 2, 500, 501]),
    )


def _random_order(rng: Random, log_offset: int) -> dict:
    choice = rng.choice
    address = {
        "city": choice(["City_1", "City_1", "City\n1", "city_1", "unknown", None]),
        "state": choice(["AA", "AA", "Ä", None]),
    }
    return make_order(
        log_offset,
        choice(
            [
                None,
                *[
                    choice([0, 0, 0, -T0, -T0 - HOUR])
                    + choice([0, 0, 1, -1, 299_999, 300_000, 20 * MINUTE])
                ]
                * 9,
            ]
        ),
        choice(
            [
                None,
                -2.675,
                0.1,
                0.3,
                0.5,
                0.7,
                2.675,
                200.0,
                200.005,
                333.3,
                500.0,
                512.125,
            ]
        ),
        orderid=choice([None, rng.randrange(200)]),
        itemid=choice([None, *"abcdeÉ"]),
        address=choice([None, *[{**address, "zipcode": choice([1, 1, 1, None])}] * 7]),
    )


def _messages(rng: Random, index: int) -> list[dict]:
    def maybe_corrupt(record: dict) -> dict:
        field_name = rng.choice(list(record))
        without_field = {
            key: value for key, value in record.items() if key != field_name
        }
        return rng.choice(
            [
                record,
                record,
                without_field,
                {**record, field_name: rng.choice(_JSON_VALUES)},
            ]
        )

    def random_batch(record: dict) -> list:
        return [
            rng.choice([maybe_corrupt(record), rng.choice(_JSON_VALUES)])
            for _ in range(rng.randrange(4))
        ]

    order = rng.choice(
        [
            _random_order(rng, index),
            make_order(index, rng.choice([0, 1, 299_999, 300_000]), 250.125),
        ]
    )
    event = {"event_id": "e", "event_type": "login", "occurred_at": T0}
    fields = maybe_corrupt({"status": "open", "Owner": None, "émail": "x"})
    documents = {
        "orders": maybe_corrupt(
            {**order, "address": order["address"] and maybe_corrupt(order["address"])}
        ),
        "transactions-short": maybe_corrupt(
            {
                "transaction_id": rng.randrange(560, 620),
                "amount": -1.005,
                "currency": "EUR",
                "latitude": 3,
            }
        ),
        "threat-feed": maybe_corrupt(
            {
                "threats": random_batch(
                    {
                        "indicator_value": "x",
                        "first_reported_at": T0,
                        "confidence_score": 1,
                    }
                )
            }
        ),
        "webhook-events": rng.choice([maybe_corrupt(event), random_batch(event)]),
        "crm-changes": maybe_corrupt(
            {
                "entity": rng.choice(["Case", "Account", "case"]),
                "record_id": "r",
                "change_type": "DELETE",
                "replay_id": 4,
                "fields": fields,
            }
        ),
    }
    rows = []
    for topic, document in documents.items():
        body = json.dumps(
            document, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        ).encode()
        malformed_bodies = [
            body[:-1],
            body + b"]",
            body + body,
            body + b",1",
            b"\xff" + body,
            b"[" + body + b"]",
            b"null",
            b" ",
            b"",
        ]
        payload = (WIRE_FORMAT_HEADER if topic == "orders" else b"") + rng.choice(
            [*[body] * 30, b" " + body + b"\n", *malformed_bodies]
        )
        rows.append(
            make_message(
                topic,
                index // 2,
                rng.choice([*[payload] * 30, None, payload[1:]]),
                partition_id=index % 2,
            )
        )
    return rows


def _random_cdc_event(rng: Random, log_position: int) -> dict:
    return {
        "log_position": log_position,
        "source_db": rng.choice(
            ["customer_db", "customer_db", "customer_db", "CUSTOMER_DB"]
        ),
        "source_table": rng.choice(["customers", "accounts", "kyc_data", "sessions"]),
        "row_key": rng.randrange(8),
        "op": rng.choice([None, *"rcuudx"]),
        "after_image": rng.choice(
            [
                None,
                "",
                f'{{"version": {log_position}}}',
                f'{{"version": {log_position}}}',
            ]
        ),
        "ts_ms": rng.choice([None, T0 - log_position]),
    }


def _random_metric_samples(rng: Random) -> list[dict]:
    """Generate time series that cross midnight. Choices are increments for counters and sustained values for gauges."""
    gauges = [
        ("up", {"job": "kafka-brokers"}, [0, 1]),
        ("up", {"job": "schema-registry"}, [0, 1]),
        (
            "kafka_consumer_lag",
            {"topic": "a,cluster=b", "topic-": "z"},
            [10_000, 10_001],
        ),
        ("kafka_consumer_lag", {"topic": "c"}, [0, 10_001]),
        ("node_filesystem_avail_bytes", {}, [9, 10]),
        ("node_filesystem_size_bytes", {}, [0, 100, 100]),
        ("node_memory_MemAvailable_bytes", {}, [14, 15]),
        ("node_memory_MemTotal_bytes", {}, [100]),
        ("ml_model_recall", {}, [0.5]),
    ]
    bucket_bounds = [
        "0.1",
        "0.5",
        "1",
        "1.0",
        "5e0",
        "+Inf",
        "0",
        "-1",
        "NaN",
        "Infinity",
        "fast",
        None,
    ]
    counters = [
        ("fraud_alerts_total", {"severity": "CRITICAL"}, [0, 5, 20]),
        ("fraud_alerts_total", {"severity": "LOW"}, [3000, 4000]),
        ("fraud_false_positives_total", {}, [1000, 1500]),
        ("fraud_decisions_total", {"decision": "BLOCK"}, [1]),
        ("fraud_decisions_total", {}, [2]),
        ("node_cpu_seconds_total", {"mode": "idle", "instance": "n"}, [0.25, 5.5]),
        ("node_cpu_seconds_total", {"mode": "user", "instance": "n"}, [9.5]),
        *(
            (
                "transaction_processing_duration_seconds_bucket",
                {"le": le},
                [0, 0, 19, 20],
            )
            for le in bucket_bounds
        ),
    ]
    rows = []
    for base_labels in (
        {"cluster": "a", "service": "s"},
        {"cluster": "", "service": None},
    ):
        for name, labels, choices in gauges + counters:
            seconds, value = -1500.0, choices[0]
            while seconds < 1500:
                seconds += rng.choice(
                    [*[30] * 12, *[15] * 6, 0, 0.000001, 29.999999, 300]
                )
                if (name, labels, choices) in counters:
                    value = (value if rng.random() < 0.97 else 0) + rng.choice(choices)
                elif rng.random() < 0.1:
                    value = rng.choice(choices)
                shuffled_labels = rng.sample(
                    list({**base_labels, **labels}.items()),
                    len(base_labels) + len(labels),
                )
                rows.append(
                    sample(
                        name,
                        seconds,
                        rng.choice([*[value] * 20, None, math.nan, math.inf]),
                        **dict(shuffled_labels),
                    )
                )
    return rows
