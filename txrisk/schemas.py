"""Input table schemas. Time columns of type ``bigint`` hold epoch milliseconds."""

TABLE_SCHEMAS = {
    "transactions_raw": """
        transaction_id bigint, user_id bigint, merchant_id bigint, amount decimal(15,2), currency string,
        payment_method string, card_last_four string, transaction_type string, status string, ip_address string,
        device_id string, user_agent string, latitude double, longitude double, created_at bigint, received_at bigint
    """,
    "ledger_transactions": """
        transaction_id bigint, user_id bigint, amount decimal(10,2), merchant_id bigint, merchant_name string,
        merchant_category string, transaction_type string, location string, device_id string, ip_address string,
        created_at timestamp, updated_at timestamp, processed_flag string
    """,
    "merchant_info": """
        merchant_id bigint, merchant_name string, merchant_category string, risk_level string, country string,
        created_at timestamp
    """,
    "profile_changes": """
        change_seq bigint, operation_type string, user_id bigint,
        full_document struct<
            email: string, phone: string, account_age_days: int, kyc_verified: boolean, risk_score: int,
            country: string, preferred_currency: string, total_transactions: int,
            total_amount_lifetime: decimal(15,2), last_login_at: bigint, updated_at: bigint>
    """,
    "device_fingerprints": """
        log_offset bigint, device_id string, user_id bigint, device_type string, os string, browser string,
        is_vpn boolean, is_proxy boolean, is_tor boolean, risk_level string, first_seen_at bigint, last_seen_at bigint
    """,
    "fraud_intel": """
        log_offset bigint, indicator_id string, indicator_type string, indicator_value string, threat_level string,
        threat_category string, first_reported_at bigint, confidence_score double
    """,
    "ml_predictions": """
        transaction_id bigint, model_name string, fraud_probability double, prediction_class string,
        feature_importance map<string, double>, model_version string, prediction_timestamp timestamp,
        inference_latency_ms int
    """,
    "fraud_labels": """
        label_id bigint, transaction_id bigint, is_fraud boolean, label_source string, labeled_at timestamp
    """,
    "order_events": """
        log_offset bigint, orderid bigint, ordertime bigint, itemid string, orderunits double,
        address struct<city: string, state: string, zipcode: bigint>
    """,
    "landed_messages": """
        topic string, partition_id bigint, log_offset bigint, record_ts timestamp, message_key string, payload binary
    """,
    "customer_cdc": """
        log_position bigint, source_db string, source_table string, op string, row_key bigint, before_image string,
        after_image string, ts_ms bigint
    """,
    "metric_samples": "name string, labels map<string, string>, ts timestamp, value double",
}

# Decimal type used for all exact sums of payment amounts.
MONEY_TOTAL_TYPE = "decimal(25,2)"
