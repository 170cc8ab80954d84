WITH factors AS (
    SELECT *, [
        if(amount > 5000, 'LARGE_AMOUNT', NULL),
        if(NOT kyc_verified, 'UNVERIFIED_USER', NULL),
        if(account_age_days < 7, 'NEW_ACCOUNT', NULL),
        if(is_vpn OR is_proxy OR is_tor, 'SUSPICIOUS_DEVICE', NULL),
        if(txn_count_5m > 10, 'HIGH_VELOCITY', NULL),
        if(user_risk_score > 70, 'HIGH_USER_RISK', NULL),
        if(card_unique_users > 3, 'CARD_SHARING', NULL)
    ] AS risk_factors
    FROM ${transactions_enriched}
), sufficient AS (
    SELECT transaction_id
    FROM (SELECT transaction_id, amount, unnest(risk_factors) AS factor FROM factors)
    WHERE CASE factor WHEN 'UNVERIFIED_USER' THEN amount > 1000 WHEN 'NEW_ACCOUNT' THEN amount > 500
                      ELSE factor IS NOT NULL END
)
SELECT transaction_id, user_id, amount, 'HIGH_RISK_PATTERN' AS alert_type,
       CASE WHEN amount > 10000 THEN 'CRITICAL' WHEN amount > 5000 THEN 'HIGH' WHEN amount > 1000 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity,
       risk_factors, created_at
FROM factors
SEMI JOIN sufficient USING (transaction_id)
