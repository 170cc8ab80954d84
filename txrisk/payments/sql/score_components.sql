-- The score of each row of "scored_inputs", which the including statement defines.
SELECT transaction_id, user_id, amount, merchant_id,
       CASE WHEN amount > 10000 THEN 30 WHEN amount > 5000 THEN 20 WHEN amount > 1000 THEN 10
            ELSE 0 END AS amount_score,
       if(kyc_verified IS FALSE, 15, 0) AS kyc_score,
       CASE WHEN account_age_days < 1 THEN 20 WHEN account_age_days < 7 THEN 15 WHEN account_age_days < 30 THEN 10
            ELSE 0
       END AS account_age_score,
       CASE WHEN is_tor THEN 25 WHEN is_vpn OR is_proxy THEN 15 ELSE 0 END AS device_score,
       CASE WHEN txn_count_5m > 20 THEN 20 WHEN txn_count_5m > 10 THEN 15 WHEN txn_count_5m > 5 THEN 10 ELSE 0
       END AS velocity_score,
       trunc(coalesce(user_risk_score, 0) / 5) + 0.0 AS user_risk_score_normalized,
       amount_score + kyc_score + account_age_score + device_score + velocity_score + user_risk_score_normalized
           AS fraud_score,
       CASE WHEN fraud_score >= 70 THEN 'BLOCK' WHEN fraud_score >= 50 THEN 'REVIEW'
            WHEN fraud_score >= 30 THEN 'CHALLENGE' ELSE 'APPROVE' END AS decision,
       created_at
FROM scored_inputs
