-- The area under the curve from all pairs of a fraudulent and an honest payment.
WITH judged AS (
    FROM ${current_predictions} LEFT JOIN ${verdicts} USING (transaction_id)
), paired AS (
    SELECT model_name, model_version, avg((sign(a.fraud_probability - b.fraud_probability) + 1) / 2) AS auc
    FROM judged a JOIN judged b USING (model_name, model_version)
    WHERE a.is_fraud AND NOT b.is_fraud
    GROUP BY ALL
)
SELECT model_name, model_version, count(*) AS scored, count(is_fraud) AS labelled, count(*) FILTER (is_fraud) AS frauds,
       any_value(auc) AS auc, avg((fraud_probability - is_fraud::INTEGER) ^ 2) AS brier
FROM judged LEFT JOIN paired USING (model_name, model_version)
GROUP BY model_name, model_version
