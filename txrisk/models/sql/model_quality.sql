SELECT model_name, model_version,
       count(*) FILTER (fraud_probability >= 0.7 AND is_fraud) AS true_positives,
       count(*) FILTER (fraud_probability >= 0.7 AND NOT is_fraud) AS false_positives,
       count(*) FILTER (fraud_probability < 0.7 AND NOT is_fraud) AS true_negatives,
       count(*) FILTER (fraud_probability < 0.7 AND is_fraud) AS false_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy,
       true_positives / nullif(true_positives + false_positives, 0) AS "precision",
       true_positives / nullif(true_positives + false_negatives, 0) AS recall,
       2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1
FROM ${current_predictions}
JOIN ${verdicts} USING (transaction_id)
GROUP BY model_name, model_version
