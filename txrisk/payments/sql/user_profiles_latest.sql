-- arg_max passes over nulls, column by column.
SELECT user_id,
       arg_max(email, change_seq) AS email,
       arg_max(account_age_days, change_seq) AS account_age_days,
       arg_max(kyc_verified, change_seq) AS kyc_verified,
       arg_max(risk_score, change_seq) AS risk_score,
       arg_max(country, change_seq) AS country,
       arg_max(total_transactions, change_seq) AS total_transactions,
       arg_max(total_amount_lifetime, change_seq) AS total_amount_lifetime
FROM ${profile_change_feed}
WHERE user_id IS NOT NULL
GROUP BY user_id
