WITH binned AS (
    SELECT *, date_trunc('week', made_at)::DATE AS week_start,
           len([cut FOR cut IN range(1, 10) IF fraud_probability >= cut / 10]) AS bin
    FROM ${current_predictions}
), weeks AS (
    SELECT model_name, model_version, week_start, count(*) AS predictions, avg(fraud_probability) AS mean_probability,
           histogram(bin) AS week_bins
    FROM binned GROUP BY ALL
), baselines AS (
    SELECT model_name, model_version, count(*) AS baseline_size, histogram(bin) AS baseline_bins
    FROM binned WHERE made_at >= '2025-03-03' AND made_at < '2025-03-17' GROUP BY ALL
), shares AS (
    SELECT *, (coalesce(week_bins[bin], 0) + 1) / (predictions + 10) AS w,
           (coalesce(baseline_bins[bin], 0) + 1) / (baseline_size + 10) AS r
    FROM (SELECT *, unnest(range(10)) AS bin FROM weeks LEFT JOIN baselines USING (model_name, model_version))
)
SELECT model_name, model_version, week_start, predictions, mean_probability, sum((w - r) * ln(w / r)) AS psi
FROM shares
GROUP BY ALL
