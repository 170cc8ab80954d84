-- History and score of the "numbered_orders" that the including statement defines; "place" tells them apart.
WITH keyed AS (
    SELECT *, coalesce(city, 'unknown') || '_' || coalesce(zipcode::VARCHAR, 'unknown') AS user_key,
           coalesce(orderunits, 0) AS amount
    FROM numbered_orders
), history AS (
    SELECT o.place, count(h.place) AS recent_count, round(coalesce(fsum(h.amount), 0), 6) AS recent_total
    FROM keyed o
    LEFT JOIN keyed h ON h.user_key = o.user_key AND h.ordertime > o.ordertime - 300000 AND h.ordertime <= o.ordertime
                     AND (h.ordertime, h.place) < (o.ordertime, o.place)
    GROUP BY o.place
), explained AS (
    SELECT *, round(amount::VARCHAR::DECIMAL(38, 18), 2) AS amount_text,
           round(recent_total::VARCHAR::DECIMAL(38, 18), 2) AS total_text,
           list_filter([
               CASE WHEN amount > 500 THEN {points: 40, reason: 'High order value: $' || amount_text}
                    WHEN amount > 200 THEN {points: 20, reason: 'Medium-high order value: $' || amount_text} END,
               CASE WHEN recent_count > 10
                    THEN {points: 40, reason: 'High velocity: ' || recent_count || ' orders in 5min'}
                    WHEN recent_count > 5 THEN {points: 20,
                         reason: 'Medium velocity: ' || recent_count || ' orders in 5min'}
               END,
               CASE WHEN recent_total > 1000 THEN {points: 30, reason: 'High total in window: $' || total_text} END
           ], lambda factor: factor IS NOT NULL) AS factors
    FROM keyed JOIN history USING (place)
)
SELECT *, coalesce(list_sum([factor.points FOR factor IN factors]), 0)::INTEGER AS fraud_score,
       CASE WHEN fraud_score >= 70 THEN 'BLOCK' WHEN fraud_score >= 50 THEN 'REVIEW' ELSE 'APPROVE' END AS decision,
       [factor.reason FOR factor IN factors] AS reasons
FROM explained
