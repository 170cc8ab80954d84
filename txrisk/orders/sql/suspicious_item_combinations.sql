WITH entries AS (
    SELECT DISTINCT (city, zipcode, floor(o.ordertime / 300000)) AS basket, itemid,
           bool_or(decision <> 'APPROVE') OVER (PARTITION BY basket) AS flagged
    FROM ${flat_orders} o
    JOIN ${order_history_scores} USING (log_offset)
    WHERE o.ordertime IS NOT NULL AND itemid IS NOT NULL AND city IS NOT NULL AND zipcode IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY itemid) AS own FROM entries
)
SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS baskets, count(*) FILTER (a.flagged) AS flagged_baskets,
       baskets * (SELECT count(DISTINCT basket) FROM entries) / (a.own * b.own) AS lift
FROM counted a
JOIN counted b ON a.basket = b.basket AND a.itemid < b.itemid
GROUP BY item_a, item_b, a.own, b.own
HAVING baskets >= 2 AND flagged_baskets >= 1
