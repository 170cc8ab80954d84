-- One finite value per series and instant. "tags" lists the labels as key=value, in the order of their keys.
SELECT name, [e.key || '=' || e.value FOR e IN list_sort(map_entries(labels)) IF e.value <> ''] AS tags,
       epoch_us(ts) AS micros, max(value) AS value
FROM metric_samples
WHERE isfinite(value)
GROUP BY ALL
