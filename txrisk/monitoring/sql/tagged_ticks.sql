-- Every sample is offered to all ticks of the five minutes from its instant on.
SELECT name, tags, make_timestamp(tick * 30000000) AS tick, arg_max(value, micros) AS value,
       make_timestamp(max(micros)) AS sample_ts
FROM (SELECT *, micros // 30000000 + unnest(range(-1, 12)) AS tick FROM ${clean_samples}) offers
WHERE offers.tick * 30000000 - micros BETWEEN 0 AND 299999999
GROUP BY ALL
