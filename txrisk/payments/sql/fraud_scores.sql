WITH scored_inputs AS ${transactions_enriched}
SELECT * FROM ${score_components}
