-- Without the requests, as any packing of the ids will do.
SELECT transaction_id, fraud_score FROM ${fraud_scores} WHERE decision = 'BLOCK'
