-- However deliveries are grouped, the stream ends up with the batch table.
SELECT * FROM fact_clickstream
