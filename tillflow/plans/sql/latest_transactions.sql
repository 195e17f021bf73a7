SELECT (row_number() OVER (ORDER BY ingest_seq DESC))::INT AS position, *
FROM retail_transactions
QUALIFY position <= 20
