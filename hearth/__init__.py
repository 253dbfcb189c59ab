"""hearth: clean and publish batches of cardiac screening records with Apache Spark.

Batch files land in an inbox; each is read against a declared schema, deduplicated within the
file, stripped of incomplete and invalid rows, staged as Parquet and published into one table
partitioned by batch. A ledger records progress so reruns and replays add nothing. Seeded,
distributed contamination operators make dirty test batches from a clean table at full scale.
"""
