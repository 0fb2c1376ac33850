"""ledgerline: change-data-capture loading on Spark.

Turns append-only logs of JSON change events into typed current-state tables:
discover keys and column types, add columns as the source grows, keep the
newest change per key, repair values the source did not send, and apply
inserts, updates and soft deletes as checkpointed batch loads or as a
Structured Streaming job, with a run log of every load.
"""
