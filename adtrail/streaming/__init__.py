"""Incremental maintenance of the marts: batch upserts and Structured Streaming jobs.

``state`` holds the storage pieces (bucketed tables replaced bucket by bucket,
append-only input stores, an applied-batch log).  ``upsert`` keeps the
attribution mart, the per-platform daily spend and the campaign cost mart
current as batches of input rows arrive.  ``streams`` runs the same logic, and
plain stateful aggregations, as checkpointed streaming queries.
"""
