"""Structured Streaming jobs: continuous ingest, minute rollup and error alerts.

Each job writes through ``foreachBatch`` into a folder partitioned by the
micro-batch id (``batch_id``), overwriting only that batch's partitions.
Spark replays a failed micro-batch with the same input offsets, so a replay
rewrites the same partitions: together with the checkpointed offsets this
makes the output exactly-once across stops and restarts.
"""
