"""Structured Streaming jobs that keep results current as rows arrive.

Every job runs with a checkpoint folder, so a stopped job resumes from its
last committed micro-batch.  Sinks are written per micro-batch into an
``epoch=<batch id>`` partition with dynamic partition overwrite: a batch
that is replayed after a failure rewrites its own partition, so no row is
lost or written twice.  A sink that writes a micro-batch more than once
persists it for the duration of the sink, so the batch is read once.
"""
