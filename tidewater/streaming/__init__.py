"""Structured Streaming jobs: file-stream ingest and continuously kept reports.

Every query keeps its progress and state in a checkpoint folder, so a
stopped query restarted on the same checkpoint continues where it left
off: no input is lost and none is counted twice.  Results are written per
micro-batch by ``foreachBatch`` into folders named by the batch id, so a
batch replayed after a failure overwrites its own output instead of
adding to it.
"""
