"""Structured Streaming versions of the feed jobs.

Each job reads its feed as a file stream from a landing folder, keeps per-key state in
Spark's state store (checkpointed, so a restart resumes where it stopped), and writes the
keys that changed in each micro-batch to ``<out_dir>/changes/batch_id=<n>``.  A replayed
batch overwrites its own folder, so nothing is applied twice.  ``compact`` steps turn the
changes into the final table.  No watermark is set: late events are never dropped.
"""
