"""Structured Streaming jobs: files arriving in a folder are processed in
micro-batches, progress is checkpointed, and every sink write is keyed by
the batch id so a replayed batch replaces, never repeats, its output."""
