"""Structured Streaming jobs: file streams processed once per batch.

Every job reads a landing folder with ``readStream``, runs
``trigger(availableNow=True)`` and does its work in ``foreachBatch``.  Each
micro-batch writes its output as a new attempt folder below ``batch_id=N``,
and readers keep only the latest attempt of each batch, so a batch that is
retried after a failure replaces its earlier attempt for every reader
without deleting anything; the checkpoint records which input files were
consumed, so a restart neither loses nor repeats input.  Input files are
never deleted.
"""
