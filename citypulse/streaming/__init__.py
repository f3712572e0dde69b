"""Structured Streaming versions of the pipeline's jobs.

Every stream keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch.  Sinks are written per batch
id as versions (``citypulse.sources.versions``): a batch that broke off is
written anew, one that was published is skipped when it comes again, and
readers see published versions only, so nothing is lost or counted twice.
"""
