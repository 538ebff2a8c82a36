"""collospark: word-association (collocation) analytics on Spark.

Builds per-period word-pair counts from 2-gram count files, scanned pages or
corpus releases, scores every pair by normalized pointwise mutual information
(NPMI), keeps the pairs that pass an absolute or relative threshold and ranks
them.  Every step is a ``DataFrame -> DataFrame`` function made of built-in
Spark expressions, so Catalyst plans the whole run as one job.
"""

from collospark.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
