"""fundusflow: Spark jobs that prepare graded eye-image and tokenised-question datasets,
train and score linear classifier heads on them, and evaluate the runs.

Every public function takes and returns Spark DataFrames (or Columns) so that the work runs on
executors and Catalyst plans it; Python runs inside tasks only for pixel work and model math,
through Arrow batches.
"""

__version__ = "0.1.0"
