"""sparkcast: time-series preparation, forecasting and scoring as Spark DataFrame jobs.

Subpackages:

* ``sources``   – readers that turn raw exports (meter readings, trade bins, panel lines,
  packed series, endpoint logs, images, class names, labelled rows, run logs) into typed frames.
* ``operators`` – keyed, order-aware DataFrame operators: resampling, fills, differencing,
  lags, windows, scaling, chronological splits, shards and batches.
* ``functions`` – column expressions: array math, image tensors, JSON encode/decode,
  likelihoods and error metrics.
* ``models``    – autoregression, per-group fitting, NumPy network kernels trained
  data-parallel over partitions, MLlib trees.
* ``plans``     – the named jobs, one function ``(spark, tables_dir) -> DataFrame`` each.
* ``streaming`` – Structured Streaming versions of bucket sums and scoring.
"""

__version__ = "0.1.0"
