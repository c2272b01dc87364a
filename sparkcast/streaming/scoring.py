"""Streaming scoring of labelled-row files with a saved model (stateless, append)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sparkcast.models.tree import load, save, score
from sparkcast.session import new_subdir
from sparkcast.streaming import run_to_end, table_stream


def start_stream_scoring(spark: SparkSession, source: str, model_path: str, sink: str, checkpoint: str,
                         schema, max_files: int | None = None):
    """Score rows of the scoring files as they arrive; predictions are appended to a
    Parquet sink whose commit log makes a restarted query write each file once."""
    model = load(model_path)
    rows = table_stream(spark, source, schema, max_files).where(F.col("file_name").startswith("score/"))
    scored = score(model, rows, ["file_name", "line_no"])
    return (scored.writeStream.outputMode("append").format("parquet").option("path", sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def tabular_stream_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the tree, stream the scoring rows through it and return the sink."""
    from sparkcast.plans.tabular import fit_tree_job
    _run, _leaves, model, _train = fit_tree_job(spark, tables_dir)
    base = new_subdir(spark, "tabular-stream")
    save(model, f"{base}/model")
    src = f"{tables_dir}/tabular_rows.parquet"
    run_to_end(start_stream_scoring(spark, src, f"{base}/model", f"{base}/sink", f"{base}/checkpoint",
                                    spark.read.parquet(src).schema))
    return spark.read.parquet(f"{base}/sink").select("file_name", "line_no", "predicted_label")
