"""Streams of fetched listing responses."""

from pyspark.sql import DataFrame

from citypulse.operators.crawl import fetch_errors


def start_fetch_error_log(response_stream: DataFrame, log_dir: str, checkpoint: str,
                          trigger: dict | None = None):
    """Append every failed fetch to a Parquet log as responses arrive.

    The file sink commits each micro-batch once (its log lives next to the
    data), so a restarted stream neither repeats nor loses rows.
    """
    return (
        fetch_errors(response_stream).writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start(log_dir)
    )
