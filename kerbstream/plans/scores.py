"""Jobs that parse ``id name score`` lines and register them as SQL temp views."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kerbstream.operators.records import filter_valid_records, rejected
from kerbstream.plans.formats import SCORE
from kerbstream.sources import feeds
from kerbstream.sources.feeds import Source
from kerbstream.sources.files import delimited_format, read_lines
from kerbstream.streaming.job import Run, StreamJob

log = logging.getLogger(__name__)


def score_file_table(
    spark: SparkSession,
    source: str,
    *,
    columns: str = "person_id int, person_name string, score double",
    separator: str = " ",
    view: str = "scores",
    rejects_path: str | None = None,
) -> DataFrame:
    """Register the delimited file or directory ``source`` as the typed temp view ``view`` and return its rows.

    Invalid lines go to the view ``<view>_rejected`` with a reason, and are also written to ``rejects_path`` if set.
    """
    parsed = delimited_format(columns, separator).parse(read_lines(spark, source))
    rejects = _register_view(rejected(parsed, "line"), f"{view}_rejected")
    if rejects_path is not None:
        rejects.write.parquet(rejects_path)
    return _register_view(filter_valid_records(parsed).drop("line"), view)


def passing_scores_stream(
    spark: SparkSession,
    source: Source,
    run: Run = Run(),
    *,
    person_id: int = 1,
    pass_mark: float = 60.0,
    view: str = "live_scores",
) -> DataFrame:
    """Emit one person's scores above ``pass_mark`` as an append-only stream."""
    job = StreamJob(spark, source, run)
    scores = _register_stream_view(job, view)
    return job.append(
        scores.where(col("person_id") == person_id).where(col("score") > pass_mark)
    )


def live_row_count(
    spark: SparkSession, source: Source, run: Run = Run(), *, view: str = "live_scores"
) -> DataFrame:
    """Maintain a running count of valid score lines using SQL on the streaming view ``view``."""
    job = StreamJob(spark, source, run)
    _register_stream_view(job, view)
    counts = job.deliver(
        spark.sql("SELECT count(*) AS n_rows FROM IDENTIFIER(:view)", {"view": view})
    ).output()
    # The output holds the count after each batch. The count never decreases, so the maximum is the latest.
    return counts.agg(coalesce(F.max("n_rows"), lit(0)).alias("n_rows"))


def _register_stream_view(job: StreamJob, view: str) -> DataFrame:
    parsed = SCORE.parse(job.read(feeds.SCORE_LINES))
    return _register_view(filter_valid_records(parsed).drop("line"), view)


def _register_view(df: DataFrame, view: str) -> DataFrame:
    df.createOrReplaceTempView(view)
    log.info("table %s has the schema %s", view, df.schema.simpleString())
    return df.sparkSession.table(view)
