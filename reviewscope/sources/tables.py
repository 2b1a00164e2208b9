"""Source tables: declared schemas and readers.

Tables are addressed as ``<data_dir>/<name>.parquet``. Folders of CSV, JSON and Parquet
files are read by ``reviewscope.sources.files``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source tables of a feedback drop, by role and source key.
REVIEW_TABLES = {"app": "app_reviews", "game": "game_reviews"}
SOURCE_TABLES = ("app_info", "game_info", "app_reviews", "game_reviews")


_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "double": T.DoubleType(),
          "timestamp": T.TimestampType()}


def _schema(ddl: str) -> T.StructType:
    """StructType from 'name type, name type, ...' (no session needed)."""
    fields = [f.split() for f in ddl.split(",")]
    return T.StructType([T.StructField(name, _TYPES[dtype]) for name, dtype in fields])


DECLARED_SCHEMAS: dict[str, T.StructType] = {
    "app_info": _schema(
        "app_id bigint, app_name string, description string, score double, ratings_count bigint, "
        "downloads bigint, content_rating string, section string, categories string, developer string, "
        "price double, updated_at string"),
    "game_info": _schema(
        "game_id bigint, game_name string, description string, score double, ratings_count bigint, "
        "downloads bigint, content_rating string, section string, categories string, developer string, "
        "updated_at string"),
    "app_reviews": _schema(
        "app_id bigint, review_text string, review_score bigint, review_date string, helpful_count bigint, "
        "app_version string, language string, country string, crawled_at timestamp"),
    "game_reviews": _schema(
        "game_id bigint, review_text string, review_score string, review_date string, helpful_count bigint, "
        "crawled_at timestamp"),
    "sentiment_lexicon": _schema("word string, valence double"),
    "stop_words": _schema("word string"),
    "questions": _schema("question_id bigint, question string, asked_at timestamp"),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema, if it has one."""
    schema = DECLARED_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; a store that can't be asked raises its error."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)
