"""Session-level helpers: where jobs may write, and how input tables are found.

Jobs that persist intermediate or published data write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors, so written tables survive the loss of any executor. Every run takes
a fresh sub-folder, so concurrent or repeated runs never touch each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    When neither is set, a folder below ``spark.sql.warehouse.dir`` is used and
    registered as the context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_postpulse_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/postpulse/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Tables:
    """Named Parquet input tables below one folder: ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def landing_posts(self) -> DataFrame:
        return self.load("landing_posts")

    @property
    def geo_posts(self) -> DataFrame:
        return self.load("geo_posts")

    @property
    def cities(self) -> DataFrame:
        return self.load("cities")

    @property
    def search_terms(self) -> DataFrame:
        return self.load("search_terms")

    @property
    def country_manifest(self) -> DataFrame:
        return self.load("country_manifest")

    @property
    def stop_words(self) -> DataFrame:
        return self.load("stop_words")

    @property
    def post_annotations(self) -> DataFrame:
        return self.load("post_annotations")

    @property
    def sentiment_labels(self) -> DataFrame:
        return self.load("sentiment_labels")

    @property
    def sentiment_docs(self) -> DataFrame:
        return self.load("sentiment_docs")

    @property
    def api_responses(self) -> DataFrame:
        return self.load("api_responses")
