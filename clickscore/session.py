"""Session settings and the shared work folder.

Jobs that must write intermediate tables (stream checkpoints, exported
landing files, published model versions) place them under the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared storage on a
cluster; a machine-local temporary folder is used only when Spark runs in
local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a scoring deployment should run with. Times are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "clickscore", master: str | None = None, **conf) -> SparkSession:
    """A SparkSession with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). In
    local mode without one, a fresh temporary folder is made and registered;
    on a cluster a missing setting is an error, because a local folder would
    not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    root = tempfile.mkdtemp(prefix="clickscore-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/clickscore/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def conf_set(spark: SparkSession, **conf) -> Iterator[None]:
    """Session settings for the queries made inside the block; ``__`` stands for a dot in their names."""
    names = {key: key.replace("__", ".") for key in conf}
    before = {name: spark.conf.get(name, None) for name in names.values()}
    for key, name in names.items():
        spark.conf.set(name, str(conf[key]))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def brief_shuffles(spark: SparkSession):
    """Queries made inside the block free their shuffle files when they end, not when the driver next collects garbage.

    It suits operators of many steps that each keep their result. A DataFrame handed
    out to be read several times should be made outside.
    """
    return conf_set(spark, spark__sql__classic__shuffleDependency__fileCleanup__enabled="true")
