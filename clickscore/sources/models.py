"""Intent-model coefficients: three named doubles per model version.

A model version pairs a vector table with the coefficients fitted on it,
because energy depends on the scale of the vectors. Scoring therefore loads
both by the same version, and refuses to start when the coefficients are
missing or incomplete.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscore.schemas import COEFFICIENT_SCHEMA
from clickscore.sources.files import latest_revision, make_dirs, next_revision, path_exists, rename
from clickscore.sources.vectors import load_vectors, save_vectors

COEFFICIENTS = ("energy_w", "cart_price_w", "intercept")

# The demo profile: when the stored energy weight is below this floor, scoring
# uses these fixed coefficients instead so that all three buckets occur.
DEMO_ENERGY_FLOOR = 0.05
DEMO_INTERCEPT = -3.0
DEMO_ENERGY_W = 0.05
DEMO_CART_PRICE_W = 0.005

PROFILES = ("trained", "demo")


class ModelNotReady(RuntimeError):
    """A model version is absent or has a null coefficient; scoring must not start."""


@dataclass(frozen=True)
class Coefficients:
    version: str
    energy_w: float
    cart_price_w: float
    intercept: float


def model_profile(coeffs: DataFrame) -> DataFrame:
    """Effective coefficients per version and profile ('trained', 'demo').

    'trained' keeps the stored values. 'demo' replaces all three with the
    demo set when energy_w is below the floor; a null energy_w does not
    trigger it, and nulls otherwise stay null.
    """
    rows = coeffs.select(
        "version", *COEFFICIENTS, F.explode(F.array(*[F.lit(p) for p in PROFILES])).alias("profile")
    )
    demo = (F.col("profile") == F.lit("demo")) & F.coalesce(F.col("energy_w") < F.lit(DEMO_ENERGY_FLOOR), F.lit(False))
    return rows.select(
        "version",
        "profile",
        F.when(demo, F.lit(DEMO_INTERCEPT)).otherwise(F.col("intercept")).alias("intercept"),
        F.when(demo, F.lit(DEMO_ENERGY_W)).otherwise(F.col("energy_w")).alias("energy_w"),
        F.when(demo, F.lit(DEMO_CART_PRICE_W)).otherwise(F.col("cart_price_w")).alias("cart_price_w"),
    )


def load_model(coeffs: DataFrame, version: str = "v1") -> DataFrame:
    """The stored coefficients of one version, exactly as stored, as one row.

    Raises ``ModelNotReady`` when the version is absent or a coefficient is null.
    """
    row = coeffs.where(F.col("version") == F.lit(version)).select("version", *COEFFICIENTS)
    found = row.limit(2).collect()
    if not found:
        raise ModelNotReady(f"model version {version!r} not found; train or publish it before scoring")
    missing = [c for c in COEFFICIENTS if found[0][c] is None]
    if missing:
        raise ModelNotReady(f"model version {version!r} has null coefficients {missing}; refusing to score")
    return row


def effective_coefficients(coeffs: DataFrame, version: str = "v1", profile: str = "trained") -> Coefficients:
    """Validated coefficients of one version under a profile, as plan literals."""
    if profile not in PROFILES:
        raise ValueError(f"unknown profile {profile!r}; expected one of {PROFILES}")
    load_model(coeffs, version)
    row = model_profile(coeffs.where(F.col("version") == F.lit(version))).where(
        F.col("profile") == F.lit(profile)
    ).first()
    return Coefficients(version, float(row["energy_w"]), float(row["cart_price_w"]), float(row["intercept"]))


def coefficients_location(store_dir: str, version: str) -> str:
    return f"{store_dir.rstrip('/')}/{version}/coefficients"


def save_coefficients(coeffs_row: DataFrame, store_dir: str, version: str) -> str:
    """Write one version's coefficients by name as a one-row JSON table.

    The row goes to a new revision, which replaces the version's earlier
    coefficients for every reader; nothing is deleted. Doubles round-trip bit
    for bit through the JSON text.
    """
    path = next_revision(coeffs_row.sparkSession, coefficients_location(store_dir, version))
    (
        coeffs_row.select(F.lit(version).alias("version"), *[F.col(c).cast("double") for c in COEFFICIENTS])
        .coalesce(1)
        .write.mode("errorifexists")
        .json(path)
    )
    return path


def read_coefficients(spark: SparkSession, store_dir: str, version: str) -> DataFrame:
    """A version's stored coefficients: its latest complete revision."""
    path = latest_revision(spark, coefficients_location(store_dir, version))
    if path is None:
        raise ModelNotReady(f"no stored coefficients for version {version!r} under {store_dir}")
    return spark.read.schema(COEFFICIENT_SCHEMA).json(path)


def publish_version(spark: SparkSession, vectors: DataFrame, coeffs_row: DataFrame, store_dir: str,
                    new_version: str, taken_versions: tuple[str, ...] = ()) -> str:
    """Publish a vector table and its coefficients together under a new version.

    Both are written to a staging folder first and then moved into place with
    one rename, so a reader sees either the complete pair or nothing. An
    existing version is never changed: a name in ``taken_versions`` or already
    present in the store fails, as do null coefficients or an empty vector table.
    """
    target = f"{store_dir.rstrip('/')}/{new_version}"
    if new_version in taken_versions or path_exists(spark, target):
        raise ValueError(f"model version {new_version!r} already exists; choose a new name")
    row = coeffs_row.limit(2).collect()
    if len(row) != 1 or any(row[0][c] is None for c in COEFFICIENTS):
        raise ModelNotReady("coefficients are missing or incomplete; nothing published")
    if vectors.limit(1).count() == 0:
        raise ModelNotReady("the source version has no vectors; nothing published")
    staging_store = f"{store_dir.rstrip('/')}/_staging-{new_version}-{spark.sparkContext.applicationId}"
    save_vectors(vectors, staging_store, new_version)
    save_coefficients(coeffs_row, staging_store, new_version)
    make_dirs(spark, store_dir)
    if not rename(spark, f"{staging_store}/{new_version}", target):
        raise RuntimeError(f"could not move the staged version into {target}")
    return target


def published_version(spark: SparkSession, store_dir: str, version: str) -> DataFrame:
    """A published version read back: vectors with its coefficients on every row."""
    coeffs = read_coefficients(spark, store_dir, version).collect()
    if len(coeffs) != 1:
        raise ModelNotReady(f"version {version!r} has {len(coeffs)} coefficient rows")
    c = coeffs[0]
    vectors = load_vectors(spark, store_dir, version)
    return vectors.select(
        F.lit(version).alias("version"),
        "word",
        "vector",
        *[F.lit(c[name]).cast("double").alias(name) for name in COEFFICIENTS],
    )
