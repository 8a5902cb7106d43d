"""Product quantisation: encode each embedding as one centroid index per subvector.

All arithmetic is on integers, so codebooks and codes do not depend on row order or partitioning.
Codebooks are trained on the full dataset. Each task pre-aggregates its vectors by nearest centroid
(see ``kernels.grid_cells``), so only codebook-sized data is shuffled, collected or broadcast.

Saved codebooks can ``compress`` new embeddings without retraining and ``decode`` their codes.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    expr,
    flatten,
    from_json,
    lit,
    transform,
    when,
)

from logwarden.functions.sql import with_columns, alias_expressions
from logwarden.llm.kernels import grid_cells
from logwarden.llm.tables import materialize, materialize_narrow
from logwarden.operators.skew import Lookup

_TOTALS_SCHEMA = "part long, entry long, members long, sums array<long>"
_CODEBOOK_SCHEMA = "scale int, parts array<array<array<long>>>"
_IS_FINITE = "forall(embedding, x -> (abs(x) < double('Infinity')) IS TRUE)"


@dataclass(frozen=True)
class QuantiserConfig:
    """Product quantisation parameters. Each component x is converted to ``floor(scale * x)``.

    ``cell_width``, in standard deviations of the centroids, affects only performance: wider grid
    cells are reused more often, and narrower ones prune more candidate centroids.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    cell_width: float = 0.25


@dataclass(frozen=True)
class Codebooks:
    """One integer matrix per subspace, with one centroid per row, in units of 1 / ``scale``."""

    parts: tuple[np.ndarray, ...]
    scale: int

    @property
    def length(self) -> int:
        """The dimension of the vectors that these codebooks encode."""
        return sum(centroids.shape[1] for centroids in self.parts)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table. Fail if it exists, since stored codes may depend on it."""
        row = (self.scale, [centroids.tolist() for centroids in self.parts])
        spark.createDataFrame([row], _CODEBOOK_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Codebooks":
        scale, subspaces = spark.read.schema(_CODEBOOK_SCHEMA).parquet(path).first()
        return cls(
            tuple(np.array(centroids, np.int64) for centroids in subspaces), scale
        )

    def sha256(self) -> str:
        """Hash the comma-separated decimal components, ordered by subspace, centroid and position."""
        components = (
            str(value)
            for centroids in self.parts
            for value in centroids.ravel().tolist()
        )
        return hashlib.sha256(",".join(components).encode()).hexdigest()


def to_integer_vectors(
    embeddings: DataFrame, config: QuantiserConfig = QuantiserConfig()
) -> DataFrame:
    """Scale embeddings to integers and materialize ``vec_id``, ``label`` and ``vector``.

    Rows whose ``embedding`` is null or contains a null, NaN or infinity are dropped. A row gets a
    null vector if its dimension is not the most common one (ties go to the largest), or if its
    values are so large that a squared distance could overflow 64 bits. Null IDs, null labels and
    duplicate rows are kept. Other columns are ignored.
    """
    dim_counts = (
        _filter_finite(embeddings)
        .groupBy(*alias_expressions(length="size(embedding)"))
        .count()
    )
    dim = dim_counts.selectExpr("max(struct(count, length)).length").first()[0] or 0
    return materialize(_scale_to_integers(embeddings, dim, config.scale))


def train_codebooks(
    vectors: DataFrame, config: QuantiserConfig = QuantiserConfig()
) -> Codebooks:
    """Run Lloyd's k-means on all ``to_integer_vectors`` output, seeded with the lowest-ID vectors.

    Each iteration moves a centroid to the floored mean of its assigned subvectors; centroids of
    empty clusters are unchanged. When seeding, ID ties are broken by vector and null IDs sort last.
    With fewer vectors than ``entries`` there is one centroid per vector, and with none the
    codebooks are empty. If the dimension is not divisible by ``parts``, the first subspaces get one
    extra component.
    """
    vectors = vectors.filter("vector IS NOT NULL")
    seed_rows = vectors.orderBy(asc_nulls_last("vec_id"), "vector").take(config.entries)
    if not seed_rows:
        return Codebooks((), config.scale)
    seeds = np.array([row.vector for row in seed_rows], np.int64)
    subspaces = np.array_split(seeds, config.parts, axis=1)
    for _ in range(config.rounds):
        subspaces = _update_centroids(vectors, subspaces, config.cell_width)
    return Codebooks(tuple(subspaces), config.scale)


def encode(
    vectors: DataFrame,
    codebooks: Codebooks,
    config: QuantiserConfig = QuantiserConfig(),
) -> DataFrame:
    """Replace ``vector`` with its ``code`` (nearest centroid per subspace) and squared ``error``.

    Ties go to the lower centroid index. A null vector gets a null code and error. Empty input
    returns an empty result.
    """
    subspaces = codebooks.parts
    cell_width = config.cell_width

    @arrow_udf("code array<int>, error long")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return grid_cells.encode_vectors(batches, subspaces, cell_width)

    encoded = vectors.select("vec_id", "label", encode_batches("vector").alias("coded"))
    return encoded.select("vec_id", "label", "coded.*")


def compress(embeddings: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Encode batch or streaming embeddings with trained codebooks, without a shuffle.

    Rows are dropped or get a null code as in ``to_integer_vectors``, except that the codebooks
    determine the expected dimension. Raises ``ValueError`` if the codebooks are empty.
    """
    if not codebooks.parts:
        raise ValueError(
            "These codebooks were trained on no vector, so they can code none"
        )
    return encode(
        _scale_to_integers(embeddings, codebooks.length, codebooks.scale), codebooks
    )


def decode(encoded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add or replace ``embedding`` with the reconstruction of ``code``. Other columns are kept.

    Each component is the midpoint of its quantisation interval. A code that is null or invalid for
    these codebooks decodes to null. Empty input returns an empty result.
    """
    centroids_json = json.dumps(
        [
            ((centroids + 0.5) / codebooks.scale).tolist()
            for centroids in codebooks.parts
        ]
    )
    centroid_lookup = from_json(lit(centroids_json), "array<array<array<double>>>")
    max_index = len(codebooks.parts[0]) - 1 if codebooks.parts else -1
    is_valid = f"size(code) = {len(codebooks.parts)} AND forall(code, i -> i BETWEEN 0 AND {max_index})"
    subvectors = transform(
        "code", lambda centroid_id, subspace: centroid_lookup[subspace][centroid_id]
    )
    return encoded.withColumn("embedding", when(expr(is_valid), flatten(subvectors)))


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Add ``label_error``, the total error per label. Null labels form a single group.

    The total is null if the label has no encoded rows or the sum overflows 64 bits.
    """
    encoded = with_columns(materialize_narrow(encoded), group="struct(label)")
    totals = encoded.groupBy("group").agg(
        *alias_expressions(label_error="try_sum(error)")
    )
    return Lookup(materialize_narrow(totals), ["group"]).attach(encoded).drop("group")


def _filter_finite(embeddings: DataFrame) -> DataFrame:
    return embeddings.select("vec_id", "label", "embedding").filter(_IS_FINITE)


def _scale_to_integers(embeddings: DataFrame, dim: int, scale: int) -> DataFrame:
    max_magnitude = 2**30 / max(dim, 1) ** 0.5 / scale
    is_encodable = (
        f"size(embedding) = {dim} AND forall(embedding, x -> abs(x) < {max_magnitude}D)"
    )
    scaled_expr = f"transform(embedding, x -> int(floor(double(x) * {scale})))"
    return with_columns(
        _filter_finite(embeddings), vector=f"if({is_encodable}, {scaled_expr}, NULL)"
    ).drop("embedding")


def _update_centroids(
    vectors: DataFrame, subspaces: list[np.ndarray], cell_width: float
) -> list[np.ndarray]:
    sum_by_centroid = partial(
        grid_cells.entry_totals, codebooks=subspaces, relative_width=cell_width
    )
    component_totals = (
        vectors.select("vector")
        .mapInArrow(sum_by_centroid, _TOTALS_SCHEMA)
        .selectExpr("part", "entry", "members", "posexplode(sums) AS (position, total)")
        .groupBy("part", "entry", "position")
        .agg(
            *alias_expressions(
                total="sum(cast(total AS decimal(28)))", members="sum(members)"
            )
        )
    )
    updated = [centroids.copy() for centroids in subspaces]
    for (
        subspace,
        centroid_id,
        position,
        total,
        cluster_size,
    ) in component_totals.collect():
        updated[subspace][centroid_id, position] = int(total) // cluster_size
    return updated
