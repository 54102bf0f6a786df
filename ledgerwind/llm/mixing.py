"""Mix sources into a single training order, using weights that vary over the course of training.

The area under a source's weight schedule determines its share of the budget. Scaled to that target, the
running integral is the source's cumulative demand: how much of it training has consumed at any point.
Each source's documents are queued in a seeded random order, and each is scheduled at the point where
the demand reaches its offset in the queue. Sorting by those points interleaves the sources.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerwind.llm.corpus import read_documents, word_count
from ledgerwind.operators.joins import join_summary
from ledgerwind.sources import storage
from ledgerwind.workspace import materialize

MAX_EPOCHS = 3
# Limits the size of the demand table, which has one row per source and is broadcast.
MAX_SOURCES = 100_000
# Each source's running total is computed in this many chunks, so that no task holds an entire source.
NUM_CHUNKS = 4096

# Start and end weights averaging 5, 2 and 1: weight shifts from major to minor sources as training progresses.
TIERS = ((5.5, 4.5), (2.0, 2.0), (0.5, 1.5))

_DEMAND_COEFFICIENTS = ("begin", "rate", "growth")
_PHASE_TYPE = pa.struct(
    [
        (f"{scope}_{term}", pa.float64())
        for scope in ("own", "all")
        for term in _DEMAND_COEFFICIENTS
    ]
)
_DEMAND_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "phases": pa.list_(_PHASE_TYPE),
    }
)


@dataclass(frozen=True)
class Curriculum:
    """Per-source weight schedules, linearly interpolated between the ascending breakpoints in `moments`.

    The key None applies to documents with a null source. Unlisted sources have zero weight.
    """

    weights: Mapping[str | None, Sequence[float]]
    moments: Sequence[float] = (0.0, 1.0)

    def __post_init__(self) -> None:
        if len(self.moments) < 2 or (np.diff(self.moments) < 0).any():
            raise ValueError(
                "a curriculum needs at least two moments, in ascending order"
            )
        for source, weights in self.weights.items():
            if len(weights) != len(self.moments) or not all(
                0 <= weight < np.inf for weight in weights
            ):
                raise ValueError(
                    f"{source} needs a weight of 0 or more for each moment"
                )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Curriculum:
        """Load a JSON object with `weights` and optional `moments` (default: the start and end of training)."""
        return cls(**json.loads(storage.read_text(spark, path)))


def build_tiered_curriculum(
    docs: DataFrame, tiers: Sequence[Sequence[float]] = TIERS
) -> Curriculum:
    """Assign `tiers` round-robin to the sources in `docs`, sorted by code point with null last."""
    sources = [
        row.source
        for row in _collect_source_rows(docs.select(_source_column()).distinct())
    ]
    return Curriculum(
        dict(
            zip(
                sorted(sources, key=lambda source: (source is None, source)),
                cycle(tiers),
            )
        )
    )


def plan_training(
    docs: DataFrame,
    curriculum: Curriculum,
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per training read of a `document` (the input row as a struct), sorted by `position`.

    `position` is the amount consumed from all sources at the document's midpoint, and `epoch` counts its previous
    reads. Each row also has the document's `size`, the total amount `taken` across epochs, and its source's
    `source_size` and `target`. A document that is never read gets one row at the end, with a null position.

    `size` defaults to the word count and `budget` to the sum of all sizes. No source is read more than
    `max_epochs` times; any shortfall is redistributed to the others by weight. Documents are never split, so a
    source misses its target by at most half a document, however long that document is.

    A null source is treated as a separate source. A document with null or empty text has size 0 and is never read.
    Rows with null or duplicate ids are treated as ordinary documents. Ties in position are broken by source and id.
    The plan depends only on the rows and the `seed`. Empty input produces empty output.
    """
    size = F.greatest((word_count() if size is None else size).cast("bigint"), F.lit(0))
    sized = docs.select(
        F.struct("*").alias("document"), _source_column(), size.alias("size")
    )
    hashed = sized.withColumn(
        "draw", F.xxhash64(F.lit(seed), "document.doc_id", "size")
    )
    chunked = hashed.withColumns(
        {"stretch": F.pmod("draw", F.lit(NUM_CHUNKS)), "queue": F.struct("source")}
    )

    chunks = materialize(
        chunked.groupBy("queue", "stretch").agg(F.sum("size").alias("size")),
        "stretches",
    )
    source_sizes = _collect_source_rows(
        chunks.groupBy("queue.source").agg(F.sum("size"))
    )
    demands = docs.sparkSession.createDataFrame(
        _compute_demand_curves(dict(source_sizes), curriculum, budget, max_epochs)
    )
    demands = F.broadcast(
        demands.withColumn("queue", F.struct("source")).drop("source")
    )

    offset_in_chunk = _exclusive_running_size(
        Window.partitionBy("queue", "stretch").orderBy(
            "draw", "document.doc_id", "size"
        )
    )
    with_midpoints = (
        chunked.join(
            _compute_chunk_offsets(chunks.join(demands, "queue")), ["queue", "stretch"]
        )
        .withColumn("middle", F.col("ahead") + offset_in_chunk + F.col("size") / 2)
        .join(demands, "queue")
    )
    epochs = F.when(
        F.col("size") > 0,
        F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")),
    ).otherwise(0)
    samples = with_midpoints.select(
        "*",
        (epochs * F.col("size")).alias("taken"),
        F.explode_outer(
            F.when(epochs > 0, F.sequence(F.lit(0), (epochs - 1).cast("int")))
        ).alias("epoch"),
    )
    position = _compute_training_position(
        F.col("epoch") * F.col("source_size") + F.col("middle"), F.col("phases")
    )
    plan = samples.select(
        "document",
        "size",
        "source_size",
        "target",
        "taken",
        "epoch",
        position.alias("position"),
    )
    return plan.orderBy(
        F.asc_nulls_last("position"), "document.source", "document.doc_id"
    )


def mix_sources(docs: DataFrame, curriculum: Curriculum, **options) -> DataFrame:
    """Return the input rows in training order, dropped or repeated as planned. `options` go to `plan_training`."""
    return (
        plan_training(docs, curriculum, **options)
        .filter("epoch IS NOT NULL")
        .select("document.*")
    )


def with_training_steps(mixed_docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text` and `step` (the zero-based index in write order) for every row of a stored mix.

    Spark reads the largest files first, so row order is lost when a mix is read back. File names and row
    counts restore it without sorting the rows. Input that is not file-backed is materialized first. Null and
    duplicate rows are numbered like any other, and empty input produces empty output.
    """
    try:
        metadata = mixed_docs.metadataColumn("_metadata")
    except AnalysisException:
        return with_training_steps(
            materialize(mixed_docs.select("doc_id", "text"), "mixed")
        )
    rows = mixed_docs.select(
        "doc_id",
        "text",
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row"),
    )
    files = rows.groupBy("path").agg((F.max("row") + 1).alias("size"))
    file_key = F.xxhash64("path").alias("file")
    file_offset = _exclusive_running_size(Window.orderBy(F.length("path"), "path"))
    with_offsets = join_summary(
        rows.select("*", file_key),
        files.select(file_key, file_offset.alias("first")),
        ["file"],
    )
    return with_offsets.select(
        "doc_id", "text", (F.col("first") + F.col("row")).alias("step")
    )


def allocate_capped_budget(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, redistributing any excess over `caps` until no cap is exceeded."""
    targets = np.zeros(len(weights))
    is_active = weights > 0
    while is_active.any():
        targets[is_active] = (
            (budget - targets[~is_active].sum())
            * weights[is_active]
            / weights[is_active].sum()
        )
        exceeds_cap = targets > caps
        if not exceeds_cap.any():
            break
        targets[exceeds_cap] = caps[exceeds_cap]
        is_active &= ~exceeds_cap
    return targets


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _collect_source_rows(summary: DataFrame) -> list:
    rows = summary.orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"a curriculum takes at most {MAX_SOURCES} sources; group them first"
        )
    return rows


def _exclusive_running_size(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("size")


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's offset within its source's queue, as `ahead`.

    The queue is circular. The starting chunk is chosen so that the target ends as close as possible to a chunk
    boundary, which stops one long document from pushing a small source far off its target.
    """
    offsets = chunks.withColumn(
        "ahead", _exclusive_running_size(Window.partitionBy("queue").orderBy("stretch"))
    )
    markers = offsets.selectExpr(
        "queue",
        "stack(3, double(ahead), NULL, double(ahead + size), NULL, try_mod(ahead + target, source_size), ahead)"
        " AS (mark, start)",
    )
    boundary = F.when(F.isnull("start"), F.col("mark"))
    window = Window.partitionBy("queue")
    lower = F.max(boundary).over(window.orderBy("mark"))
    upper = F.min(boundary).over(window.orderBy(F.desc("mark")))
    candidates = markers.withColumn(
        "miss", F.least(F.col("mark") - lower, upper - F.col("mark"))
    ).filter("start IS NOT NULL")
    best_starts = candidates.groupBy("queue").agg(
        F.min(F.struct("miss", "start"))["start"].alias("start")
    )
    rotated_offset = "pmod(ahead - start, greatest(source_size, 1)) AS ahead"
    return offsets.join(best_starts, "queue").selectExpr(
        "queue", "stretch", rotated_offset
    )


def _compute_demand_curves(
    source_sizes: Mapping[str | None, int],
    curriculum: Curriculum,
    budget: float | None,
    max_epochs: int,
) -> pa.Table:
    """Compute each source's target, plus its own and the total demand curve for each phase between breakpoints.

    At fraction u of a phase, the cumulative demand is begin + rate * u + growth * u^2 / 2.
    """
    durations = np.diff(curriculum.moments)
    zero_weights = [0.0] * len(curriculum.moments)
    weights = np.array(
        [curriculum.weights.get(source, zero_weights) for source in source_sizes], float
    ).reshape(-1, len(zero_weights))
    rate = weights[:, :-1] * durations
    growth = np.diff(weights) * durations
    areas = rate + growth / 2
    total_areas = areas.sum(axis=1)
    sizes = np.array(list(source_sizes.values()), float)
    targets = allocate_capped_budget(
        total_areas, max_epochs * sizes, sizes.sum() if budget is None else budget
    )

    scales = np.divide(
        targets, total_areas, out=np.zeros_like(targets), where=total_areas > 0
    )
    per_source = (
        np.stack([areas.cumsum(axis=1) - areas, rate, growth], axis=-1)
        * scales[:, None, None]
    )
    curves = np.concatenate(
        [per_source, np.broadcast_to(per_source.sum(axis=0), per_source.shape)], axis=-1
    )
    phases = [list(map(tuple, curve)) for curve in curves.tolist()]
    return pa.table(
        [list(source_sizes), list(source_sizes.values()), targets, phases],
        schema=_DEMAND_SCHEMA,
    )


def _compute_training_position(demand: Column, phases: Column) -> Column:
    """Return the total demand across sources at the point where this source's cumulative demand reaches `demand`."""
    phase = F.try_element_at(
        F.filter(phases, lambda phase: phase["own_begin"] < demand), F.lit(-1)
    )
    remaining = demand - phase["own_begin"]
    rate = phase["own_rate"]
    # This form of the quadratic formula remains valid when the weight is constant.
    fraction = F.try_divide(
        2 * remaining,
        rate
        + F.sqrt(
            F.greatest(rate * rate + 2 * phase["own_growth"] * remaining, F.lit(0.0))
        ),
    )
    return phase["all_begin"] + fraction * (
        phase["all_rate"] + phase["all_growth"] * fraction / 2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words consumed per document under the tiered curriculum, ordered by first read."""
    sizes = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    plan = plan_training(sizes, build_tiered_curriculum(sizes), size=F.col("size"))
    return plan.filter("epoch IS NULL OR epoch = 0").select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        F.col("position").alias("first_position"),
    )
