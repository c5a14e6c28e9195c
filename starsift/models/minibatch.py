"""Train a saved model on fixed-size mini-batches, reshuffled every epoch.

Each epoch orders the rows by a seeded hash of the review id. Spark partitions them into *chunks*
(the ``leg`` column): hash ranges of bounded size that are stored separately. The weights are only
updated at batch boundaries, so

- consecutive chunks without a batch boundary are aggregated in parallel, in a single job, and
- a chunk with batch boundaries goes to one task, which runs those steps and returns the state.

The accumulated sums of a partial batch carry over between chunks. Large batches therefore use the
whole cluster, small batches run their sequential steps without a job per step, and the result does
not depend on the chunk boundaries. Examples are never collected to the driver.

A linear model's features do not depend on its weights. For small batches, the chunks are therefore
sorted and pooled up front across all executors, and the task that runs the steps processes a
*chunk group* (the ``lap`` column) of several chunks.
"""

from collections.abc import Callable, Iterator, Sequence
from copy import deepcopy
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    floor,
    lit,
    sequence,
    shiftright,
    sort_array,
)

from starsift.models.adam import Adam
from starsift.models.epoch_training import EpochTraining
from starsift.models.epochs import unpack
from starsift.models.linear import EMBEDDING, KERNEL
from starsift.models.pooled_steps import (
    EXTRA_VALUES,
    accumulate_pooled_rows,
    pool,
    run_batch_steps,
)
from starsift.models.tensors import Tensors, shared_with_tasks, sum_over_partitions
from starsift.models.trainable import (
    TOTALS,
    Loss,
    descend,
    mean_loss_and_accuracy,
    zero_sums,
)
from starsift.operators.holdout import TRAIN
from starsift.operators.ordering import add_row_numbers
from starsift.storage import store, temporary_folder

CHUNK_ROWS = 20_000

_CHUNKS_PER_CORE = 4
_CHUNK_GROUP_BYTES = 32 << 20
_POOLED_CHUNK_SCHEMA = "leg long, n_rows long, pooled binary"
_LOSS_SCHEMA = "epoch int, batch_no int, loss double"


class ChunkRange(NamedTuple):
    """Chunks ``first`` to ``last`` inclusive, which contain ``n_steps`` batch boundaries."""

    first: int
    last: int
    n_steps: int


def plan_chunk_ranges(
    chunk_sizes: Sequence[tuple[int, int]], batch_rows: int
) -> list[ChunkRange]:
    """Give each chunk with a batch boundary its own range, and merge the chunks in between."""
    ranges = []
    offset = 0
    total = sum(size for _, size in chunk_sizes)
    for chunk_id, size in sorted(chunk_sizes):
        n_steps = (offset + size) // batch_rows - offset // batch_rows
        offset += size
        n_steps += offset == total and total % batch_rows > 0
        if ranges and not n_steps and not ranges[-1].n_steps:
            ranges[-1] = ranges[-1]._replace(last=chunk_id)
        else:
            ranges.append(ChunkRange(chunk_id, chunk_id, n_steps))
    return ranges


@dataclass
class _TrainingState:
    """State carried between chunks: optimiser, partial batch sums and completed batch totals."""

    adam: Adam
    open_batch: Tensors
    totals: np.ndarray

    def tensors(self) -> Tensors:
        groups = {
            **self.adam.state,
            "open": self.open_batch,
            "closed": {TOTALS: self.totals},
        }
        return {
            f"{group}/{name}": arr
            for group in groups
            for name, arr in groups[group].items()
        }

    def close_batch(self, rate: float) -> float:
        """Run the optimiser step for the current batch and return its pre-update loss."""
        loss, _ = mean_loss_and_accuracy(self.open_batch)
        descend(self.adam, self.open_batch, rate)
        self.totals += self.open_batch[TOTALS]
        self.open_batch = zero_sums(self.adam.weights)
        return loss


@dataclass(frozen=True)
class MiniBatchTrainer(EpochTraining):
    """Applies every step to a single model. Chunk size (``leg_rows``) does not affect results."""

    leg_rows: int = CHUNK_ROWS

    def batch_log(self) -> DataFrame:
        """Return a finished run's ``review_ids`` and ``loss`` per ``epoch`` and ``batch_no``."""
        ids = self._rows(TRAIN).select("review_id")
        epoch = F.col("epoch")
        epoch_ids = ids.withColumn(
            "epoch", explode(sequence(lit(0), lit(self.epochs - 1)))
        )
        ranked = add_row_numbers(
            epoch_ids, [epoch, self._draw(epoch), "review_id"], "place", start=0
        )
        batch_no = expr(f"int(place % {ids.count()} DIV {self.batch_rows})").alias(
            "batch_no"
        )
        review_ids = sort_array(collect_list("review_id")).alias("review_ids")
        losses = self.progress.table("losses", _LOSS_SCHEMA, self.epochs)
        return (
            ranked.groupBy(epoch, batch_no)
            .agg(review_ids)
            .join(losses, ["epoch", "batch_no"])
        )

    def _train_epoch(
        self, adam: Adam, epoch: int, rate: float, n_rows: int, folder: str
    ) -> np.ndarray:
        state = _TrainingState(adam, zero_sums(adam.weights), np.zeros(3))
        self._store_losses(self._epoch(state, epoch, rate, n_rows), epoch, folder)
        return state.totals

    def _epoch(
        self, state: _TrainingState, epoch: int, rate: float, n_rows: int
    ) -> Iterator[np.ndarray]:
        """Train on every row once, yielding the batch losses per chunk or chunk group."""
        if KERNEL in state.adam.weights and self.batch_rows <= self.leg_rows < n_rows:
            for group_df, n_steps in self._deal_laps(
                epoch, n_rows, len(state.adam.weights[KERNEL])
            ):
                sorted_df = group_df.coalesce(1).sortWithinPartitions("leg")
                yield self._relay(state, sorted_df, _train_chunk_group, rate, n_steps)
            return
        train_chunk = partial(_train_chunk, self.trainable.loss)
        for range_df, n_steps in self._deal(epoch, n_rows):
            if n_steps:
                sorted_df = range_df.coalesce(1).sortWithinPartitions(
                    "draw", "review_id"
                )
                yield self._relay(state, sorted_df, train_chunk, rate, n_steps)
            else:
                for name, subtotal in self.trainable.measure(
                    range_df, state.adam.weights
                ).items():
                    state.open_batch[name] += subtotal

    def _deal(self, epoch: int, n_rows: int) -> Iterator[tuple[DataFrame, int]]:
        """Partition the rows into chunks and yield each chunk range with its step count."""
        spark = self.trainable.spark
        target_chunks = _CHUNKS_PER_CORE * spark.sparkContext.defaultParallelism
        n_chunks = -(
            -n_rows // max(self.leg_rows, min(self.batch_rows, n_rows) // target_chunks)
        )
        hashed = self._rows(TRAIN).withColumn("draw", self._draw(lit(epoch)))
        if n_chunks == 1:
            yield hashed, -(-n_rows // self.batch_rows)
            return
        with temporary_folder(spark, "legs") as folder:
            chunked = hashed.withColumn("leg", _chunk_id_from_hash(n_chunks)).hint(
                "rebalance", "leg"
            )
            partitioned = store(chunked, f"{folder}/rows", partition_by=["leg"])
            sizes = partitioned.groupBy("leg").count().collect()
            for first, last, n_steps in plan_chunk_ranges(sizes, self.batch_rows):
                yield partitioned.filter(F.col("leg").between(first, last)), n_steps

    def _deal_laps(
        self, epoch: int, n_rows: int, width: int
    ) -> Iterator[tuple[DataFrame, int]]:
        """Pool the chunks in parallel and yield each chunk group with its step count."""
        spark = self.trainable.spark
        n_chunks = -(-n_rows // self.leg_rows)
        group_size = max(
            1, _CHUNK_GROUP_BYTES // (8 * (width + EXTRA_VALUES) * self.leg_rows)
        )
        hashed = (
            self._rows(TRAIN).withColumn("draw", self._draw(lit(epoch))).drop("split")
        )
        chunks = hashed.withColumn("leg", _chunk_id_from_hash(n_chunks)).groupBy("leg")
        frozen = self.trainable.loss.fixed

        def pool_chunk(chunk: pa.Table) -> pa.Table:
            sorted_chunk = chunk.sort_by(
                [("draw", "ascending"), ("review_id", "ascending")]
            )
            examples = map(unpack, filter(len, sorted_chunk.to_batches()))
            pooled = b"".join(
                pool(frozen.value[EMBEDDING], *part).tobytes() for part in examples
            )
            return pa.table(
                {"leg": chunk["leg"][:1], "n_rows": [len(chunk)], "pooled": [pooled]}
            )

        group_id = floor(F.col("leg") / group_size)
        pooled_df = chunks.applyInArrow(pool_chunk, _POOLED_CHUNK_SCHEMA).withColumn(
            "lap", group_id
        )
        with temporary_folder(spark, "laps") as folder:
            partitioned = store(pooled_df, f"{folder}/legs", partition_by=["lap"])
            sizes = partitioned.groupBy("lap").sum("n_rows").collect()
            for first, last, n_steps in plan_chunk_ranges(sizes, self.batch_rows):
                yield partitioned.filter(F.col("lap").between(first, last)), n_steps

    def _relay(
        self,
        state: _TrainingState,
        sorted_df: DataFrame,
        train_fn: Callable,
        rate: float,
        n_steps: int,
    ) -> np.ndarray:
        template = {**state.tensors(), "losses": np.zeros(n_steps)}
        payload = state.adam.state, state.adam.steps, state.open_batch, state.totals
        with shared_with_tasks(self.trainable.spark, payload) as shared:
            train_partition = partial(train_fn, shared, self.batch_rows, rate, n_steps)
            result = sum_over_partitions(
                sorted_df, train_partition, template, n_partitions=1
            )
        for name, tensor in state.tensors().items():
            tensor[...] = result[name]
        state.adam.steps += n_steps
        return result["losses"]

    def _store_losses(
        self, chunk_losses: Iterator[np.ndarray], epoch: int, folder: str
    ) -> None:
        offset = 0
        for losses in chunk_losses:
            indices = np.arange(offset, offset + len(losses))
            offset = offset + len(losses)
            columns = {
                "epoch": np.full_like(indices, epoch),
                "batch_no": indices,
                "loss": losses,
            }
            losses_df = self.trainable.spark.createDataFrame(
                pa.table(columns), _LOSS_SCHEMA
            )
            losses_df.coalesce(1).write.mode("append").parquet(f"{folder}/losses")


def _chunk_id_from_hash(n_chunks: int) -> Column:
    return shiftright((shiftright("draw", 32) + (1 << 31)) * n_chunks, 32)


def _train_chunk_group(
    shared: Broadcast,
    batch_rows: int,
    rate: float,
    n_steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Tensors:
    adam_state, steps, *sums = deepcopy(shared.value)
    state = _TrainingState(Adam(**adam_state, steps=steps), *sums)
    losses = []
    n_values = len(state.adam.weights[KERNEL]) + EXTRA_VALUES
    for chunk in (chunk for batch in batches for chunk in batch["pooled"]):
        rows = np.frombuffer(chunk.as_py()).reshape(-1, n_values)
        if n_needed := -int(state.open_batch[TOTALS][-1]) % batch_rows:
            accumulate_pooled_rows(
                state.open_batch, state.adam.weights, rows[:n_needed]
            )
            if len(rows) >= n_needed:
                losses.append(state.close_batch(rate))
            rows = rows[n_needed:]
        full_batches, remainder = np.split(rows, [len(rows) - len(rows) % batch_rows])
        totals = run_batch_steps(state.adam, full_batches, batch_rows, rate)
        state.totals += totals.sum(axis=0)
        losses.extend(totals[:, 0] / batch_rows)
        accumulate_pooled_rows(state.open_batch, state.adam.weights, remainder)
    if len(losses) < n_steps:
        losses.append(state.close_batch(rate))
    return {**state.tensors(), "losses": np.array(losses)}


def _train_chunk(
    loss: Loss,
    shared: Broadcast,
    batch_rows: int,
    rate: float,
    n_steps: int,
    batches: Iterator[pa.RecordBatch],
) -> Tensors:
    adam_state, steps, *sums = deepcopy(shared.value)
    state = _TrainingState(Adam(**adam_state, steps=steps), *sums)
    losses = []
    for examples in map(unpack, batches):
        while len(examples[0]):
            n_needed = batch_rows - int(state.open_batch[TOTALS][-1])
            loss.add(
                state.open_batch,
                state.adam.weights,
                *(col[:n_needed] for col in examples),
            )
            if len(examples[0]) >= n_needed:
                losses.append(state.close_batch(rate))
            examples = [col[n_needed:] for col in examples]
    if len(losses) < n_steps:
        losses.append(state.close_batch(rate))
    return {**state.tensors(), "losses": np.array(losses)}
