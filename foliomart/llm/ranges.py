"""Range partitioning for a global sort order without moving all rows to a single task."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from foliomart.llm.corpus import get_shuffle_partitions

_SAMPLES_PER_RANGE = 30
_MIN_SAMPLES = 10_000


class KeyRanges:
    """Contiguous, similarly sized ranges of the ``key`` column, one per shuffle partition.

    Boundaries are existing keys, sampled by hash and embedded in the plan as literals, so a retried
    task gets the same rows. Equal keys share a range, and null keys go to the first range.
    """

    def __init__(self, rows: DataFrame):
        self._keys = rows.select("key").filter(col("key").isNotNull())
        num_partitions = get_shuffle_partitions(rows)
        sample_size = max(num_partitions * _SAMPLES_PER_RANGE, _MIN_SAMPLES)
        is_sampled = pmod(xxhash64("key"), lit(self._keys.count() + 1)) < sample_size
        sample = sorted(
            row.key for row in self._keys.filter(is_sampled).distinct().collect()
        )
        step = len(sample) // num_partitions + 1
        self._cuts = sample[step::step]
        self.count = len(self._cuts) + 1

    def of(self, key: Column) -> Column:
        """Return the index of the range that contains ``key``, using binary search."""
        bounds = self._constant(self._cuts)
        steps = [1 << power for power in reversed(range(self.count.bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return when(get(bounds, index + step - 1) <= key, index + step).otherwise(
                index
            )

        return aggregate(lit(steps), lit(0), advance)

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each value of the ``range`` column has its own partition."""
        return rows.repartitionById(self.count, "range")

    def deal_with_neighbours(self, rows: DataFrame) -> DataFrame:
        """Partition by ``range``, replicating adjacent ranges' boundary rows as ``is_guest``."""
        maxima = (
            self._keys.groupBy(self.of(col("key")))
            .agg(F.max("key").alias("key"))
            .collect()
        )
        max_keys = self._constant(sorted(row.key for row in maxima)[:-1])
        key, range_id = col("key"), col("home")
        prev_range = when(
            key == get(self._constant(self._cuts), range_id - 1), range_id - 1
        )
        next_range = when(key == get(max_keys, range_id), range_id + 1)
        target_ranges = sequence(
            prev_range.otherwise(range_id), next_range.otherwise(range_id)
        )
        rows = rows.withColumn("home", self.of(key)).withColumn(
            "range", explode(target_ranges)
        )
        return self.deal(
            rows.withColumn("is_guest", col("range") != range_id).drop("home")
        )

    def numbered(self, rows: DataFrame) -> DataFrame:
        """Add ``number``, the zero-based global row number in key order."""
        rows = rows.withColumn("range", self.of(col("key")))
        offset = F.sum("count").over(Window.orderBy("range")) - col("count")
        # Small enough to broadcast: one row per shuffle partition.
        offsets = broadcast(
            rows.groupBy("range").count().select("range", offset.alias("number"))
        )
        local_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
        rows = rows.join(offsets, "range")
        return rows.withColumn("number", col("number") + local_index).drop("range")

    def _constant(self, keys: Sequence) -> Column:
        return from_json(
            lit(json.dumps(keys)), ArrayType(self._keys.schema[0].dataType)
        )
