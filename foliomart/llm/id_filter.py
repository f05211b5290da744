"""Filter documents by a list of ids without shuffling the whole corpus.

A Bloom filter of the ids rules out most non-matching documents before the shuffle, and a join
resolves the remaining candidates. The filter's size is capped. An oversized id list only raises
the false positive rate, sending more rows to the join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from foliomart.llm.corpus import stored

_IDS_PER_WORD = 4
_MAX_FILTER_WORDS = 1 << 22


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``."""
    ids = stored(ids)
    return (
        docs.filter(_bloom_filter_predicate(ids))
        .join(ids, "doc_id", "left_semi")
        .to(docs.schema)
    )


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``."""
    ids = stored(ids)
    might_match = _bloom_filter_predicate(ids)
    false_positives = docs.filter(might_match).join(ids, "doc_id", "left_anti")
    return docs.filter(~might_match).unionByName(false_positives)


def _bloom_filter_predicate(ids: DataFrame) -> Column:
    """Build a blocked Bloom filter of ``ids`` and return a membership predicate on ``doc_id``.

    Each id sets up to four bits in one of the filter's 64-bit words.
    """
    num_words = min(ids.count() // _IDS_PER_WORD + 1, _MAX_FILTER_WORDS)
    id_hash = xxhash64(col("doc_id").cast("long"))
    word_index = pmod(shiftrightunsigned(id_hash, 24), lit(num_words))
    mask = lit(0).cast("long")
    for shift in range(0, 24, 6):
        bit_index = shiftright(id_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )

    word_indices, word_values = (
        ids.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[word_indices.to_numpy()] = word_values.to_numpy()
    broadcast_bitset = ids.sparkSession.sparkContext.broadcast(bitset)

    @arrow_udf("long")
    def get_filter_word(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_bitset.value[indices.to_numpy()])

    return get_filter_word(word_index).bitwiseAND(mask) == mask
