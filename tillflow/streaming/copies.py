"""Stream deduplication with no limit on how far apart duplicates arrive."""

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row for each non-null ``key_col`` value, across batches and restarts.

    The state store holds only the keys. There is no watermark, because a duplicate may arrive at any time.

    Streaming deduplication shuffles rows by key, so a hot key would overload a single task. To limit this skew,
    each task first deduplicates within its own Arrow batches.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            key_indices = pc.dictionary_encode(batch[key_col]).indices.to_numpy()
            yield batch.take(np.unique(key_indices, return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        [key_col]
    )
