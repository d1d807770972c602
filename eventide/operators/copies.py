"""Records of a topic stream once each, however late a copy comes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: Offsets that share a piece of state, which holds one bit for each.
OFFSETS = 4096


def _unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    packed = np.frombuffer(state.get[0], np.uint8) if state.exists else np.zeros(OFFSETS // 8, np.uint8)
    seen = np.unpackbits(packed)
    for part in parts:
        place = part["offset"].to_numpy() % OFFSETS
        fresh = (seen[place] == 0) & ~pd.Series(place).duplicated().to_numpy()
        seen[place] = 1
        yield part[fresh].drop(columns="_block")
    state.update((np.packbits(seen).tobytes(),))


def first_deliveries(topic: DataFrame) -> DataFrame:
    """Keep one row for each (partition, offset) of a topic stream.

    What was read is remembered as a bit per offset, in the query's state.  So a partition may lag
    behind the others for any time, and a copy is found in whatever later micro-batch it comes.
    """
    blocks = topic.withColumn("_block", F.floor(F.col("offset") / OFFSETS))
    return blocks.groupBy("partition", "_block").applyInPandasWithState(
        _unseen, topic.schema, "seen binary", "append", GroupStateTimeout.NoTimeout
    )
