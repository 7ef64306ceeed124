"""The per-feed freshness mark as streaming state.

Each feed keeps one number in the checkpointed state store: the largest
first-file version seen so far (starting at 0).  Within a micro-batch a
feed's polls are taken in ``seq`` order.  A poll arriving after a larger
``seq`` of its feed was processed is assessed against the current mark.  A
landed copy of a poll that was already assessed cannot pass again, since its
version is at most the mark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ASSESSED_SCHEMA = (
    "feed string, seq long, received_at timestamp, url string, lastModified long, "
    "reject_reason string, fresh boolean"
)
MARK_SCHEMA = "mark long"
NO_VERSION = -(1 << 63)


def assess_feed(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Assess one feed's decoded polls of a micro-batch against its mark, then move the mark."""
    mark = int(state.get[0]) if state.exists else 0
    polls = pd.concat(list(batches), ignore_index=True)
    polls = polls.drop_duplicates(subset=["seq"]).sort_values("seq", kind="stable").reset_index(drop=True)
    has_file = polls["has_file"].to_numpy(dtype=bool)
    versions = polls["lastModified"].to_numpy(dtype="int64")
    # The mark before each poll: the running maximum of earlier versions, from the stored mark.
    before = np.maximum.accumulate(np.concatenate(([mark], versions)))[:-1]
    fresh = has_file & (versions > before) & (versions > 0)
    new_mark = int(max(mark, versions.max(initial=mark)))
    state.update((new_mark,))
    polls["fresh"] = fresh
    yield polls[["feed", "seq", "received_at", "url", "lastModified", "reject_reason", "fresh"]]


def assess_polls(decoded_first: DataFrame) -> DataFrame:
    """Apply the per-feed mark to a stream of decoded polls.

    Input columns: ``feed, seq, received_at, url, lastModified, reject_reason``
    (``url``/``lastModified`` NULL when the manifest failed or has no file).
    Versions cross into pandas as exact int64: a missing one is carried as
    the smallest BIGINT with ``has_file`` false, and restored to NULL after.
    """
    staged = decoded_first.select(
        "feed", "seq", "received_at", "url",
        F.coalesce(F.col("lastModified"), F.lit(NO_VERSION)).alias("lastModified"),
        F.col("lastModified").isNotNull().alias("has_file"),
        "reject_reason",
    )
    assessed = staged.groupBy("feed").applyInPandasWithState(
        assess_feed, ASSESSED_SCHEMA, MARK_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    return assessed.withColumn("lastModified", F.when(F.col("url").isNotNull(), F.col("lastModified")))
