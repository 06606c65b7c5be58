"""Pack documents into training sequences of several permitted lengths.

Each task packs the documents of its own partition, block by block, so nothing
is shuffled.  Within a block the longest pieces go first.  A piece goes to the
open sequence that it fills best; when none has room, the sequence length that
costs least for each word it can hope to hold is opened.  At the end every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from callmeter.llm.mixing import word_count

CAPACITIES = (512, 1024, 2048, 4096, 8192)
BLOCK_ROWS = 50_000


def pack(sizes: Sequence[int], capacities: Sequence[int], cost_power: float = 1.1) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces of at most the largest capacity.

    A sequence of ``c`` words costs ``c ** cost_power``: attention makes long
    ones dearer for each word.  Returns the bin and offset of each piece, and
    the capacity of each bin.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    ascending = sorted(sizes)
    words_upto = [0, *accumulate(ascending)]
    room: list[tuple[int, int]] = []
    opened, used = [], []
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    left = len(sizes)
    for i in order:
        size = sizes[i]
        left -= 1
        at = bisect_left(room, (size, -1))
        if at < len(room):
            gap, b = room.pop(at)
        else:
            def dear(capacity: int) -> float:
                fill = words_upto[min(left, bisect_right(ascending, capacity - size))]
                return capacity ** cost_power / min(capacity, size + fill)
            gap = min((c for c in capacities if c >= size), key=lambda c: (dear(c), c))
            b = len(opened)
            opened.append(gap)
            used.append(0)
        bins[i], offsets[i] = b, used[b]
        used[b] += size
        if gap > size:
            insort(room, (gap - size, b))
    return bins, offsets, [min(c for c in capacities if c >= n) for n in used]


def _pack_rows(frames: Iterator[pd.DataFrame], capacities: Sequence[int], cost_power: float) -> Iterator[pd.DataFrame]:
    first = TaskContext.get().partitionId() << 32
    for frame in frames:
        for start in range(0, len(frame), BLOCK_ROWS):
            part = frame.iloc[start:start + BLOCK_ROWS]
            largest = max(capacities)
            pieces = [(i, at, min(largest, size - at)) for i, size in enumerate(part["size"]) for at in range(0, size, largest)]
            bins, offsets, held = pack([p[2] for p in pieces], capacities, cost_power)
            ids = part["doc_id"].array
            yield pd.DataFrame({
                "doc_id": ids.take([p[0] for p in pieces]), "first_word": [p[1] for p in pieces],
                "n_words": [p[2] for p in pieces], "sequence_id": [first + b for b in bins],
                "sequence_words": [held[b] for b in bins], "offset": offsets})
            first += len(held)


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, cost_power: float = 1.1) -> DataFrame:
    """Assign every word of every document to a training sequence.

    Reads ``doc_id`` and ``text``.  Returns one row per piece: words
    ``first_word`` to ``first_word + n_words`` of the document stand at
    ``offset`` in sequence ``sequence_id``, which is ``sequence_words`` long.
    Only documents longer than the largest capacity are cut.  Null and blank
    texts have no words and so no piece; repeated rows are packed each; other
    columns are ignored; an empty table gives an empty result.
    """
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_count().alias("size"))
    return sizes.mapInPandas(partial(_pack_rows, capacities=sorted(capacities), cost_power=cost_power),
                             "doc_id long, first_word long, n_words long, sequence_id long, sequence_words long, offset long")
