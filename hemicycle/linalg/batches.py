"""Buffer a task's Arrow batches before returning them to Spark."""

from collections.abc import Iterable, Iterator
from itertools import chain
from tempfile import SpooledTemporaryFile

import pyarrow as pa

MAX_BYTES_IN_MEMORY = 16 * 2**20


def spool_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Buffer all ``batches`` in a spooled temporary file before yielding any of them.

    If a worker sends large results while input is still queued, the socket buffers fill in both
    directions and the connection can stall for minutes.
    """
    batch_iter = iter(batches)
    if (first_batch := next(batch_iter, None)) is None:
        return
    with SpooledTemporaryFile(MAX_BYTES_IN_MEMORY) as spool:
        with pa.ipc.new_stream(spool, first_batch.schema) as writer:
            for batch in chain([first_batch], batch_iter):
                writer.write_batch(batch)
        spool.seek(0)
        yield from pa.ipc.open_stream(spool)
