"""Pass large groups to Python tasks as compressed pages, because a cogroup loads all of a group's rows at once."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_PAGE = 10_000


def to_pages(df: DataFrame, num_blocks: int, *order: str) -> DataFrame:
    """Serialise each ``block``'s rows to pages in ``order``. Block IDs start at 0, with one partition per block."""
    sorted_df = df.repartitionById(num_blocks, "block").sortWithinPartitions(*order)
    return sorted_df.mapInArrow(
        _serialize_pages, "block int, page_no int, page binary"
    ).repartitionById(num_blocks, "block")


@dataclass(frozen=True)
class PagedTable:
    """The pages of one block within a task, read like an Arrow table but decompressed one page at a time."""

    pages: pa.Table

    def __bool__(self) -> bool:
        return len(self.pages) > 0

    def to_batches(self) -> Iterator[pa.RecordBatch]:
        for index in self.pages["page_no"].to_numpy().argsort():
            page = self.pages["page"][index].as_buffer()
            yield from pa.ipc.open_stream(
                page, options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def _serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    chunks = (
        batch.slice(start, ROWS_PER_PAGE)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_PAGE)
    )
    for page_no, chunk in enumerate(chunks):
        payload = chunk.drop_columns("block")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, payload.schema, options=options) as writer:
            writer.write_batch(payload)
        page = sink.getvalue().to_pybytes()
        yield pa.record_batch(
            {
                "block": chunk["block"][:1],
                "page_no": pa.array([page_no], pa.int32()),
                "page": [page],
            }
        )
