"""Images and labels from binary record files, each read by many tasks.

A record file begins with big-endian 32-bit numbers: one that tells its kind, the number of records, and for images
height and width. Then the records follow, all of one length, so any range of them can be read by itself.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from math import prod

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from kiln.sources.listing import open_store

#: First number and sizes that follow it in files of images and of labels.
IMAGES, LABELS = (2051, 3), (2049, 1)
IMAGE_ENDING, LABEL_ENDING = "-images", "-labels"
RECORDS_PER_TASK = 1 << 15
RECORDS_PER_BATCH = 1 << 10
SCHEMA = pa.schema([("name", pa.string()), ("record_no", pa.int64()), ("label", pa.int64()), ("pixels", pa.binary())])


def read_header(store: fs.FileSystem, path: str, kind: tuple[int, int]) -> tuple[int, int, int]:
    """Number of records, their length and where the first begins. Fails unless the file is of this kind and complete."""
    magic, dimensions = kind
    start = 4 * (1 + dimensions)
    with store.open_input_file(path) as file:
        head, size = file.read_at(min(start, file.size()), 0), file.size()
    numbers = struct.unpack(f">{len(head) // 4}I", head[: len(head) // 4 * 4])
    if numbers[:1] != (magic,):
        raise ValueError(f"{path} does not begin with {magic}")
    length = prod(numbers[2:])
    if len(numbers) <= dimensions or size != start + numbers[1] * length:
        raise ValueError(f"{path} has {size} bytes, which is not what its header says")
    return numbers[1], length, start


class Records(InputPartition):
    """Some consecutive records of an image file and its label file."""

    def __init__(self, name: str, first: int, count: int, image_layout: tuple[int, int], label_start: int):
        super().__init__(name)
        self.first, self.count, self.image_layout, self.label_start = first, count, image_layout, label_start


class RecordReader(DataSourceReader):
    def __init__(self, root: str):
        self.root = root

    def partitions(self) -> list[Records]:
        store, folder = open_store(self.root)
        files = {f.base_name for f in store.get_file_info(fs.FileSelector(folder)) if f.type == fs.FileType.File}
        names = sorted({f.removesuffix(e) for f in files for e in (IMAGE_ENDING, LABEL_ENDING) if f.endswith(e)})
        found = []
        for name in names:
            count, length, start = read_header(store, f"{folder}/{name}{IMAGE_ENDING}", IMAGES)
            labels, _, label_start = read_header(store, f"{folder}/{name}{LABEL_ENDING}", LABELS)
            if labels != count:
                raise ValueError(f"{folder}/{name}{IMAGE_ENDING} has {count} images but {name}{LABEL_ENDING} {labels} labels")
            ranges = range(0, count, RECORDS_PER_TASK)
            found += [Records(name, first, min(RECORDS_PER_TASK, count - first), (length, start), label_start) for first in ranges]
        return found or [Records("", 0, 0, (0, 0), 0)]

    def read(self, partition: Records) -> Iterator[pa.RecordBatch]:
        if not partition.count:
            return
        store, folder = open_store(self.root)
        length, start = partition.image_layout
        path = f"{folder}/{partition.value}"
        with store.open_input_file(path + IMAGE_ENDING) as images, store.open_input_file(path + LABEL_ENDING) as labels:
            for first in range(partition.first, end := partition.first + partition.count, RECORDS_PER_BATCH):
                count = min(RECORDS_PER_BATCH, end - first)
                pixels = pa.py_buffer(images.read_at(count * length, start + first * length))
                offsets = pa.py_buffer(np.arange(count + 1, dtype=np.int32) * np.int32(length))
                label = np.frombuffer(labels.read_at(count, partition.label_start + first), np.uint8).astype(np.int64)
                columns = [pa.array([partition.value] * count), pa.array(np.arange(first, first + count)), pa.array(label)]
                yield pa.RecordBatch.from_arrays([*columns, pa.Array.from_buffers(pa.binary(), count, [None, offsets, pixels])], schema=SCHEMA)


class ImageRecords(DataSource):
    """``spark.read.format("image_records").load(folder)``: name, record_no, label and pixels of every image.

    ``folder`` holds pairs of files NAME-images and NAME-labels; the i-th label belongs to the i-th image. A damaged
    file, or a pair of unequal counts, fails the read with the file's name."""

    @classmethod
    def name(cls) -> str:
        return "image_records"

    def schema(self) -> str:
        return "name string, record_no long, label long, pixels binary"

    def reader(self, schema) -> RecordReader:
        return RecordReader(self.options["path"])
