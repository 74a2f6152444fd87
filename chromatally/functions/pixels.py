"""Numpy helpers for unpacking raster batches within a task and counting per image, which Spark cannot do on bytes."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chromatally.functions.colour import quantisation_mask


def unpack_channels(colours: np.ndarray) -> np.ndarray:
    """Unpack ``colours`` into an array with three rows: red, green and blue."""
    return np.stack([colours >> 16, colours >> 8 & 255, colours & 255])


def pack_channels(channels: np.ndarray) -> np.ndarray:
    """Pack red, green and blue rows into colours. This is the inverse of :func:`unpack_channels`."""
    return channels[0] << 16 | channels[1] << 8 | channels[2]


def grid_cell_indices(colours: np.ndarray, step: int) -> np.ndarray:
    """Return the zero-based index of each colour in the RGB grid quantised by ``step``."""
    return np.ravel_multi_index(unpack_channels(colours) // step, (256 // step,) * 3)


def find_nearest_colours(
    channels: np.ndarray, targets: Iterable[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest target's index and squared distance for each column of ``channels``.

    Ties are broken by lowest target index.
    """
    nearest_indices = np.zeros(channels.shape[1], np.int32)
    min_distances = np.full(channels.shape[1], np.iinfo(np.int32).max, np.int32)
    for index, target in enumerate(targets):
        distances = sum(
            (channel - target_channel) ** 2
            for channel, target_channel in zip(channels, target)
        )
        np.putmask(nearest_indices, distances < min_distances, index)
        min_distances = np.minimum(min_distances, distances)
    return nearest_indices, min_distances


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment ``sizes`` to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_slices(offsets: np.ndarray) -> Iterator[slice]:
    """Iterate over the slices between adjacent ``offsets``."""
    bounds = offsets.tolist()
    return map(slice, bounds, bounds[1:])


def chunk_indices_by_size(sizes: np.ndarray, target_size: int) -> list[np.ndarray]:
    """Split the indices of ``sizes`` into consecutive chunks, each exceeding ``target_size`` by at most one item."""
    chunk_ids = np.cumsum(sizes, dtype=np.int64) // target_size
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk_ids)) + 1)


class Tally(NamedTuple):
    """Sparse counts for a batch of images. The entries of image ``i`` are at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, offsets: np.ndarray) -> "Tally":
        """Count the occurrences of each key per image. Each image's entries are sorted by key."""
        keys = keys.copy()
        for image_slice in iter_slices(offsets):
            keys[image_slice].sort()
        is_boundary = np.ones(len(keys) + 1, dtype=bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cls(
            np.searchsorted(boundaries, offsets),
            keys[boundaries[:-1]],
            np.diff(boundaries),
        )

    @classmethod
    def from_dense(cls, counts: np.ndarray) -> "Tally":
        """Build sparse counts from the non-zero cells of a matrix with one row per image, keyed by column index."""
        image_indices, keys = np.nonzero(counts)
        return cls(
            sizes_to_offsets(np.count_nonzero(counts, axis=1)),
            keys,
            counts[image_indices, keys],
        )

    @classmethod
    def from_arrow(cls, maps: pa.MapArray) -> "Tally":
        """Create a view of an Arrow histogram column, which must not contain nulls."""
        offsets = maps.offsets.to_numpy().astype(np.int64)
        entry_slice = slice(offsets[0], offsets[-1])
        return cls(
            offsets - offsets[0],
            maps.keys.to_numpy()[entry_slice],
            maps.items.to_numpy()[entry_slice],
        )

    def to_arrow(self) -> pa.MapArray:
        """Convert to an Arrow ``map<int,int>`` column with one row per image."""
        return pa.MapArray.from_arrays(*(pa.array(field, pa.int32()) for field in self))

    def lists_of(self, values: np.ndarray) -> pa.ListArray:
        """Group per-entry ``values`` into an array column with one row per image."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    @property
    def images(self) -> int:
        """The number of images."""
        return len(self.offsets) - 1

    def owners(self) -> np.ndarray:
        """Return the image index of each entry."""
        return np.repeat(np.arange(self.images), np.diff(self.offsets))

    def find(self, image_indices: np.ndarray, colours: np.ndarray) -> np.ndarray:
        """Return the entry index of each (image, colour) pair. Every pair must exist."""
        return np.searchsorted(
            self.owners() << 24 | self.keys, image_indices << 24 | colours
        )

    def where(self, mask: np.ndarray) -> "Tally":
        """Filter the entries by a boolean ``mask``."""
        return self._make(
            (sizes_to_offsets(mask)[self.offsets], self.keys[mask], self.counts[mask])
        )

    def regroup(
        self, group_ids: np.ndarray, n_groups: int, weights: np.ndarray | int = 1
    ) -> np.ndarray:
        """Sum the weighted counts by image and per-entry group ID into a matrix of shape ``(images, n_groups)``."""
        flat_indices = self.owners() * n_groups + group_ids
        sums = np.bincount(flat_indices, self.counts * weights, self.images * n_groups)
        return sums.astype(np.int64).reshape(self.images, n_groups)


class Pixels(NamedTuple):
    """Concatenated pixels for a batch of valid rasters. Image ``i`` is at ``offsets[i]:offsets[i + 1]``."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    colours: np.ndarray
    opacity: np.ndarray | None

    @classmethod
    def unpack(cls, batch: pa.RecordBatch, n_channels: int) -> "Pixels":
        """Unpack rasters that all have ``n_channels``. Their bytes must be contiguous from the start of the buffer."""
        offsets = sizes_to_offsets(
            batch["height"].to_numpy() * batch["width"].to_numpy()
        )
        data = np.frombuffer(
            batch["pixels"].buffers()[2], np.uint8, offsets[-1] * n_channels
        )
        if n_channels == 1:
            return cls(batch, offsets, data.astype(np.int32) * 0x010101, None)
        # BGR bytes read as a little-endian word already match the packed colour layout.
        padded = np.append(data, np.uint8(0))
        words = np.ndarray(offsets[-1], "<i4", padded, strides=n_channels)
        return cls(
            batch, offsets, words & 0xFFFFFF, data[3::4] if n_channels == 4 else None
        )

    def column(self, name: str) -> np.ndarray:
        """Return a raster column as a numpy array with one value per image. The column must not contain nulls."""
        return self.rows[name].to_numpy(zero_copy_only=False)

    def per_pixel(self, values: np.ndarray) -> np.ndarray:
        """Repeat one value per image for each of that image's pixels."""
        return np.repeat(values, np.diff(self.offsets))

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column index of each pixel within its image."""
        index = np.arange(len(self.colours), dtype=np.int32) - self.per_pixel(
            self.offsets[:-1].astype(np.int32)
        )
        return np.divmod(index, self.per_pixel(self.column("width")))

    def histogram(self, step: int) -> Tally:
        """Compute each image's colour histogram, quantised by ``step``."""
        return Tally.of(self.colours & quantisation_mask(step), self.offsets)
