"""Whitens embedding vectors along their directions of greatest variance.

The directions come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
vectors. Each step is one pass over the table, which multiplies the rows with a
vector and their transpose with the result; only vectors as long as a row
travel. The left vectors, one entry for each row, are never stored: each is the
product of the rows with a short vector, and that one is kept in its place.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import stage

# Entries become whole numbers of steps, so that sums over any number of rows are exact.
STEPS = 256
SMALLEST, LARGEST = -2.0 ** 63, np.nextafter(2.0 ** 63, 0)


class Whitening(NamedTuple):
    """Directions of greatest variance of ``n`` distinct vectors, and their sums."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    error: float

    @property
    def means(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums]) if self.n else np.zeros(len(self.sums))

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.means) @ (self.directions / np.sqrt(self.variances)[:, None]).T


def _steps(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are whole and finite, and their entries in steps.

    Missing entries of shorter vectors are 0. Numbers beyond 64 bits become the
    nearest that fit.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(entries)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    usable = vectors.is_valid().to_numpy(zero_copy_only=False)
    usable[row[~np.isfinite(entries)]] = False
    found = np.zeros((len(vectors), width), dtype=np.int64)
    found[row, place] = np.clip(np.floor(np.nan_to_num(entries) * STEPS), SMALLEST, LARGEST)
    return usable, found[usable]


def _distinct_blocks(vectors: DataFrame, width: int) -> DataFrame:
    """Each distinct vector once, many to a block in numpy's own format."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, found = _steps(batch[0], width)
            # Bytes of equal weight side by side: the upper ones repeat and compress well.
            planes = found.view(np.uint8).reshape(-1, width, 8).transpose(0, 2, 1)
            yield pa.record_batch({"entries": pa.array([p.tobytes() for p in planes], pa.binary())})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            planes = np.frombuffer(b"".join(batch[0].to_pylist()), np.uint8).reshape(-1, 8, width)
            rows = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int64)[:, :, 0]
            for narrow in (np.int8, np.int16, np.int32, np.int64):
                if rows.min() >= np.iinfo(narrow).min and rows.max() <= np.iinfo(narrow).max:
                    break
            file = io.BytesIO()
            np.save(file, rows.astype(narrow))
            yield pa.record_batch({"block": pa.array([file.getvalue()], pa.binary())})

    return stage(vectors.mapInArrow(packed, "entries binary").distinct()
                 .mapInArrow(blocks, "block binary"), "vector-blocks")


def _total(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], size: int,
           kind: str = "double") -> list:
    """Sum of the vectors ``of(rows)``, each ``size`` long, over all blocks."""
    arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch[0].to_pylist():
                part = of(np.load(io.BytesIO(block)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": pa.array(range(size), pa.int32()),
                                   "part": pa.array(total.tolist(), arrow)})

    sums = [0] * size
    for place, total in (blocks.mapInArrow(partial, f"place int, part {kind}")
                         .groupBy("place").agg(F.sum("part")).collect()):
        sums[place] = total
    return sums


def _exact_sums(rows: np.ndarray) -> np.ndarray:
    """Column sums as Python integers, and the number of rows behind them."""
    rows = rows.astype(np.int64)
    upper, lower = (rows >> 32).sum(axis=0), (rows & 0xFFFFFFFF).sum(axis=0)
    return np.append(upper.astype(object) * (1 << 32) + lower.astype(object), len(rows))


def _fresh(directions: list[np.ndarray], width: int, rng: np.random.Generator) -> np.ndarray:
    """A random direction at right angles to all others."""
    start = _apart(_apart(rng.normal(size=width), directions), directions)
    return start / np.linalg.norm(start)


def _apart(vector: np.ndarray, directions: list[np.ndarray]) -> np.ndarray:
    known = np.array(directions).reshape(-1, len(vector))
    return vector - known.T @ (known @ vector)


def bidiagonalised(product: Callable[[np.ndarray], np.ndarray], width: int, wanted: int,
                   tolerance: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values and right singular vectors of a tall matrix X.

    ``product(y)`` gives X'Xy, with the squared length of Xy behind it. Steps
    end when the wanted values have errors below ``tolerance`` times the
    largest, or after ``width`` steps, when all directions have been seen. Only
    the latter finds each of several equal values for certain.
    """
    rng = np.random.default_rng(0)
    right: list[np.ndarray] = []
    sources, images = np.zeros((0, width)), np.zeros((0, width))  # left vector i is X @ sources[i]
    main, upper = [], []
    direction, behind = _fresh(right, width, rng), np.zeros(width)
    while True:
        right.append(direction)
        source = direction - behind
        *image, square = product(source)
        image = np.array(image)
        overlaps = sources @ image
        source, image = source - overlaps @ sources, image - overlaps @ images
        length = np.sqrt(max(square - overlaps @ overlaps, 0.0))
        scale = max([length, *main, *upper])
        if length > width * np.finfo(float).eps * scale:
            source, image = source / length, image / length
            rest = _apart(_apart(image, right), right)
        else:  # nothing lies in this direction beyond what is known
            length, source, image, rest = 0.0, np.zeros(width), np.zeros(width), np.zeros(width)
        main.append(length)
        sources, images = np.vstack([sources, source]), np.vstack([images, image])
        link = np.linalg.norm(rest)
        left, values, turned = np.linalg.svd(np.diag(main) + np.diag(upper, 1))
        errors = link * np.abs(left[-1, :wanted])
        if len(right) == width or (len(right) >= wanted and errors.max() < tolerance * values[0]):
            return values[:wanted], (turned @ np.array(right))[:wanted]
        if link > width * np.finfo(float).eps * scale:
            direction, behind = rest / link, link * source
        else:
            link, direction, behind = 0.0, _fresh(right, width, rng), np.zeros(width)
        upper.append(link)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 4,
                  tolerance: float = 0.0) -> Whitening:
    """Directions of greatest variance of the distinct vectors in ``column``.

    Vectors that are null or hold a null, infinite or undefined entry are left
    out. The rest are rounded down to steps of 1/256, and each distinct one
    counts once, however many rows repeat it. Directions without variance are
    not returned, so there may be fewer than ``components``; an empty table has
    none. Passes over the table: one for each dimension, or fewer with a
    ``tolerance`` such as 1e-14 (see :func:`bidiagonalised`).
    """
    vectors = vectors.select(F.col(column).cast("array<double>").alias("vector"))
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    if width < 1:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    blocks = _distinct_blocks(vectors, width)
    *sums, n = (int(s) for s in _total(blocks, _exact_sums, width + 1, "decimal(38,0)"))
    fit = Whitening(n, sums, np.zeros((0, width)), np.zeros(0), 0.0, 0.0)
    means = fit.means

    def product(y: np.ndarray) -> np.ndarray:
        def both(rows: np.ndarray) -> np.ndarray:
            centred = rows - means
            along = centred @ y
            return np.append(along @ centred, along @ along)
        return np.array(_total(blocks, both, width + 1))

    values, directions = bidiagonalised(product, width, min(components, width), tolerance)
    found = values > max(n, width) * np.finfo(float).eps * values[0]
    fit = fit._replace(directions=directions[found], variances=values[found] ** 2 / max(n, 1))
    count = int(found.sum())

    def spread(rows: np.ndarray) -> np.ndarray:
        white = fit.whitened(rows)
        return np.append(white.T @ white, np.sum((rows - means) ** 2))

    *covariance, squares = np.array(_total(blocks, spread, count ** 2 + 1)) / max(n, 1)
    error = np.abs(np.reshape(covariance, (count, count)) - np.eye(count)).max(initial=0.0)
    return fit._replace(total_variance=float(squares), error=float(error))


def _deviations(rows: np.ndarray, fit: Whitening) -> pa.Array:
    """Squared distances from the mean times n squared, exact; null beyond 38 digits."""
    reach = fit.n * max(abs(int(rows.min(initial=0))), abs(int(rows.max(initial=0)))) + max(
        map(abs, fit.sums), default=0)
    exact = np.int64 if reach ** 2 * max(len(fit.sums), 1) < 1 << 63 else object
    apart = rows.astype(exact) * fit.n - np.array(fit.sums, dtype=exact)
    squares = (apart * apart).sum(axis=1)
    if exact is np.int64:
        return pa.array(squares).cast(pa.decimal128(38, 0))
    return pa.array([s if s < 10 ** 38 else None for s in squares], pa.decimal128(38, 0))


def with_whitened(rows: DataFrame, fit: Whitening, column: str = "embedding") -> DataFrame:
    """``rows`` that have a usable vector, with two more columns.

    ``whitened`` holds the vector's coordinates along the fitted directions,
    each with variance 1 over the distinct vectors; ``deviation`` the exact sum
    of (n * entry - sum of all entries) squared, in steps of 1/256, null beyond
    38 digits. Columns of these names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("whitened", "deviation")]
    width = len(fit.sums)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["row"].flatten()
            usable, found = _steps(batch["vector"], width)
            whitened = fit.whitened(found)
            ends = np.arange(len(found) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*(c.filter(pa.array(usable)) for c in columns),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel())),
                 _deviations(found, fit)], names=[*kept, "whitened", "deviation"])

    kinds = dict(rows.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in kept),
                        "whitened array<double>", "deviation decimal(38,0)"])
    return (rows.select(F.struct(*kept).alias("row"), F.col(column).cast("array<double>").alias("vector"))
            .mapInArrow(projected, schema))
