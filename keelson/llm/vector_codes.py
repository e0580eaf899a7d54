"""Vector compression by product quantisation, with metric trees that make each round cheap.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks come from k-means in whole numbers, so the
result doesn't depend on how rows are spread over tasks.

Each task sorts its parts into balls once. They are built from the middle out: anchors take over
the points nearest to them, then close anchors are joined upwards and large ones split
downwards. A ball keeps the sum and the number of its points. In each round a ball inherits the
entries that can still be nearest to any of its points, and drops those that are farther than
another one all over the ball. With one entry left the ball belongs to it as a whole, and its
points need no look.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.tables import gather_small, read_table, staged

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Balls of at most so many points aren't split.
LEAF = 24
#: A task sorts its rows into trees of so many.
BLOCK_ROWS = 8192
#: Whole numbers beyond this count as this, so that squared distances fit into 64 bits.
LARGEST = 2**28
MAX_LABELS = 1_000_000


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Deals points to ``count`` anchors at most; gives the places of each one's points.

    Each new anchor is the point farthest from its own. It takes over the points that are
    nearer to it. An anchor's points lie sorted by distance, so those within half the distance
    between both anchors can't change and aren't looked at.
    """
    away = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    order = np.argsort(-away, kind="stable")
    pivots, owned, far = [points[0]], [order], [away[order]]
    while len(owned) < count:
        widest = int(np.argmax([d[0] for d in far]))
        if far[widest][0] == 0:
            break
        pivot, taken, taken_far = points[owned[widest][0]], [], []
        for i, place in enumerate(owned):
            movable = np.searchsorted(-far[i], -np.sqrt(((pivots[i] - pivot) ** 2).sum()) / 2, "right")
            near = np.sqrt(((points[place[:movable]] - pivot) ** 2).sum(axis=1))
            moves = near < far[i][:movable]
            if moves.any():
                taken.append(place[:movable][moves])
                taken_far.append(near[moves])
                stay = np.append(~moves, np.ones(len(place) - movable, bool))
                owned[i], far[i] = place[stay], far[i][stay]
        place, near = np.concatenate(taken), np.concatenate(taken_far)
        order = np.argsort(-near, kind="stable")
        pivots.append(pivot)
        owned.append(place[order])
        far.append(near[order])
    return owned


class Balls:
    """A metric tree over whole-number points. Ball i holds points order[first[i]:last[i]]."""

    FIELDS = ("order", "first", "last", "left", "right", "centre", "radius", "total")

    def __init__(self, **arrays: np.ndarray):
        self.__dict__.update(arrays)

    @classmethod
    def build(cls, points: np.ndarray, leaf: int = LEAF) -> Balls:
        order: list[np.ndarray] = []
        balls: list[list] = []  # first, last, left, right, centre, radius, total

        def ball(first: int, places: np.ndarray, left: int = -1, right: int = -1) -> int:
            own = points[places]
            centre = own.mean(axis=0)
            radius = np.sqrt(((own - centre) ** 2).sum(axis=1).max())
            balls.append([first, first + len(places), left, right, centre, radius, own.sum(axis=0)])
            return len(balls) - 1

        def grow(first: int, places: np.ndarray) -> int:
            """The ball of these points, whose order starts at ``first``."""
            groups = anchors(points[places].astype(float), int(np.sqrt(len(places)))) if len(places) > leaf else []
            if len(groups) < 2:
                order.append(places)
                return ball(first, places)
            # Upwards from the middle: the two closest groups are joined until one is left.
            trees: list = [(places[g],) for g in groups]
            centres = np.array([points[t[0]].mean(axis=0) for t in trees])
            sizes = np.array([len(t[0]) for t in trees], float)
            apart = np.sqrt(_squared(centres, centres))
            np.fill_diagonal(apart, np.inf)
            for _ in range(len(trees) - 1):
                a, b = divmod(int(np.argmin(apart)), len(trees))
                trees[a] = (trees[a], trees[b])
                centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
                sizes[a] += sizes[b]
                apart[b], apart[:, b] = np.inf, np.inf
                near = np.where(np.isinf(apart[a]), np.inf, np.sqrt(((centres - centres[a]) ** 2).sum(axis=1)))
                apart[a], apart[:, a] = near, near
                root = trees[a]
            return place(first, root)[0]

        def place(first: int, tree: tuple) -> tuple[int, np.ndarray]:
            """Lays out a joined tree, and splits its anchors downwards."""
            if len(tree) == 1:
                node = grow(first, tree[0])
                return node, tree[0]
            left, of_left = place(first, tree[0])
            right, of_right = place(first + len(of_left), tree[1])
            both = np.concatenate([of_left, of_right])
            return ball(first, both, left, right), both

        grow(0, np.arange(len(points)))
        columns = list(zip(*balls))
        return cls(order=np.concatenate(order), **{
            name: np.array(column) for name, column in zip(cls.FIELDS[1:], columns)})

    def owners(self, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(balls, point places, owning entries): whole balls first, then single points of leaves.

        Of equally near entries the first owns a point.
        """
        n = len(entries)
        between = np.sqrt(_squared(entries, entries).astype(float))
        balls, possible = np.array([len(self.first) - 1]), np.ones((1, n), bool)
        none = np.zeros(0, "i8")
        while len(balls):
            away = _squared(self.centre[balls], entries.astype(float))
            best = np.argmin(np.where(possible, away, np.inf), axis=1)
            lead = away - away[np.arange(len(balls)), best][:, None]
            # Farther than the best entry at every point of the ball, with room for rounding.
            reach = 2 * self.radius[balls][:, None] * between[best]
            possible &= (lead <= reach + 1e-9 * (away + reach) + 1e-6) | (np.arange(n) == best[:, None])
            whole = possible.sum(axis=1) == 1
            yield balls[whole], none, best[whole]
            balls, possible = balls[~whole], possible[~whole]
            leaf = self.left[balls] < 0
            sizes = self.last[balls[leaf]] - self.first[balls[leaf]]
            if sizes.sum():
                starts = np.repeat(self.first[balls[leaf]] - np.cumsum(sizes) + sizes, sizes)
                places = self.order[starts + np.arange(sizes.sum())]
                exact = np.where(np.repeat(possible[leaf], sizes, axis=0), _squared(points[places], entries), np.iinfo("i8").max)
                yield none, places, np.argmin(exact, axis=1)
            balls, possible = balls[~leaf], possible[~leaf]
            balls, possible = np.append(self.left[balls], self.right[balls]), np.concatenate([possible, possible])

    def sums(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, sum) of the points that each entry owns."""
        count, total = np.zeros(len(entries), "i8"), np.zeros(entries.shape, "i8")
        for balls, places, owner in self.owners(points, entries):
            if len(balls):
                np.add.at(count, owner, self.last[balls] - self.first[balls])
                np.add.at(total, owner, self.total[balls])
            else:
                np.add.at(count, owner, 1)
                np.add.at(total, owner, points[places])
        return count, total

    def codes(self, points: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The entry that owns each point."""
        out = np.zeros(len(points), "i8")
        for balls, places, owner in self.owners(points, entries):
            for b, entry in zip(balls, owner):
                out[self.order[self.first[b]:self.last[b]]] = entry
            out[places] = owner[:len(places)]
        return out


def _packed(trees: list[Balls]) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **{f"{i}_{name}": getattr(t, name) for i, t in enumerate(trees) for name in Balls.FIELDS})
    return buffer.getvalue()


def _unpacked(data: bytes, n: int) -> list[Balls]:
    arrays = np.load(io.BytesIO(data))
    return [Balls(**{name: arrays[f"{i}_{name}"] for name in Balls.FIELDS}) for i in range(n)]


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    return np.clip(np.floor(vectors.astype(float) * scale), -LARGEST, LARGEST).astype("i8")


def usable_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds finite numbers alone."""
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.filter(F.col(column).isNotNull() & ~F.coalesce(odd, F.lit(False)))


def _blocks(rows: DataFrame, size: int, parts: int, scale: int) -> DataFrame:
    """(ids, labels, points, trees): blocks of rows with a tree for each part position."""
    id_type, label_type = rows.schema["vec_id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                points = whole_numbers(batch["embedding"].flatten().to_numpy().reshape(-1, size), scale)
                trees = _packed([Balls.build(part) for part in np.split(points, parts, axis=1)])
                one = pa.array([0, batch.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(one, batch["vec_id"]), pa.ListArray.from_arrays(one, batch["label"]),
                     pa.ListArray.from_arrays(pa.array([0, points.size], pa.int32()), pa.array(points.ravel())), pa.array([trees])],
                    ["ids", "labels", "points", "trees"])

    return rows.select("vec_id", "label", "embedding").mapInArrow(
        build, f"ids array<{id_type}>, labels array<{label_type}>, points array<long>, trees binary")


def _each_block(batches: Iterator[pa.RecordBatch], size: int, parts: int) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            points = row["points"].flatten().to_numpy().reshape(-1, size)
            yield row, np.split(points, parts, axis=1), _unpacked(row["trees"][0].as_py(), parts)


def _next_codebooks(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's new place: the rounded-down mean of the parts it owns; unused entries stay."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros((parts, entries), "i8"), np.zeros(books.shape, "i8")
        for _, points, trees in _each_block(batches, parts * width, parts):
            for i in range(parts):
                n, s = trees[i].sums(points[i], books[i])
                count[i] += n
                total[i] += s
        columns = np.concatenate([count.reshape(-1, 1), total.reshape(-1, width)], axis=1).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(parts * entries)), *map(pa.array, columns)], ["entry", "n", *[f"s{k}" for k in range(width)]])

    names = ["n", *[f"s{k}" for k in range(width)]]
    rows = (blocks.select("points", "trees").mapInArrow(sums, "entry long, " + ", ".join(f"{c} long" for c in names))
            .groupBy("entry").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in names]).collect())
    books = books.copy()
    for r in rows:
        if r["n"]:
            books[r["entry"] // entries, r["entry"] % entries] = [int(r[f"s{k}"]) // int(r["n"]) for k in range(width)]
    return books


def compress_vectors(rows: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> DataFrame:
    """One row per usable vector: vec_id, code, error, label_error, codebooks_sha256.

    ``rows`` has vec_id, embedding and label. Vectors that are null or hold null or
    non-finite numbers are left out, and so are those whose length differs from that of the first
    one by id. Components are multiplied by ``scale`` and rounded down. Codebooks start
    with the parts of the first ``entries`` vectors by id, fewer if there aren't as many.
    ``code`` has two hex digits per part, ``error`` is the squared distance to the entries,
    and ``label_error`` its sum over all rows with that label, null being a label. Repeated
    rows count as often as they occur. No usable vector gives no rows.
    """
    rows = usable_vectors(rows.select("vec_id", "embedding", "label"))
    first = rows.orderBy("vec_id", "embedding").limit(entries).collect()
    size = len(first[0]["embedding"]) if first else parts
    if size == 0 or size % parts:
        raise ValueError(f"vectors of {size} numbers can't be cut into {parts} equal parts")
    first = [r for r in first if len(r["embedding"]) == size]
    books = whole_numbers(np.array([r["embedding"] for r in first]).reshape(-1, size), scale)
    books = books.reshape(len(first), parts, size // parts).transpose(1, 0, 2)
    blocks = staged(_blocks(rows.filter(F.size("embedding") == size), size, parts, scale), "vector-trees")
    for _ in range(rounds if first else 0):
        books = _next_codebooks(blocks, books)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, points, trees in _each_block(batches, size, parts):
            owner = np.stack([t.codes(p, b) for t, p, b in zip(trees, points, books)], axis=1)
            error = sum(((p - b[o]) ** 2).sum(axis=1) for p, b, o in zip(points, books, owner.T))
            codes = [o.tobytes().hex() for o in owner.astype("u1")]
            yield pa.RecordBatch.from_arrays(
                [row["ids"].flatten(), row["labels"].flatten(), pa.array(codes), pa.array(error)], ["vec_id", "label", "code", "error"])

    id_type, label_type = rows.schema["vec_id"].dataType.simpleString(), rows.schema["label"].dataType.simpleString()
    coded = staged(blocks.mapInArrow(assign, f"vec_id {id_type}, label {label_type}, code string, error long"), "vector-codes")
    by_label = staged(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(gather_small(by_label, MAX_LABELS), F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding in 8 parts of 16 entries, and how much it loses."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
