"""A learned quality score: attention-based multiple-instance learning over passages.

A label speaks of a whole document, while what earned it may stand in a single passage. Every
passage is encoded on its own; gated attention, learned from document labels alone, weighs the
passages; and the weighted representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from versionist.llm.words import Words, byte_class, text_blocks
from versionist.session import run_folder
from versionist.sources.tables import table_path

PASSAGE_WORDS = 64
# Documents that the model is fitted on at most, and passages that they may have in all.
FIT_DOCUMENTS = 6000
FIT_PASSAGES = 192_000
HIDDEN = 24

# Kinds of bytes; a passage is described by how often one kind follows another.
_KINDS = [
    byte_class(bytes(range(0x61, 0x7B))),
    byte_class(bytes(range(0x41, 0x5B))),
    byte_class(bytes(range(0x30, 0x3A))),
    byte_class(bytes(range(0x80, 0x100))),
    byte_class(b" "),
    byte_class(b"\t\n\x0b\x0c\r"),
    byte_class(b".?"),
    byte_class(b",;:'\"()-"),
    byte_class(b"!"),
]
_KIND = np.full(256, len(_KINDS), dtype=np.int64)
for _number, _members in enumerate(_KINDS):
    _KIND[_members] = _number
N_KINDS = len(_KINDS) + 1
_LAGS = (1, 2, 3, 4, 5, 8)
N_FEATURES = N_KINDS**2 + len(_LAGS) + 3


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of a block of texts, and the first passage of each text (one
    more entry than texts). A text without words has one passage without features."""
    words = Words(data, offsets)
    per_text = np.maximum(1, -(-words.counts // PASSAGE_WORDS))
    first = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(len(words)) - words.first[words.text]
    of_word = first[words.text] + place // PASSAGE_WORDS
    total = int(first[-1])
    features = np.zeros((total, N_FEATURES), dtype=np.float32)
    if not len(words):
        return features, first
    counts = np.bincount(of_word, minlength=total)
    # Bytes belong to the passage of the last word that started before them.
    of_byte = np.repeat(np.append(of_word[0], of_word), np.diff(np.concatenate([[0], words.starts, [len(data)]])))
    kind = _KIND[data]
    pairs = np.bincount((of_byte[1:] * N_KINDS + kind[:-1]) * N_KINDS + kind[1:], minlength=total * N_KINDS**2)
    pairs = pairs[: total * N_KINDS**2].reshape(total, -1)
    features[:, : N_KINDS**2] = np.sqrt(pairs / np.maximum(1, pairs.sum(axis=1, keepdims=True)))
    hashes = words.hashes()
    for i, lag in enumerate(_LAGS):
        same = np.zeros(len(words), dtype=bool)
        same[lag:] = (hashes[lag:] == hashes[:-lag]) & (words.text[lag:] == words.text[:-lag])
        features[:, N_KINDS**2 + i] = np.bincount(of_word, weights=same, minlength=total) / np.maximum(1, counts)
    sizes = np.bincount(of_word, weights=words.ends - words.starts, minlength=total) / np.maximum(1, counts)
    features[:, -3] = np.log1p(sizes) / 3
    features[:, -2] = counts / PASSAGE_WORDS
    features[:, -1] = np.repeat(np.log1p(words.counts) / 10, per_text)
    return features, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class AttentionModel:
    """Encoder, gated attention and scorer, as plain arrays."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(N_FEATURES, dtype=np.float32), np.ones(N_FEATURES, dtype=np.float32)
        self.weights = {
            "encode": draw(0, N_FEATURES**-0.5, (N_FEATURES, HIDDEN)), "encode_bias": np.zeros(HIDDEN),
            "content": draw(0, HIDDEN**-0.5, (HIDDEN, HIDDEN)), "gate": draw(0, HIDDEN**-0.5, (HIDDEN, HIDDEN)),
            "attend": np.zeros(HIDDEN), "score": np.zeros(HIDDEN), "bias": np.zeros(1),
        }

    def _forward(self, features: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w, starts, sizes = self.weights, first[:-1], np.diff(first)
        x = (features - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        raw = (content * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), sizes)
        document = np.add.reduceat(attention[:, None] * h, starts)
        return {"x": x, "h": h, "content": content, "gate": gate, "attention": attention, "document": document, "score": _sigmoid(document @ w["score"] + w["bias"])}

    def predict(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The score of each document, whose passages start at ``first``."""
        return self._forward(features, first)["score"]

    def _gradients(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f, starts, sizes = self.weights, self._forward(features, first), first[:-1], np.diff(first)
        error = (f["score"] - labels) / len(labels)
        to_document = np.repeat(error[:, None] * w["score"], sizes, axis=0)
        pull = (f["h"] * to_document).sum(axis=1)
        raw = f["attention"] * (pull - np.repeat(np.add.reduceat(f["attention"] * pull, starts), sizes))
        gated = raw[:, None] * w["attend"]
        content = gated * f["gate"] * (1 - f["content"] ** 2)
        gate = gated * f["content"] * f["gate"] * (1 - f["gate"])
        h = f["attention"][:, None] * to_document + content @ w["content"].T + gate @ w["gate"].T
        h *= 1 - f["h"] ** 2
        return {
            "encode": f["x"].T @ h, "encode_bias": h.sum(axis=0), "content": f["h"].T @ content, "gate": f["h"].T @ gate,
            "attend": (f["content"] * f["gate"]).T @ raw, "score": f["document"].T @ error, "bias": error.sum(keepdims=True),
        }

    def fit(self, features: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 30, batch: int = 128, rate: float = 0.01, decay: float = 1e-4) -> AttentionModel:
        """Learns from document labels by Adam steps over small batches of documents."""
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 0.01
        self.weights["bias"][:] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        shuffle, steps = np.random.default_rng(11), 0
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for epoch in range(epochs):
            order = shuffle.permutation(len(labels))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                sizes = first[chosen + 1] - first[chosen]
                ends = np.cumsum(sizes)
                rows = np.repeat(first[chosen] - ends + sizes, sizes) + np.arange(ends[-1])
                steps += 1
                for k, g in self._gradients(features[rows], np.concatenate([[0], ends]), labels[chosen]).items():
                    g, (m, v) = g + decay * self.weights[k], moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    step = rate * (1 - epoch / epochs)
                    self.weights[k] -= step * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
        return self


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text: str = "text", label: str = "quality", documents: int = FIT_DOCUMENTS, passages: int = FIT_PASSAGES) -> AttentionModel:
    """Fits the model on the documents of at most ``documents`` rows of ``labels``, picked by a
    hash of their ids, so that the same tables give the same model.

    Tasks turn texts into features; only those reach the driver, for every passage of a
    document. Documents are taken whole, in the order of the hash, as long as they have at most
    ``passages`` in all; one that has more by itself is left out. Rows without an id or a label are left out, and a
    repeated id counts once. Without any label, every document scores one half.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label).cast("double").alias("label")).dropna().dropDuplicates(["id"])
    sample = known.orderBy(F.xxhash64("id"), "id").limit(documents)
    # The sample is bounded by its limit, however large the labels are.
    rows = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(F.broadcast(sample), "id").select("id", "text", "label")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                features, first = passage_features(data, offsets)
                of_text = [features[a:b] if b - a <= passages else features[:0] for a, b in zip(first[:-1], first[1:])]
                packed = pa.array([f.astype("<f4").tobytes() for f in of_text], type=pa.binary())
                part = batch.slice(row, len(of_text))
                yield pa.record_batch([part.column(0), packed, part.column(2)], names=["id", "features", "label"])

    kind = docs.schema[id_column].dataType.simpleString()
    described = rows.mapInArrow(describe, f"id {kind}, features binary, label double")
    folder = run_folder(docs.sparkSession, "quality_sample")
    described.where(F.length("features") > 0).select("*", F.length("features").alias("size"), F.xxhash64("features").alias("version")).write.parquet(folder)
    described = docs.sparkSession.read.parquet(folder)
    # Documents are chosen by their sizes alone, of which there are no more than sampled labels.
    sizes = described.groupBy("id").agg(F.min(F.struct("size", "version")).alias("of")).select("id", "of.*")
    so_far = F.sum("size").over(Window.orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0))
    chosen = sizes.withColumn("so_far", so_far).where(F.col("so_far") <= 4 * N_FEATURES * passages).drop("so_far")
    found = described.join(chosen, ["id", "size", "version"], "left_semi").dropDuplicates(["id"]).orderBy("id").select("features", "label").collect()
    model = AttentionModel()
    if not found:
        return model
    parts = [np.frombuffer(r.features, dtype="<f4").reshape(-1, N_FEATURES) for r in found]
    first = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
    return model.fit(np.concatenate(parts), first, np.array([r.label for r in found]))


def with_quality_score(docs: DataFrame, model: AttentionModel, *, text: str = "text", output: str = "score") -> DataFrame:
    """Adds the model's score of every whole text; NULL counts as empty text. A column already
    named ``output`` is replaced."""
    docs = docs.drop(output)
    shipped = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, StructField(output, DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shipped.value
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(batch.schema.get_field_index(text))):
                scores = model.predict(*passage_features(data, offsets))
                yield pa.record_batch([*batch.slice(row, len(offsets) - 1).columns, pa.array(scores, type=pa.float64())], names=schema.names)

    return docs.mapInArrow(score, schema)


def document_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """The learned quality score of every document. A fifth of all documents, by a checksum of
    their ids, is held out: their labels are never learned from."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = fit_quality_model(docs, labels.where(~held_out))
    return with_quality_score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
