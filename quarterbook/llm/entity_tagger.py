"""Train a skip-chain CRF on labelled spans with Spark, and extract entities from its marginals."""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, desc, explode, isnotnull, xxhash64

from quarterbook.llm.arrays import (
    lengths_to_run_ids,
    concat_ranges,
    run_offsets,
    run_start_mask,
)
from quarterbook.llm.frames import (
    bounded_sample,
    chunks,
    broadcast_with_classes,
    sum_over_partitions,
    to_valid_utf8,
)
from quarterbook.llm.skip_chain import SKIP, Field, Graph
from quarterbook.session import materialize, scratch_scope

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
MAX_KINDS = 32
_BYTES_PER_UPDATE = 32 << 10


def fit_tagger(
    labelled_df: DataFrame,
    *,
    max_documents: int = 4000,
    max_features: int = 1 << 15,
    shards: int = 4,
    averagings: int = 2,
    epochs: int = 8,
    learning_rate: float = 1.0,
) -> Field:
    """Train a CRF on at most `max_documents` rows of `text` and `spans` (kind, start, end).

    Training takes `averagings` rounds. In each round, `shards` tasks run `epochs` of AdaGrad on
    their partitions and the weights are averaged. Only the `max_features` most frequent features
    are used, which bounds the broadcast size. Null texts and spans are treated as empty. A model
    trained without spans predicts no entities.
    """
    valid_spans = F.filter(
        "spans", lambda span: isnotnull(span.kind) & (span.start < span.end)
    )
    spans = coalesce(valid_spans.cast(SPANS_SCHEMA), array())
    cleaned_df = labelled_df.select(
        to_valid_utf8("text").alias("text"), spans.alias("spans")
    )
    with scratch_scope():
        sample_df = materialize(bounded_sample(cleaned_df, "text", max_documents))
        sample_df = sample_df.repartition(shards).sortWithinPartitions(xxhash64("text"))
        kinds = (
            sample_df.select(explode("spans.kind"))
            .distinct()
            .limit(MAX_KINDS + 1)
            .collect()
        )
        if len(kinds) > MAX_KINDS:
            raise ValueError(f"the spans are of more than {MAX_KINDS} kinds")
        model = Field.untrained(
            sorted(row[0] for row in kinds), _select_features(sample_df, max_features)
        )
        for _ in range(averagings):
            model = _train_and_average(sample_df, model, epochs, learning_rate)
    return model


def tag_entities(model: Field, texts: pa.Array, min_belief: float) -> Iterator[tuple]:
    """Yield (text index, kind, start, end) for each entity.

    An entity is a run of adjacent tokens that share a label with a belief of at least `min_belief`.
    """
    graph = model.with_shared_context(Graph.of(texts).indexed(model.features))
    beliefs, _ = model.beliefs(graph)
    labels = beliefs.argmax(axis=0) * (beliefs.max(axis=0) >= min_belief)
    is_chain_start = np.ones(len(labels), bool)
    is_chain_start[np.hstack(graph.edges[:SKIP])[1]] = False
    offsets = run_offsets(np.cumsum(is_chain_start | run_start_mask(labels)))
    is_entity = labels[offsets[:-1]] > 0
    for start, stop in zip(offsets[:-1][is_entity], offsets[1:][is_entity]):
        span = int(graph.starts[start]), int(graph.ends[stop - 1])
        yield int(graph.documents[start]), model.kinds[labels[start] - 1], *span


def _select_features(sample_df: DataFrame, limit: int) -> np.ndarray:
    """Select the top `limit` features by document frequency.

    Features in fewer than three documents are dropped, as they would only memorise specific names.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch["text"][chunk] for batch in batches for chunk in chunks(batch["text"])
        ):
            graph = Graph.of(texts)
            for features in graph.features.view(np.int64):
                order = np.argsort(features, kind="stable")
                unique_indices = order[
                    run_start_mask(features[order], graph.documents[order])
                ]
                yield pa.record_batch({"feature": features[unique_indices]})

    counts_df = (
        sample_df.select("text")
        .mapInArrow(extract_features, "feature long")
        .groupBy("feature")
        .count()
    )
    top_features = (
        counts_df.filter("count > 2")
        .orderBy(desc("count"), "feature")
        .limit(limit)
        .toArrow()
    )
    return np.sort(top_features["feature"].to_numpy().view(np.uint64))


def _encode_labels(graph: Graph, spans: pa.Array, kinds: list[str]) -> np.ndarray:
    kind, start, end = spans.flatten().flatten()
    span_doc_keys = lengths_to_run_ids(spans.value_lengths().to_numpy()) << 32
    token_doc_keys = graph.documents << 32
    token_start, token_stop = (
        np.searchsorted(token_doc_keys + graph.starts, span_doc_keys + bound.to_numpy())
        for bound in (start, end)
    )
    labels = np.zeros(len(token_doc_keys), np.int64)
    label_ids = [kinds.index(name) + 1 for name in kind.to_pylist()]
    labels[concat_ranges(token_start, token_stop - token_start)] = np.repeat(
        label_ids, token_stop - token_start
    )
    return labels


def _train_and_average(
    sample_df: DataFrame, model: Field, epochs: int, learning_rate: float
) -> Field:
    broadcast_model = broadcast_with_classes(sample_df.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        local_model = replace(
            broadcast_model.value, parameters=broadcast_model.value.parameters.copy()
        )
        squared_grad_sum = np.ones_like(local_model.parameters)
        num_documents = 0
        for batch in batches:
            minibatches = [
                batch[chunk] for chunk in chunks(batch["text"], _BYTES_PER_UPDATE)
            ]
            graphs = [
                Graph.of(minibatch["text"]).indexed(local_model.features)
                for minibatch in minibatches
            ]
            for graph, minibatch in epochs * list(zip(graphs, minibatches)):
                labels = _encode_labels(graph, minibatch["spans"], local_model.kinds)
                gradient = local_model.gradient(
                    local_model.with_shared_context(graph), labels
                )
                squared_grad_sum += gradient * gradient
                local_model.parameters[:] += (
                    learning_rate * gradient / np.sqrt(squared_grad_sum)
                )
            num_documents += len(batch)
        return num_documents * np.append(local_model.parameters, 1)

    weighted_sum = sum_over_partitions(
        sample_df, train_partition, len(model.parameters) + 1
    )
    broadcast_model.destroy()
    return replace(
        model,
        parameters=(weighted_sum[:-1] / max(weighted_sum[-1], 1)).astype(np.float32),
    )
