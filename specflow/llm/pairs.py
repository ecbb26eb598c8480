"""Linked pairs found within one task, in a form whose size follows the rows and not the pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def spanning_links(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Positions of links that connect the same nodes as all of them, one fewer than nodes per component at most."""
    label = np.arange(size)
    kept = []
    while True:
        open_ = np.flatnonzero(label[a] != label[b])
        if not len(open_):
            return np.concatenate(kept) if kept else np.zeros(0, dtype=np.int64)
        high, low = np.maximum(label[a[open_]], label[b[open_]]), np.minimum(label[a[open_]], label[b[open_]])
        order = np.lexsort((low, high))
        heads = order[np.diff(high[order], prepend=-1) > 0]  # each component joins its smallest neighbour
        kept.append(open_[heads])
        label_of = np.arange(size)
        label_of[high[heads]] = low[heads]
        while True:
            jumped = label_of[label_of]
            if (jumped == label_of).all():
                break
            label_of = jumped
        label = label_of[label]


def link_table(ids: pa.Array, copies: np.ndarray, a: np.ndarray, b: np.ndarray) -> pa.Table:
    """``id, peer, links`` of the linked positions ``a`` and ``b``.

    Rows without a peer count the links of an id, with every copy of its peers.
    Rows with a peer are links that connect the same ids as all pairs do.  An id
    may stand at several positions.
    """
    distinct = ids.dictionary_encode()
    place, keys = distinct.indices.to_numpy(), distinct.dictionary
    links = np.bincount(place[a], copies[b], len(keys)) + np.bincount(place[b], copies[a], len(keys))
    linked, bridge = np.flatnonzero(links), spanning_links(place[a], place[b], len(keys))
    return pa.table({
        "id": pa.concat_arrays([keys.take(pa.array(linked)), ids.take(pa.array(a[bridge]))]),
        "peer": pa.concat_arrays([pa.nulls(len(linked), ids.type), ids.take(pa.array(b[bridge]))]),
        "links": pa.array(np.concatenate([links[linked], np.zeros(len(bridge))]).astype(np.int64)),
    })
